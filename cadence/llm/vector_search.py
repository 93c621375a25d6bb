"""Exact top-k search by inner product, term at a time.

A vector is a sparse row of integer weights: its components scaled and floored. Each
block of candidates is held by term (component): the rows that have a weight there, and
the weights. A query goes through its own terms and adds query weight times posting
weight to one score per row of the block. The k best rows of every block are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.frames import drop_folder, new_folder, stored

# Queries broadcast at once, and candidates whose scores are held at once.
QUERY_ROWS = 20_000
BLOCK_ROWS = 16_384
# A vector's sum of squares stays below this, so that no inner product or squared distance of
# two vectors leaves the range of 64-bit integers.
LARGEST_SQUARE = float(1 << 60)


def scaled(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, weights): each component as floor(scale * x).

    Leaves out rows without vec_id, and vectors that are null or hold a null or non-finite
    component. A vector whose products could leave the range of 64-bit integers is an error.
    """
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0)))
    checked = F.when(square < LARGEST_SQUARE, weights).otherwise(F.raise_error(F.concat(F.lit("components too large to search: vector "), F.col("vec_id"))))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", checked.alias("weights"))


def postings(rows: list[np.ndarray]) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term, the numbers of the rows with a weight there, and the weights."""
    width = max(map(len, rows), default=0)
    table = np.zeros((width, len(rows)), np.int64)
    for number, row in enumerate(rows):
        table[: len(row), number] = row
    found = []
    for weights in table:
        present = np.flatnonzero(weights)
        # A term of nearly all rows is kept whole: adding zeros is cheaper than scattering.
        dense = 2 * len(present) > len(rows)
        found.append((slice(None), weights.copy()) if dense else (present, weights[present]))
    return found


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k best candidates of each query: (query_id, rank, vec_id, score).

    Both sides come from :func:`scaled`. A row whose vec_id is the query's is no candidate
    for it. Shorter vectors count as filled up with zeros. A vec_id that repeats among the
    queries is searched once; one that repeats among the candidates may be found as often.
    Queries are searched in groups of ``QUERY_ROWS``, each in one pass over the candidates.
    """
    spark = candidates.sparkSession
    queries, scratch = stored(queries.groupBy("vec_id").agg(F.min("weights").alias("weights")), "queries")
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    found = new_folder(spark, "found")
    for group in range(groups):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).orderBy("vec_id").collect()
        asked = [(row["vec_id"], np.array(row["weights"], np.int64)) for row in part]
        shared = spark.sparkContext.broadcast(asked)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    block = batch.slice(start, BLOCK_ROWS)
                    ids = block.column("vec_id").to_numpy()
                    terms = postings([np.asarray(row.values) for row in block.column("weights")])
                    out: list[tuple[np.ndarray, ...]] = []
                    for query_id, weights in shared.value:
                        scores = np.zeros(len(ids), np.int64)
                        for term in np.flatnonzero(weights[: len(terms)]):
                            rows, values = terms[term]
                            scores[rows] += weights[term] * values
                        others = np.flatnonzero(ids != query_id)
                        top = others[best(scores[others], ids[others], k)]
                        out.append((np.full(len(top), query_id), ids[top], scores[top]))
                    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

        result = candidates.mapInArrow(search, "query_id long, vec_id long, score long")
        result.write.mode("append").parquet(found)
        shared.unpersist()
    drop_folder(spark, scratch)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.parquet(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
