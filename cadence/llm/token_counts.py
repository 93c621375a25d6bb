"""Documents and their token counts in flat token files that have no index.

A flat file is nothing but ids of fixed width, one document after another, each closed by
an end-of-document id. Every task reads a byte range of a file and finds the end ids in it by
one vectorised comparison. Where a document began in an earlier range, a prefix scan over the
ranges' last end ids tells where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.frames import stored
from cadence.operators.joins import broadcast_if_small

BLOCK_IDS = 4_000_000


def flat_ranges(spark: SparkSession, path: str, id_bytes: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """(path, first, size, last) of the ranges of all files under ``path``: the first id, the
    number of ids, and whether the file ends there. Only the files' names and lengths are read.

    A file whose bytes don't fill its last id is an error; an empty file has no ranges.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    whole = F.when(F.col("length") % id_bytes == 0, F.col("length") / id_bytes)
    ids = F.coalesce(whole, F.raise_error(F.concat(F.lit("incomplete last id in "), "path")).cast("double")).cast("long")
    files = files.where("length > 0").select("path", ids.alias("ids"))
    ranges = files.select("path", "ids", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ids") - 1, F.lit(block_ids).cast("long"))).alias("first"))
    size = F.least(F.lit(block_ids), F.col("ids") - F.col("first"))
    return ranges.select("path", "first", size.alias("size"), (F.col("first") + size == F.col("ids")).alias("last"))


def read_ids(path: str, first: int, size: int, id_bytes: int) -> np.ndarray:
    """Some ids of a file on a path or in a store that Arrow can open."""
    if path.startswith(("file:", "/")):
        store, name = fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    else:
        store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read_at(size * id_bytes, first * id_bytes), f"<u{id_bytes}")


def document_sizes(ranges: DataFrame, end_id: int, id_bytes: int = 2) -> DataFrame:
    """(path, document, start, n_tokens) of every document in :func:`flat_ranges`, ``document``
    counting from 0 in each file, ``start`` in ids, and ``n_tokens`` with the end id.

    Ids after the last end id are a document without one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first, size, last in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.flatnonzero(read_ids(path, first, size, id_bytes) == end_id) + first + 1
                if last and (not len(ends) or ends[-1] < first + size):
                    ends = np.append(ends, first + size)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([first]), pa.array([ends], pa.list_(pa.int64()))], ["path", "first", "ends"])

    dealt = ranges.select("path", "first", "size", "last").repartition("path", "first")
    blocks, _ = stored(dealt.mapInArrow(run, "path string, first long, ends array<long>"), "ends")
    # The scan sees two numbers of every range, and no documents.
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    sums = blocks.select("path", "first", F.size("ends").alias("n"), last_end.alias("end"))
    sums = sums.select("path", "first", F.coalesce(F.max("end").over(earlier), F.lit(0)).alias("carried"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("counted"))
    blocks = blocks.where(F.size("ends") > 0).join(broadcast_if_small(sums), ["path", "first"])
    starts = F.slice(F.concat(F.array("carried"), "ends"), 1, F.size("ends"))
    rows = blocks.select("path", "counted", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("at", "of"))
    return rows.select("path", (F.col("counted") + F.col("at")).alias("document"), F.col("of.start").alias("start"), (F.col("of.end") - F.col("of.start")).alias("n_tokens"))
