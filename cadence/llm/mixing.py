"""Mixing sources to target weights by Poisson replication.

A source that should fill a share of the mix gets a mean number of copies per document.
Each document's own number of copies is drawn from the Poisson distribution with that
mean, by inverting it at a uniform value hashed from a seed and the document: every
document decides alone, any rerun decides alike, and the source's total comes out at its
target up to chance. All copies are then shuffled into one random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import free_name
from cadence.operators.joins import broadcast_if_small


def source_sizes(documents: DataFrame, source: str = "source") -> DataFrame:
    """(source, size): characters of each source's texts, and one more per document."""
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)
    return documents.groupBy(F.col(source).alias("source")).agg(size.cast("double").alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """(source, weight): sizes raised to ``exponent``; below 1, small sources gain share."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def poisson_steps(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... copies, as far as doubles can tell them from 1."""
    terms = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int"))
    # Logarithms of the probabilities, since exp(-mean) is 0 for large means.
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k.cast("double"))
        total = state["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(mean > 0, F.aggregate(terms, start, add, lambda s: s["steps"])).otherwise(F.array(F.lit(2.0)))


def mix(documents: DataFrame, weights: DataFrame, sizes: DataFrame, total: float | None = None, seed: int = 0) -> DataFrame:
    """Documents repeated so that sources approach their weights, in random order.

    ``weights`` (source, weight >= 0) are relative; a source that it doesn't name gets
    none, and a null source is a source of its own. ``total`` is the size of the mix in
    the unit of ``sizes``; by default that of the input. Returns the documents' columns
    and ``copy`` (from 1; with underscores if the documents have such a column). Rows
    that are equal in doc_id get equal numbers of copies.
    """
    wanted = weights.select(F.col("source").alias("_wanted"), "weight")
    joined = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_wanted"))).select("source", "size", "weight")
    sums = joined.agg(F.sum("weight").alias("w"), F.sum("size").alias("n")).first()
    scale = (total if total is not None else sums["n"] or 0.0) / (sums["w"] or 1.0)
    rates = joined.select(F.col("source").alias("_source"), poisson_steps(F.col("weight") * scale / F.col("size")).alias("_steps"))

    key = F.when(F.col("_row.doc_id").isNull(), F.xxhash64("_row.text"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_row.doc_id", key), 11) / F.lit(float(1 << 53))
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("_row"))
    rows = rows.join(broadcast_if_small(rates, 100_000), F.col("_row.source").eqNullSafe(F.col("_source")))
    rows = rows.select("_row", F.size(F.filter("_steps", lambda p: p <= draw)).alias("_copies")).where("_copies > 0")
    rows = rows.select("_row", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    # The order within a partition and the choice of partition come from unlike hashes.
    order = F.xxhash64(F.lit(seed + 1), "_row.doc_id", key, "_copy")
    rows = rows.repartition(order).sortWithinPartitions(F.xxhash64(order, F.lit(seed + 2)))
    return rows.select("_row.*", F.col("_copy").alias(free_name(documents, "copy")))
