"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.joins import broadcast_if_small
from cadence.sources.storage import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), whose values spread like hashes.

    Every node is merged into its smallest neighbour or itself, again and again, until no
    edge is left; a component is named by its smallest node. As the order of nodes is random,
    the graph shrinks by a constant factor each time.
    """
    spark = edges.sparkSession
    left = cut_lineage(edges.where("a != b").distinct(), spark)
    merged = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        step = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        step = cut_lineage(step, spark)
        merged.append(step)
        small = broadcast_if_small(step)
        ends = left.join(small.toDF("a", "_a"), "a").join(small.toDF("b", "_b"), "b")
        left = cut_lineage(ends.select(F.col("_a").alias("a"), F.col("_b").alias("b")).where("a != b").distinct(), spark)
    if not merged:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merged[0].toDF("node", "component")
    for step in merged[1:]:
        following = broadcast_if_small(step.toDF("component", "_next"))
        found = found.join(following, "component", "left").select("node", F.coalesce("_next", "component").alias("component"))
    return found
