"""Exact order statistics from value counts.

Sorting every row of a group into one task does not survive a hot group. Counting
rows per (group, value) first shrinks a group to its distinct values (seconds
listened take a few thousand values however many plays there are); a running sum over
those counts then finds the value at any rank exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_at_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fraction: float,
    out_col: str,
    n_col: str = "n",
) -> DataFrame:
    """Per group, the value at 1-based position ceil(fraction * n) in ascending order."""
    keys = list(group_cols)
    counts = df.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys,
        value_col,
        F.sum("_c").over(w_run).alias("_cum"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    target = F.greatest(F.ceil(F.col("_n") * F.lit(fraction)), F.lit(1))
    return ranked.where(F.col("_cum") >= target).groupBy(*keys).agg(
        F.first("_n").cast("bigint").alias(n_col),
        F.min(value_col).alias(out_col),
    )
