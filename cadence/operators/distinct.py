"""Approximate distinct counts that are exact for small groups.

A theta sketch keeps the smallest hashes of the values it has seen: all of them while
they fit, so small groups are counted exactly, and a fixed number beyond that. Sketches
are merged map-side, so the count costs one sketch per group per task instead of a
shuffle of every distinct pair, and the input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketched_distinct_count(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    out_col: str,
    log_entries: int = 12,
    extra_aggs: Sequence = (),
) -> DataFrame:
    """Per group, an estimate of the distinct non-NULL ``value_col`` values.

    Exact for groups of up to 2 ** ``log_entries`` values; beyond, the standard error is
    2 ** (-``log_entries`` / 2) of the count. ``extra_aggs`` are aggregate columns computed
    in the same pass (e.g. an exact row count).
    """
    sketch = F.theta_sketch_agg(value_col, log_entries)
    return df.groupBy(*group_cols).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias(out_col), *extra_aggs)
