"""Per-listener ordered scans that survive a hot listener.

A window partitioned by listener alone sends all of one listener's plays to a single
task; a bot or a shared account can hold a large share of the log. These operators
partition by (listener, hour) instead and stitch hour boundaries together with a small
row per (listener, hour): each bucket is processed in parallel, the full rows are
shuffled once, and only one row per bucket (or per session segment) crosses bucket
boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.joins import tasks_for
from cadence.sources.storage import cut_lineage

_B = "_bucket"


def _seconds(n: int) -> Column:
    return F.make_dt_interval(secs=F.lit(n))


def session_segments(df: DataFrame, gap_seconds: int = 1800, user_col: str = "user_id", ts_col: str = "ts") -> DataFrame:
    """Split each (listener, hour) bucket into runs of plays without a longer gap.

    Adds ``_bucket`` (the hour) and ``_segment`` (time of the first play of the row's
    run within its bucket). A run starts at the bucket's first play and at each play
    more than ``gap_seconds`` after the previous play start; equal times share a run.
    Rows must have a non-NULL user and time. One shuffle, by (listener, hour), over a number of
    tasks that grows with the rows.
    """
    rows = df.withColumn(_B, F.date_trunc("hour", ts_col)).repartition(tasks_for(df), user_col, _B)
    w_in = Window.partitionBy(user_col, _B).orderBy(ts_col)
    prev = F.lag(ts_col).over(w_in)
    starts = prev.isNull() | (F.col(ts_col) > prev + _seconds(gap_seconds))
    marked = rows.withColumn("_is_start", starts)
    # Range frame (the default with an ordering), so equal times see each other.
    return marked.withColumn("_segment", F.max(F.when(F.col("_is_start"), F.col(ts_col))).over(w_in)).drop(
        "_is_start"
    )


def sessions(
    df: DataFrame,
    gap_seconds: int = 1800,
    user_col: str = "user_id",
    ts_col: str = "ts",
    value_col: str | None = None,
) -> DataFrame:
    """One row per session: ``session_start``, ``session_end``, ``plays`` and, with
    ``value_col``, ``value_sum`` (sum of its non-NULL values, NULL if none).

    A session starts at a listener's first play and again at each play more than
    ``gap_seconds`` after the previous play start. Rows are split into runs inside
    their hour and aggregated per run on the same partitioning, so the rows are read once
    and shuffled once. Across hours only aggregates move: an hour's first run continues
    the previous session when it starts within the gap of the listener's last play before
    that hour, and then takes that session's start.
    """
    gap = _seconds(gap_seconds)
    keys = [user_col, _B]
    aggs = [F.max(ts_col).alias("_end"), F.count(F.lit(1)).alias("_plays")]
    if value_col is not None:
        aggs.append(F.sum(value_col).alias("_value"))
    runs = session_segments(df, gap_seconds, user_col, ts_col).groupBy(*keys, "_segment").agg(*aggs)
    # The runs (about one row per session) feed both the per-hour table and the final
    # merge; materialising them keeps the rows from being read and shuffled twice.
    runs = cut_lineage(runs, df.sparkSession)

    hours = runs.groupBy(*keys).agg(
        F.min("_segment").alias("_first"), F.max("_segment").alias("_last"), F.max("_end").alias("_hour_end")
    )
    w_hours = Window.partitionBy(user_col).orderBy(_B)
    prev_end = F.lag("_hour_end").over(w_hours)
    hours = hours.withColumn("_continues", prev_end.isNotNull() & (F.col("_first") <= prev_end + gap))
    # Latest true session start of each hour (none when the hour only continues a session).
    hours = hours.withColumn(
        "_hour_start", F.when(F.col("_continues") & (F.col("_last") == F.col("_first")), None).otherwise(F.col("_last"))
    )
    hours = hours.withColumn(
        "_open", F.last("_hour_start", ignorenulls=True).over(w_hours.rowsBetween(Window.unboundedPreceding, -1))
    )
    resolved = runs.join(hours.select(*keys, "_first", "_continues", "_open"), keys, "inner")
    start = F.when(F.col("_continues") & (F.col("_segment") == F.col("_first")), F.col("_open")).otherwise(
        F.col("_segment")
    )
    out = [F.max("_end").alias("session_end"), F.sum("_plays").cast("bigint").alias("plays")]
    if value_col is not None:
        out.append(F.sum("_value").alias("value_sum"))
    return resolved.groupBy(user_col, start.alias("session_start")).agg(*out)


def next_row_within(
    df: DataFrame,
    order_cols: list[str],
    carry_cols: list[str],
    user_col: str = "user_id",
    ts_col: str = "ts",
) -> DataFrame:
    """Pair each row with the listener's next row in ``order_cols`` order.

    Adds ``next_<c>`` for every column in ``carry_cols`` (NULL for the listener's last
    row). ``order_cols`` must start with ``ts_col`` so that buckets are ordered and
    ``ts_col`` must be among ``carry_cols``. The first row of each bucket comes
    from a per-bucket ``min_by`` (a map-side aggregate); it is handed to the last row
    of the listener's previous bucket.
    """
    rows = df.withColumn(_B, F.date_trunc("hour", ts_col))
    keys = [user_col, _B]
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    w_in = Window.partitionBy(*keys).orderBy(*order)
    within = rows.select("*", *[F.lead(c).over(w_in).alias(f"next_{c}") for c in carry_cols])

    first = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*carry_cols), F.struct(*order_cols)).alias("_first")
    )
    handoff = first.select(
        *keys, F.lead("_first").over(Window.partitionBy(user_col).orderBy(_B)).alias("_hand")
    )
    out = within.join(handoff, keys, "inner").withColumn("_last", F.col(f"next_{ts_col}").isNull())
    for c in carry_cols:
        out = out.withColumn(f"next_{c}", F.when(F.col("_last"), F.col("_hand")[c]).otherwise(F.col(f"next_{c}")))
    return out.drop(_B, "_hand", "_last")
