"""Loading the play log into tables that are maintained day by day.

* A date-partitioned copy of the log, where one day can be reloaded alone.
* A running per-song statistics table, merged one arrival day at a time, that can be
  stopped and resumed and never counts a day twice.

Both live on shared storage; nothing is kept in driver or executor memory between
steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.time import ntz_literal, parse_play_time
from cadence.operators.joins import tasks_for
from cadence.sources.sinks import write_parquet
from cadence.sources.storage import read_if_present
from cadence.sources.tables import PLAYS_SCHEMA

# ---------------------------------------------------------------------------
# Date-partitioned log.
# ---------------------------------------------------------------------------


def with_play_date(plays: DataFrame) -> DataFrame:
    """Plays with ``play_date``: the date of the strictly parsed time, NULL if unreadable."""
    return plays.withColumn("play_date", F.to_date(parse_play_time("timestamp")))


def load_plays_by_date(plays: DataFrame, table_dir: str) -> None:
    """Write the whole log into ``table_dir`` partitioned by ``play_date``.

    Rows whose time is unreadable go to the NULL-date partition. A task sorts its rows by
    date to write them, so they are first dealt over tasks in ranges of dates; a day too
    large for one task is shared by several.
    """
    dealt = with_play_date(plays).repartitionByRange(tasks_for(plays), "play_date", "received_at", "user_id", "song_id")
    write_parquet(dealt, table_dir, partition_by=["play_date"])


def reload_play_date(plays: DataFrame, table_dir: str, day: dt.date | None) -> None:
    """Replace only the partition of ``day`` (``None`` is the NULL-date partition)."""
    dated = with_play_date(plays)
    rows = dated.where(F.col("play_date").isNull() if day is None else F.col("play_date") == F.lit(day))
    # Written to the partition's own folder, so that a day without plays empties it.
    name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
    write_parquet(rows.drop("play_date"), f"{table_dir}/play_date={name}")


def partition_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per ``play_date`` partition of a loaded table."""
    schema = T.StructType(PLAYS_SCHEMA.fields + [T.StructField("play_date", T.DateType())])
    table = spark.read.schema(schema).parquet(table_dir)
    return table.groupBy("play_date").agg(F.count(F.lit(1)).alias("row_count"))


def daily_plays_load(spark: SparkSession, plays: DataFrame, table_dir: str, reload_day: dt.date | None = None) -> DataFrame:
    """Load the log by play date, optionally reload one day, and return rows per partition."""
    load_plays_by_date(plays, table_dir)
    if reload_day is not None:
        reload_play_date(plays, table_dir, reload_day)
    return partition_counts(spark, table_dir)


# ---------------------------------------------------------------------------
# Running per-song statistics.
# ---------------------------------------------------------------------------

_STATE_COLUMNS = ["song_id", "play_count", "duration_sum", "duration_count"]
_LEDGER_SCHEMA = T.StructType([T.StructField("batch_date", T.DateType())])
_STATE_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("play_count", T.LongType()),
        T.StructField("duration_sum", T.LongType()),
        T.StructField("duration_count", T.LongType()),
    ]
)


def _batch_stats(batch: DataFrame) -> DataFrame:
    return batch.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.coalesce(F.sum(F.col("duration_sec").cast("bigint")), F.lit(0)).cast("bigint").alias("duration_sum"),
        F.count("duration_sec").alias("duration_count"),
    )


def merge_song_stats(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Running state plus one batch of plays (NULL song id is one key)."""
    both = state.select(*_STATE_COLUMNS).unionByName(_batch_stats(batch))
    return both.groupBy("song_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in _STATE_COLUMNS[1:]])


def _merged_dates(spark: SparkSession, work_dir: str) -> DataFrame:
    found = read_if_present(spark, f"{work_dir}/ledger", _LEDGER_SCHEMA)
    return spark.createDataFrame([], _LEDGER_SCHEMA) if found is None else found


def update_song_stats(spark: SparkSession, plays: DataFrame, work_dir: str) -> dt.date | None:
    """Merge the arrival days of ``plays`` that aren't final yet into the running table.

    Days are taken in date order. After a day is merged, the full state is written as
    a snapshot named by that day, then the day is appended to a ledger. Plays may still
    have arrived on the last merged day since then, so a rerun merges that day again,
    whole, into the snapshot before it, and goes on from there. A day whose ledger entry
    was lost to a stop rewrites the same snapshot. Returns the last merged day.
    """
    merged = _merged_dates(spark, work_dir).distinct().orderBy(F.desc("batch_date")).limit(2).collect()
    pending = plays.select(F.to_date("received_at").alias("_day")).distinct()
    if merged:
        pending = pending.where(F.col("_day") >= F.lit(merged[0][0]))
    last = merged[1][0] if len(merged) > 1 else None
    days = sorted(r[0] for r in pending.collect() if r[0] is not None)
    for day in days:
        if last is None:
            state = spark.createDataFrame([], _STATE_SCHEMA)
        else:
            state = spark.read.parquet(f"{work_dir}/state/{last.isoformat()}")
        # A range on the arrival time itself reaches the Parquet scan, so a log stored
        # in arrival order is read one day at a time.
        start = dt.datetime.combine(day, dt.time())
        batch = plays.where(
            (F.col("received_at") >= ntz_literal(start)) & (F.col("received_at") < ntz_literal(start + dt.timedelta(days=1)))
        )
        merge_song_stats(state, batch).write.mode("overwrite").parquet(f"{work_dir}/state/{day.isoformat()}")
        spark.createDataFrame([(day,)], _LEDGER_SCHEMA).write.mode("append").parquet(f"{work_dir}/ledger")
        last = day
    return last if days or not merged else merged[0][0]


def song_stats_table(spark: SparkSession, work_dir: str, last: dt.date | None) -> DataFrame:
    """The running table after the last merged day, with the mean seconds listened."""
    if last is None:
        state = spark.createDataFrame([], _STATE_SCHEMA)
    else:
        state = spark.read.parquet(f"{work_dir}/state/{last.isoformat()}")
    return state.select(
        *_STATE_COLUMNS,
        F.when(F.col("duration_count") > 0, F.col("duration_sum") / F.col("duration_count")).alias("avg_duration_sec"),
    )


def incremental_song_stats(spark: SparkSession, plays: DataFrame, work_dir: str) -> DataFrame:
    """Bring the running per-song table up to date and return it."""
    last = update_song_stats(spark, plays, work_dir)
    return song_stats_table(spark, work_dir, last)


DAILY_PLAYS_LOAD_SQL = """
SELECT CAST(CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
            THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS DATE) AS play_date, count(*) AS row_count
FROM plays GROUP BY ALL
"""

INCREMENTAL_SONG_STATS_SQL = """
SELECT song_id, count(*) AS play_count, CAST(coalesce(sum(duration_sec), 0) AS BIGINT) AS duration_sum,
       count(duration_sec) AS duration_count, sum(duration_sec) / count(duration_sec) AS avg_duration_sec
FROM plays GROUP BY song_id
"""
