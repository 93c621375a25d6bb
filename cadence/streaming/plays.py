"""Structured Streaming over the play log as it arrives.

Plays arrive as files (in order of ``received_at``) in a landing folder. Every query
here reads that folder with the file source, keeps its progress and state in a
checkpoint folder on shared storage, and writes to a sink that tolerates replays:

* the enriched stream goes to a Parquet file sink, which commits each micro-batch
  exactly once through its own log;
* running counts go to a changelog: each micro-batch writes the keys it changed into
  a folder named by its batch id (a replayed batch overwrites its own folder), and the
  current value of a key is its row from the latest batch;
* closed hours and first arrivals are written once, also into a folder per batch.

A stop at any point and a restart with the same checkpoint neither loses nor repeats
rows. The functions run with ``availableNow`` triggers: each call processes what has
arrived and returns, so a scheduler can call them repeatedly.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.time import parse_play_time
from cadence.operators.joins import enrich
from cadence.sources.tables import PLAYS_SCHEMA


def read_play_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The play log as a stream of Parquet files arriving in ``landing_dir``."""
    return (
        spark.readStream.schema(PLAYS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


# Keeps state on local disk, not in an executor's heap, and saves only what a batch changed.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set these for queries that start inside the block; a query keeps what it started with."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run(writer, checkpoint: str, drain: bool = False) -> None:
    """Process everything that has arrived, then return.

    ``drain`` also runs the batch without new rows that applies an advanced watermark
    (closing event-time windows), which an ``availableNow`` run leaves for later.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if drain:
        query = writer.trigger(processingTime="0 seconds").start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Enriched stream.
# ---------------------------------------------------------------------------


def enrich_stream(stream: DataFrame, songs: DataFrame) -> DataFrame:
    """Stream-static join of arriving plays to the catalog (``received_at`` kept)."""
    return enrich(stream, songs, keep=("received_at",))


def run_enrich_stream(stream: DataFrame, songs: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Write the enriched stream to a Parquet file sink, exactly once per input row."""
    _run(enrich_stream(stream, songs).writeStream.format("parquet").option("path", out_dir), checkpoint)


def read_file_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed rows of a streaming file sink (its log hides files of failed batches)."""
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------------------
# Running counts to a changelog.
# ---------------------------------------------------------------------------


def _changelog_writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    return write


def run_running_count(counts: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Maintain a streaming aggregate in ``table_dir`` as a changelog of updated keys."""
    _run(counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(table_dir)), checkpoint)


def read_changelog(spark: SparkSession, table_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current value of every key: its row from the latest batch that changed it."""
    full = T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])
    log = spark.read.schema(full).parquet(f"{table_dir}/batch=*")
    latest = Window.partitionBy(*keys).orderBy(F.desc("_batch"))
    return log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "_batch")


SONG_COUNTS_SCHEMA = T.StructType([T.StructField("song_id", T.StringType()), T.StructField("play_count", T.LongType())])
NIGHT_OWLS_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("night_plays", T.LongType())])


def song_counts_stream(stream: DataFrame) -> DataFrame:
    """Running plays per song id (NULL is one key)."""
    return stream.groupBy("song_id").agg(F.count(F.lit(1)).alias("play_count"))


def night_owls_stream(stream: DataFrame, start_hour: int = 0, end_hour: int = 5) -> DataFrame:
    """Running plays per listener that start in [``start_hour``, ``end_hour``)."""
    h = F.hour(parse_play_time("timestamp"))
    return stream.where((h >= start_hour) & (h < end_hour)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("night_plays")
    )


# ---------------------------------------------------------------------------
# Hourly windows with a lateness bound on arrival.
# ---------------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("play_count", T.LongType()),
        T.StructField("listeners", T.LongType()),
    ]
)


# Column metadata by which Spark knows an event time; ``withWatermark`` sets the same.
EVENT_TIME = {"spark.watermarkDelayMs": 0}


def hourly_listeners_stream(stream: DataFrame, allowed_lateness_hours: int = 2) -> DataFrame:
    """Plays per event-time hour and listener, counting a play only if it arrived at most
    ``allowed_lateness_hours`` after its hour ended.

    An hour closes when arrival time (``received_at``, which only grows in the landing
    order) has passed that bound, because no row can count in it after that; its rows are
    then emitted once and their state is dropped. The watermark therefore follows arrival
    time, while the groups end by their closing time, which is marked as an event time too.
    Plays that do not count still move the watermark; they share one group without a
    closing time, which is never emitted.
    """
    start = F.date_trunc("hour", parse_play_time("timestamp")).cast("timestamp_ntz")
    arrived = stream.withColumn("_arrival", F.col("received_at").cast("timestamp")).withWatermark("_arrival", "0 seconds")
    rows = arrived.withColumn("_start", start).withColumn(
        "_until", F.col("_start") + F.make_dt_interval(hours=F.lit(1 + allowed_lateness_hours))
    )
    counts = F.col("received_at") <= F.col("_until")
    # A play may arrive at the very end of the wait, so the hour closes just after it.
    closes = (F.col("_until") + F.expr("interval 1 millisecond")).cast("timestamp")
    plays = rows.select(
        F.when(counts, F.col("_start")).alias("window_start"),
        F.when(counts, F.col("user_id")).alias("user_id"),
        F.when(counts, closes).alias("_closes", metadata=EVENT_TIME),
    )
    return plays.groupBy("window_start", "_closes", "user_id").agg(F.count(F.lit(1)).alias("plays"))


def run_hourly_plays(listeners: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Write each closed hour once, with its plays and listeners, into its batch's folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy("window_start").agg(F.sum("plays").alias("play_count"), F.count("user_id").alias("listeners"))
        end = F.col("window_start") + F.expr("interval 1 hour")
        hours = hours.select("window_start", end.alias("window_end"), "play_count", "listeners")
        hours.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    _run(listeners.writeStream.outputMode("append").foreachBatch(write), checkpoint, drain=True)


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows written so far by a stream that writes one folder per batch."""
    return spark.read.schema(schema).parquet(f"{table_dir}/batch=*")


# ---------------------------------------------------------------------------
# First arrival of each play.
# ---------------------------------------------------------------------------

PLAY_KEY = ["user_id", "song_id", "timestamp", "duration_sec"]


def first_arrivals_stream(stream: DataFrame, retention_hours: int | None = None) -> DataFrame:
    """Per play that this batch brought (plays equal in user, song, time text and duration,
    NULL equal to NULL): its first arrival, and whether it ``is_new``.

    A streaming minimum remembers when a play first arrived and in which batch (a batch's
    ``current_timestamp`` stays the same when the batch is repeated after a stop).

    Without ``retention_hours`` every seen play is remembered, which is exact for any
    resend delay. With it, plays are remembered per stretch of arrival time, two stretches
    for each arrival: a resend up to ``retention_hours`` later shares one with the play's
    first arrival and is dropped; state older than both is forgotten.
    """
    rows = stream.withColumn("_batch", F.current_timestamp())
    keys = [F.col(c) for c in PLAY_KEY]
    if retention_hours is not None:
        rows = rows.withColumn("_arrival", F.col("received_at").cast("timestamp")).withWatermark("_arrival", "0 seconds")
        keys.append(F.window("_arrival", f"{2 * retention_hours} hours", f"{retention_hours} hours").alias("_stretch"))
    seen = rows.groupBy(*keys).agg(F.min("received_at").alias("received_at"), F.min("_batch").alias("_first"))
    return seen.select(*PLAY_KEY, "received_at", (F.col("_first") == F.current_timestamp()).alias("is_new"))


def run_dedupe(arrivals: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Write each play once, in the folder of the batch that brought it first.

    The state has an entry for every play, so it is kept on disk."""

    def write(batch: DataFrame, batch_id: int) -> None:
        plays = batch.groupBy(*PLAY_KEY).agg(F.min("received_at").alias("received_at"), F.bool_and("is_new").alias("is_new"))
        plays.where("is_new").drop("is_new").write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    with settings(arrivals.sparkSession, STATE_ON_DISK):
        _run(arrivals.writeStream.outputMode("update").foreachBatch(write), checkpoint)
