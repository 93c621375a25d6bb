"""Joins of the play log to the catalog, with a size-checked broadcast.

The catalog does not grow with the log, so it is normally broadcast and the log is
never shuffled for the join. The broadcast is decided by an actual row count against
a bound, never assumed: beyond the bound the join is left to Spark's sort-merge plan,
where adaptive execution splits the partition of a hot song (one song can hold a
tenth of all plays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.time import parse_play_time

# Largest side broadcast to every executor, in rows. A catalog row is ~100 bytes, so
# this keeps a broadcast hash relation in the low hundreds of megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows; otherwise leave it."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


ENRICHED_COLUMNS = ["song_id", "user_id", "timestamp", "duration_sec", "title", "artist", "genre", "mood"]


def enrich(
    plays: DataFrame,
    songs: DataFrame,
    keep: tuple[str, ...] = (),
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    keep_catalog: tuple[str, ...] = (),
) -> DataFrame:
    """Each play joined to every catalog row with an identical ``song_id``.

    Inner join: plays of unknown songs and plays with a NULL ``song_id`` drop out, and a
    song id repeated in the catalog yields one row per catalog row. ``timestamp`` is the
    play's text parsed strictly (NULL when not a real time); rows are kept either way.
    ``keep`` and ``keep_catalog`` name extra play and catalog columns to carry.
    """
    catalog = broadcast_if_small(
        songs.select("song_id", "title", "artist", "genre", "mood", *keep_catalog), max_broadcast_rows
    )
    log = plays.select("user_id", "song_id", "timestamp", "duration_sec", *keep)
    joined = log.join(catalog, "song_id", "inner")
    return joined.select(
        "song_id",
        "user_id",
        parse_play_time("timestamp").alias("timestamp"),
        "duration_sec",
        "title",
        "artist",
        "genre",
        "mood",
        *keep,
        *keep_catalog,
    )


def with_scalar_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global total, a cell list) to every row.

    The one-row side is broadcast and met through an equi-join on a constant key, so
    every task reads it locally and ``df`` is not moved.
    """
    left = df.withColumn("_one", F.lit(1))
    right = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return left.join(right, "_one").drop("_one")


# Rows that one task sorts at once, about.
ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame) -> int:
    """Tasks over which to deal the rows of ``df``: more for a larger table, so that the memory
    of one doesn't grow with it."""
    return max(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // ROWS_PER_TASK)
