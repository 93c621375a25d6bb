"""Shared preparation of the play log and reference SQL fragments.

The SQL fragments state, in DuckDB's dialect, what the analyses compute; the tests
run them over the same tables and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.time import parse_play_time


def timed_plays(plays: DataFrame) -> DataFrame:
    """Plays with ``ts``: the strictly parsed play time (NULL when not a real time)."""
    return plays.withColumn("ts", parse_play_time("timestamp"))


def valid_time_plays(plays: DataFrame, require_user: bool = False, require_song: bool = False) -> DataFrame:
    """Plays whose time reads as a real time, optionally with non-NULL ids."""
    df = timed_plays(plays).where(F.col("ts").isNotNull())
    if require_user:
        df = df.where(F.col("user_id").isNotNull())
    if require_song:
        df = df.where(F.col("song_id").isNotNull())
    return df


def non_negative_seconds(col: str = "duration_sec"):
    """Seconds listened counting only non-NULL, non-negative values (others add 0)."""
    return F.when(F.col(col) >= 0, F.col(col)).otherwise(F.lit(0))


# DuckDB: the play log with its strictly parsed time, and the enriched log.
SQL_TIMED_PLAYS = (
    "p AS (SELECT *, CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') "
    "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') END AS ts FROM plays)"
)
SQL_ENRICHED = (
    "e AS (SELECT p.song_id, p.user_id, p.ts, p.duration_sec, s.title, s.artist, s.genre, s.mood "
    "FROM p JOIN songs s ON p.song_id = s.song_id)"
)
SQL_WITH = "WITH " + SQL_TIMED_PLAYS + ",\n" + SQL_ENRICHED + "\n"
SQL_WITH_PLAYS = "WITH " + SQL_TIMED_PLAYS + "\n"
