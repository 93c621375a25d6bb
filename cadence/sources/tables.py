"""Declared schemas of the input tables and a Parquet reader that enforces them.

Schemas are declared, never inferred: a reader that infers types from one file can
silently change an analysis when a later file differs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("duration_sec", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SONGS_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("mood", T.StringType()),
    ]
)

PLAY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SONG_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("mood", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

SHOWN_SONGS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("mood", T.StringType()),
        T.StructField("shown_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "plays": PLAYS_SCHEMA,
    "songs": SONGS_SCHEMA,
    "play_lines": PLAY_LINES_SCHEMA,
    "song_changes": SONG_CHANGES_SCHEMA,
    "shown_songs": SHOWN_SONGS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Column pruning and filters applied later reach the Parquet scan, so a query that
    needs two columns reads only those two.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
