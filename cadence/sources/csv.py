"""Typed CSV scans of a play log and a song catalog, as delivered by upstream systems.

The files have a header line; columns bind by position to a declared schema. A
malformed integer becomes NULL rather than failing the scan. A double quote inside a quoted
field is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadence.functions.time import parse_play_time
from cadence.sources.tables import SONGS_SCHEMA

PLAYS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("duration_sec", T.IntegerType()),
    ]
)


def read_plays_csv(spark: SparkSession, path: str, parse_time: bool = True) -> DataFrame:
    """Play log from CSV; ``timestamp`` parsed strictly to TIMESTAMP_NTZ unless asked not to."""
    df = spark.read.schema(PLAYS_CSV_SCHEMA).options(header="true", mode="PERMISSIVE", escape='"').csv(path)
    if parse_time:
        df = df.withColumn("timestamp", parse_play_time("timestamp"))
    return df


def read_songs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Song catalog from CSV."""
    return spark.read.schema(SONGS_SCHEMA).options(header="true", escape='"').csv(path)


def write_plays_csv(df: DataFrame, path: str) -> None:
    """Write a play log as CSV with a header (times as ``yyyy-MM-dd HH:mm:ss``).

    Values keep their surrounding spaces: an id with a trailing space is a different id.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
