"""Data quality of the play log: validation, deduplication and combining sources.

The log has no play id, so the same play can be stored more than once (exact copies,
or resends with a later ``received_at``). Raw delivered files can arrive twice under
another name. These analyses find and remove such repeats without dropping real plays.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.time import parse_play_time, play_time_is_valid
from cadence.operators.joins import broadcast_if_small
from cadence.sources.play_lines import (
    SCAN_PLAY_FILES_SQL,
    SQL_LINES,
    classify_play_lines,
    load_play_files,
    scan_play_files,
)
from cadence.sources.storage import cut_lineage

log = logging.getLogger(__name__)

PLAY_COLUMNS = ["user_id", "song_id", "timestamp", "duration_sec", "received_at"]

# Reasons a stored play is invalid, in the order they are tested.
PLAY_RULES = ("missing_user", "missing_song", "bad_timestamp", "bad_duration")


def play_reason() -> F.Column:
    """First rule a play row breaks, or NULL for a valid row."""
    return (
        F.when(F.col("user_id").isNull() | (F.col("user_id") == ""), "missing_user")
        .when(F.col("song_id").isNull() | (F.col("song_id") == ""), "missing_song")
        .when(~play_time_is_valid("timestamp"), "bad_timestamp")
        .when(F.col("duration_sec").isNull() | (F.col("duration_sec") < 0), "bad_duration")
    )


def validate_plays(plays: DataFrame) -> DataFrame:
    """Every play row, unchanged, with ``reason`` (NULL when valid)."""
    return plays.select(*PLAY_COLUMNS, play_reason().alias("reason"))


_SQL_REASON = """CASE
  WHEN user_id IS NULL OR user_id = '' THEN 'missing_user'
  WHEN song_id IS NULL OR song_id = '' THEN 'missing_song'
  WHEN ts IS NULL THEN 'bad_timestamp'
  WHEN duration_sec IS NULL OR duration_sec < 0 THEN 'bad_duration' END"""

VALIDATE_PLAYS_SQL = (
    "WITH p AS (SELECT *, CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') "
    "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') END AS ts FROM plays)\n"
    "SELECT user_id, song_id, \"timestamp\", duration_sec, received_at, " + _SQL_REASON + " AS reason FROM p"
)


def write_validated(plays: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid rows to a clean table and invalid rows, with reason, to a quarantine."""
    tagged = validate_plays(plays)
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def play_quality_report(plays: DataFrame) -> DataFrame:
    """Row counts per date of arrival and reason ('valid' for valid rows)."""
    tagged = plays.select(
        F.to_date("received_at").alias("received_date"), F.coalesce(play_reason(), F.lit("valid")).alias("reason")
    )
    return tagged.groupBy("received_date", "reason").agg(F.count(F.lit(1)).alias("rows"))


PLAY_QUALITY_REPORT_SQL = (
    VALIDATE_PLAYS_SQL.split("SELECT user_id")[0]
    + "SELECT CAST(received_at AS DATE) AS received_date, coalesce(" + _SQL_REASON + ", 'valid') AS reason, "
    "count(*) AS \"rows\" FROM p GROUP BY ALL"
)


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """One row per play (equal user, song, time text and duration; NULL equals NULL),
    with its earliest ``received_at``.

    A grouped minimum, merged map-side: repeats of one play meet in one task, and a
    hot song or listener only adds distinct keys, not a hot key.
    """
    return plays.groupBy("user_id", "song_id", "timestamp", "duration_sec").agg(
        F.min("received_at").alias("received_at")
    )


DEDUPE_PLAYS_SQL = """
SELECT user_id, song_id, "timestamp", duration_sec, min(received_at) AS received_at
FROM plays GROUP BY user_id, song_id, "timestamp", duration_sec
"""


def union_play_sources(plays: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored log (source 'log') and the plays accepted from raw files (source 'file')."""
    stored = plays.select(
        "user_id",
        "song_id",
        parse_play_time("timestamp").alias("timestamp"),
        "duration_sec",
        F.lit("log").alias("source"),
    )
    delivered = scan_play_files(lines).select(
        "user_id", "song_id", "timestamp", "duration_sec", F.lit("file").alias("source")
    )
    return stored.unionByName(delivered)


UNION_PLAY_SOURCES_SQL = (
    SCAN_PLAY_FILES_SQL.replace("SELECT file_name, line_no, f[1] AS user_id", ", files AS (SELECT file_name, line_no, f[1] AS user_id", 1)
    .rstrip()
    + "),\n"
    + "logs AS (SELECT *, CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') "
    "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') END AS ts FROM plays)\n"
    "SELECT user_id, song_id, ts AS \"timestamp\", duration_sec, 'log' AS source FROM logs\n"
    "UNION ALL SELECT user_id, song_id, \"timestamp\", duration_sec, 'file' FROM files\n"
)


def dedupe_delivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once with identical content, each with the kept copy.

    Files are grouped by a content fingerprint (line count and two order-independent
    sums of hashes of (line_no, line)); the smallest file name of each group is kept.
    Each claimed copy is then verified line by line against its kept file, so a hash
    collision can never drop a file's plays.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.hash("line_no", "line").cast("bigint")
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    groups = prints.groupBy("lines", "_h1", "_h2").agg(
        F.min("file_name").alias("kept_file"), F.count(F.lit(1)).alias("_n")
    )
    claimed = (
        prints.join(groups.where(F.col("_n") > 1), ["lines", "_h1", "_h2"])
        .where(F.col("file_name") != F.col("kept_file"))
        .select("file_name", "kept_file", "lines")
    )
    claimed_b = broadcast_if_small(claimed)
    copy_lines = lines.join(claimed_b.select("file_name", "kept_file"), "file_name").select(
        "file_name", "kept_file", "line_no", F.col("line").alias("_copy_line")
    )
    kept_lines = lines.join(
        claimed_b.select(F.col("kept_file").alias("file_name")).distinct(), "file_name", "left_semi"
    ).select(F.col("file_name").alias("kept_file"), "line_no", F.col("line").alias("_kept_line"))
    mismatched = (
        copy_lines.join(kept_lines, ["kept_file", "line_no"], "left")
        .where(~F.col("_copy_line").eqNullSafe(F.col("_kept_line")))
        .select("file_name")
        .distinct()
    )
    return claimed.join(mismatched, "file_name", "left_anti")


DEDUPE_DELIVERED_FILES_SQL = """
WITH f AS (SELECT file_name, count(*) AS lines, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS body
           FROM play_lines GROUP BY file_name),
g AS (SELECT *, min(file_name) OVER (PARTITION BY lines, body) AS kept_file FROM f)
SELECT file_name, kept_file, lines FROM g WHERE file_name <> kept_file
"""


def load_unique_play_files(lines: DataFrame) -> DataFrame:
    """Accepted plays of raw files, with repeated deliveries of a file loaded once."""
    copies = dedupe_delivered_files(lines).select("file_name")
    return scan_play_files(lines.join(copies, "file_name", "left_anti"))


def load_play_files_once(lines: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Load raw files into a play table, each file's content once; one row per file.

    Accepted plays and rejected lines (with their reason) of every file that repeats no
    other are written as two tables, each replaced whole, so a rerun adds nothing. The
    report counts every file's lines by kind and names the loaded file it is a copy of.
    """
    copies = cut_lineage(dedupe_delivered_files(lines), lines.sparkSession)
    copies = broadcast_if_small(copies.select("file_name", F.col("kept_file").alias("copy_of")))
    load_play_files(lines.join(copies, "file_name", "left_anti"), accepted_path, quarantine_path)

    def lines_of(status: str, name: str) -> F.Column:
        return F.count_if(F.col("status") == status).alias(name)

    files = classify_play_lines(lines).groupBy("file_name").agg(
        lines_of("accepted", "accepted"), lines_of("quarantined", "rejected"), lines_of("skipped", "skipped")
    )
    loaded = F.when(F.col("copy_of").isNull(), F.col("accepted")).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows")
    return files.join(copies, "file_name", "left").select("file_name", "copy_of", "accepted", "rejected", "skipped", loaded)


PLAY_FILE_LOAD_SQL = SQL_LINES + """
, b AS (SELECT file_name, count(*) AS lines, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS body
        FROM play_lines GROUP BY file_name),
k AS (SELECT file_name, lines, min(file_name) OVER (PARTITION BY lines, body) AS kept FROM b),
n AS (SELECT file_name, count(*) FILTER (reason IS NULL) AS accepted, count(reason) AS rejected FROM r GROUP BY file_name)
SELECT file_name, nullif(kept, file_name) AS copy_of, coalesce(accepted, 0) AS accepted, coalesce(rejected, 0) AS rejected,
       lines - coalesce(accepted, 0) - coalesce(rejected, 0) AS skipped,
       CASE WHEN kept = file_name THEN coalesce(accepted, 0) ELSE 0 END AS loaded_rows
FROM k LEFT JOIN n USING (file_name)
"""
