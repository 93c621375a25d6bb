"""Reading delivered CSV play files from their raw lines.

Upstream systems deliver the play log as CSV files whose lines are stored one row per
line (file name, line number, text). Parsing the lines with column expressions rather
than a CSV reader keeps every line accounted for: each one is accepted as a play,
skipped (headers, blank lines, comments) or quarantined with the first reason it
fails. All of it is one narrow, code-generated projection; no line leaves the JVM.

Line rules:

* drop one trailing carriage return; on line 1 also drop a leading byte-order mark;
* skip the header ``user_id,song_id,timestamp,duration_sec``, empty lines and lines
  starting with ``#``;
* split on commas; a field wholly enclosed in double quotes loses the quotes;
* accept exactly four fields with non-empty user and song ids, a real time of the
  form ``yyyy-MM-dd HH:mm:ss`` and a duration that is empty (NULL) or an optional
  minus sign and digits within the int range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.time import parse_play_time

PLAY_FILE_HEADER = "user_id,song_id,timestamp,duration_sec"
BYTE_ORDER_MARK = "\ufeff"

# Reasons, in the order they are tested.
REASONS = ("field_count", "missing_key", "bad_timestamp", "bad_duration")


def _unquote(f: Column) -> Column:
    enclosed = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    return F.when(enclosed, f.substr(F.lit(2), F.length(f) - 2)).otherwise(f)


def classify_play_lines(lines: DataFrame) -> DataFrame:
    """Tag every raw line: ``status`` is 'skipped', 'accepted' or 'quarantined'.

    Adds the parsed play columns (meaningful for accepted lines) and ``reason`` (the
    first failed rule for quarantined lines).
    """
    line = F.col("line")
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    text = F.when(
        (F.col("line_no") == 1) & no_cr.startswith(BYTE_ORDER_MARK), no_cr.substr(F.lit(2), F.length(no_cr))
    ).otherwise(no_cr)
    df = lines.withColumn("_text", text)
    skipped = (F.col("_text") == PLAY_FILE_HEADER) | (F.col("_text") == "") | F.col("_text").startswith("#")
    df = df.withColumn("_f", F.transform(F.split(F.col("_text"), ",", -1), _unquote))

    f = F.col("_f")
    user, song, ts_text, dur_text = f[0], f[1], f[2], f[3]
    ts = parse_play_time(ts_text)
    dur = dur_text.try_cast("int")
    dur_ok = (dur_text == "") | (dur_text.rlike(r"^-?[0-9]+\z") & dur.isNotNull())
    reason = (
        F.when(F.size(f) != 4, "field_count")
        .when((user == "") | (song == ""), "missing_key")
        .when(ts.isNull(), "bad_timestamp")
        .when(~dur_ok, "bad_duration")
    )
    status = F.when(skipped, "skipped").when(reason.isNull(), "accepted").otherwise("quarantined")
    return df.select(
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        F.when(~skipped, reason).alias("reason"),
        F.when(F.size(f) == 4, user).alias("user_id"),
        F.when(F.size(f) == 4, song).alias("song_id"),
        F.when(F.size(f) == 4, ts).alias("timestamp"),
        F.when((F.size(f) == 4) & (dur_text != ""), dur).alias("duration_sec"),
    )


def accepted_plays(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed plays, keyed by (file_name, line_no)."""
    return classified.where(F.col("status") == "accepted").select(
        "file_name", "line_no", "user_id", "song_id", "timestamp", "duration_sec"
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that fail the play schema, as stored, with the first reason."""
    return classified.where(F.col("status") == "quarantined").select("file_name", "line_no", "line", "reason")


def scan_play_files(lines: DataFrame) -> DataFrame:
    """Accepted plays from raw delivered lines (files delivered twice give rows from both)."""
    return accepted_plays(classify_play_lines(lines))


def quarantine_play_lines(lines: DataFrame) -> DataFrame:
    """Raw lines that fail the play schema, with the first reason."""
    return quarantined_lines(classify_play_lines(lines))


def load_play_files(lines: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted plays and quarantined lines as two Parquet tables.

    Both come from one classification of the lines; each table is replaced whole.
    """
    classified = classify_play_lines(lines)
    accepted_plays(classified).write.mode("overwrite").parquet(accepted_path)
    quarantined_lines(classified).write.mode("overwrite").parquet(quarantine_path)


SQL_LINES = """
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t0 FROM play_lines),
c AS (SELECT *, CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t FROM l),
s AS (SELECT *, list_transform(string_split(t, ','), lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"')
              AND ends_with(f, '"') THEN f[2:length(f)-1] ELSE f END) AS f
      FROM c WHERE NOT (t = 'user_id,song_id,timestamp,duration_sec' OR t = '' OR starts_with(t, '#'))),
r AS (SELECT *, CASE
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN f[1] = '' OR f[2] = '' THEN 'missing_key'
        WHEN NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
             OR try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_timestamp'
        WHEN NOT (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
             THEN 'bad_duration' END AS reason FROM s)
"""

SCAN_PLAY_FILES_SQL = SQL_LINES + """
SELECT file_name, line_no, f[1] AS user_id, f[2] AS song_id, strptime(f[3], '%Y-%m-%d %H:%M:%S') AS "timestamp",
       CASE WHEN f[4] = '' THEN NULL ELSE CAST(f[4] AS INTEGER) END AS duration_sec
FROM r WHERE reason IS NULL
"""

QUARANTINE_PLAY_LINES_SQL = SQL_LINES + """
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""
