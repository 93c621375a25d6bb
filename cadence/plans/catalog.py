"""The song catalog: key checks, links to the log, label hygiene and change history.

The catalog is a dimension of bounded size (it does not grow with the log); the
change feed is smaller still. Joins of the log against either are broadcast after a
row-count check, so the log is scanned once and never shuffled for them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.sources.storage import read_if_present
from cadence.functions.time import parse_play_time
from cadence.operators.joins import broadcast_if_small

log = logging.getLogger(__name__)

SONG_COLUMNS = ["song_id", "title", "artist", "genre", "mood"]
ATTRIBUTES = ["title", "artist", "genre", "mood"]


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


# ---------------------------------------------------------------------------
# Keys and links.
# ---------------------------------------------------------------------------


def catalog_key_check(songs: DataFrame) -> DataFrame:
    """Song ids held by two or more catalog rows: ``copies`` and distinct ``versions``
    (title, artist, genre and mood compared with NULL equal to NULL)."""
    copies = songs.groupBy("song_id").agg(_count("copies")).where(F.col("copies") >= 2)
    versions = songs.select(*SONG_COLUMNS).distinct().groupBy("song_id").agg(_count("versions"))
    return copies.join(versions, "song_id").select("song_id", "copies", "versions")


CATALOG_KEY_CHECK_SQL = """
WITH c AS (SELECT song_id, count(*) AS copies FROM songs GROUP BY song_id HAVING count(*) >= 2),
v AS (SELECT song_id, count(*) AS versions FROM (SELECT DISTINCT * FROM songs) GROUP BY song_id)
SELECT c.song_id, copies, versions FROM c JOIN v ON c.song_id IS NOT DISTINCT FROM v.song_id
"""


def check_catalog_keys(songs: DataFrame, fail: bool = False) -> int:
    """Warn (or raise, with ``fail``) when the catalog repeats a song id; returns how many do."""
    repeated = catalog_key_check(songs)
    n, conflicting = repeated.agg(
        F.count(F.lit(1)), F.coalesce(F.sum((F.col("versions") > 1).cast("int")), F.lit(0))
    ).first()
    if n:
        msg = f"catalog repeats {n} song ids ({conflicting} with conflicting copies)"
        if fail:
            raise ValueError(msg)
        log.warning(msg)
    return n


def orphan_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Song ids of the log that match no catalog row, with plays and distinct listeners."""
    known = broadcast_if_small(songs.select("song_id").distinct())
    orphans = plays.where(F.col("song_id").isNotNull()).join(known, "song_id", "left_anti")
    return orphans.groupBy("song_id").agg(_count("play_count"), F.countDistinct("user_id").alias("listeners"))


ORPHAN_PLAYS_SQL = """
SELECT song_id, count(*) AS play_count, count(DISTINCT user_id) AS listeners FROM plays
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
GROUP BY song_id
"""


def unplayed_songs(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct catalog rows whose song id no play refers to.

    The log is reduced to its distinct song ids (map-side, bounded by the catalog plus
    unknown ids) before the anti-join.
    """
    played = plays.where(F.col("song_id").isNotNull()).select("song_id").distinct()
    return songs.select(*SONG_COLUMNS).distinct().join(played, "song_id", "left_anti")


UNPLAYED_SONGS_SQL = """
SELECT DISTINCT * FROM songs WHERE song_id NOT IN (SELECT song_id FROM plays WHERE song_id IS NOT NULL)
"""


# White space in any script.
_SPACE = r"[\t-\r\x{85}\p{Z}]"


def label_variants(songs: DataFrame) -> DataFrame:
    """Genre and mood values that differ only by case or surrounding white space from
    another stored value, with their normalised form and catalog row counts."""
    parts = []
    for column in ("genre", "mood"):
        values = songs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(_count("songs"))
        parts.append(
            values.select(
                F.lit(column).alias("column_name"),
                "value",
                F.lower(F.regexp_replace("value", f"^{_SPACE}+|{_SPACE}+$", "")).alias("normalized"),
                "songs",
            )
        )
    allv = parts[0].unionByName(parts[1])
    w = Window.partitionBy("column_name", "normalized")
    return allv.withColumn("_k", F.count(F.lit(1)).over(w)).where(F.col("_k") >= 2).drop("_k")


LABEL_VARIANTS_SQL = """
WITH v AS (SELECT 'genre' AS column_name, genre AS value, count(*) AS songs FROM songs WHERE genre IS NOT NULL GROUP BY genre
           UNION ALL
           SELECT 'mood', mood, count(*) FROM songs WHERE mood IS NOT NULL GROUP BY mood),
n AS (SELECT *, lower(regexp_replace(value, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')) AS normalized FROM v)
SELECT column_name, value, normalized, songs FROM n
QUALIFY count(*) OVER (PARTITION BY column_name, normalized) >= 2
"""


# ---------------------------------------------------------------------------
# Change feed.
# ---------------------------------------------------------------------------


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The feed with repeated deliveries removed (rows with equal change_id are copies)."""
    return changes.dropDuplicates(["change_id"])


def catalog_upsert(songs: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after applying the feed: each changed song's last change wins
    (latest ``changed_at``, then larger ``change_id``); an upsert replaces all its rows
    with one, a delete removes it. Unchanged songs keep their distinct rows."""
    last = (
        distinct_changes(changes)
        .withColumn(
            "_r",
            F.row_number().over(Window.partitionBy("song_id").orderBy(F.desc("changed_at"), F.desc("change_id"))),
        )
        .where(F.col("_r") == 1)
    )
    changed_ids = broadcast_if_small(last.select("song_id"))
    kept = songs.select(*SONG_COLUMNS).distinct().join(changed_ids, "song_id", "left_anti")
    upserts = last.where(F.col("op") == "upsert").select(*SONG_COLUMNS)
    return kept.unionByName(upserts)


CATALOG_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM song_changes ORDER BY change_id),
l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT * FROM (SELECT DISTINCT * FROM songs) s WHERE song_id NOT IN (SELECT song_id FROM l)
UNION ALL
SELECT song_id, title, artist, genre, mood FROM l WHERE op = 'upsert'
"""


def upsert_catalog_table(spark: SparkSession, table_dir: str, songs: DataFrame, changes: DataFrame) -> int:
    """Apply the feed to a catalog table kept as numbered versions under ``table_dir``.

    The table is Parquet partitioned by ``version``; readers take the highest version
    (:func:`read_catalog_table`). Applying a feed writes the next version only when the
    merged catalog differs from the current one, so applying the same feed again
    changes nothing. The first call seeds the table from ``songs``. Returns the current
    version number.
    """
    current = read_catalog_table(spark, table_dir)
    if current is None:
        base, version = songs.select(*SONG_COLUMNS), 0
        base.withColumn("version", F.lit(0)).write.mode("append").partitionBy("version").parquet(table_dir)
    else:
        base, version = current
    merged = catalog_upsert(base, changes)
    changed = merged.exceptAll(base).limit(1).count() + base.exceptAll(merged).limit(1).count()
    if not changed:
        return version
    nxt = version + 1
    (
        merged.withColumn("version", F.lit(nxt))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(table_dir)
    )
    return nxt


def read_catalog_table(spark: SparkSession, table_dir: str) -> tuple[DataFrame, int] | None:
    """Latest version of a catalog table written by :func:`upsert_catalog_table`."""
    table = read_if_present(spark, table_dir)
    if table is None:
        return None
    latest = table.select(F.max("version")).first()[0]
    if latest is None:
        return None
    return table.where(F.col("version") == latest).select(*SONG_COLUMNS), int(latest)


def catalog_history(songs: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each song with the period it was valid.

    Distinct catalog rows are versions valid since always (``valid_from`` NULL) until
    the song's first change. Each upsert is a version from its ``changed_at`` until the
    song's next change. Deletes end versions and add none.
    """
    feed = distinct_changes(changes)
    w = Window.partitionBy("song_id").orderBy("changed_at", "change_id")
    ordered = feed.withColumn("valid_to", F.lead("changed_at").over(w))
    upserts = ordered.where(F.col("op") == "upsert").select(
        *SONG_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        "change_id",
    )
    first_change = feed.groupBy("song_id").agg(F.min("changed_at").alias("valid_to"))
    originals = (
        songs.select(*SONG_COLUMNS)
        .distinct()
        .join(broadcast_if_small(first_change), "song_id", "left")
        .select(
            *SONG_COLUMNS,
            F.lit(None).cast("timestamp_ntz").alias("valid_from"),
            "valid_to",
            F.lit(None).cast("bigint").alias("change_id"),
        )
    )
    return originals.unionByName(upserts)


CATALOG_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM song_changes ORDER BY change_id),
o AS (SELECT *, lead(changed_at) OVER (PARTITION BY song_id ORDER BY changed_at, change_id) AS valid_to FROM c),
f AS (SELECT song_id, min(changed_at) AS first_at FROM c GROUP BY song_id)
SELECT s.song_id, s.title, s.artist, s.genre, s.mood, CAST(NULL AS TIMESTAMP) AS valid_from, f.first_at AS valid_to,
       CAST(NULL AS BIGINT) AS change_id
FROM (SELECT DISTINCT * FROM songs) s LEFT JOIN f ON s.song_id = f.song_id
UNION ALL
SELECT song_id, title, artist, genre, mood, changed_at, valid_to, change_id FROM o WHERE op = 'upsert'
"""


def enrich_as_of_catalog(plays: DataFrame, songs: DataFrame, changes: DataFrame) -> DataFrame:
    """Each play joined to the catalog version valid when it started.

    An as-of join expressed as an equi-join on ``song_id`` plus a validity-range filter:
    a song has only a handful of versions, so the range test runs on few candidates
    per play. The version table is broadcast after a size check.
    """
    versions = broadcast_if_small(catalog_history(songs, changes))
    log_rows = plays.select(
        "user_id", "song_id", parse_play_time("timestamp").alias("timestamp"), "duration_sec"
    ).where(F.col("timestamp").isNotNull() & F.col("song_id").isNotNull())
    p = log_rows.alias("p")
    v = versions.alias("v")
    cond = (
        (F.col("p.song_id") == F.col("v.song_id"))
        & (F.col("v.valid_from").isNull() | (F.col("v.valid_from") <= F.col("p.timestamp")))
        & (F.col("v.valid_to").isNull() | (F.col("v.valid_to") > F.col("p.timestamp")))
    )
    return p.join(v, cond, "inner").select(
        "p.user_id",
        "p.song_id",
        "p.timestamp",
        "p.duration_sec",
        "v.title",
        "v.artist",
        "v.genre",
        "v.mood",
        "v.change_id",
    )


ENRICH_AS_OF_CATALOG_SQL = (
    "WITH h AS (" + CATALOG_HISTORY_SQL.strip() + "),\n"
    "p AS (SELECT *, CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') "
    "THEN try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') END AS ts FROM plays)\n"
    "SELECT p.user_id, p.song_id, p.ts AS \"timestamp\", p.duration_sec, h.title, h.artist, h.genre, h.mood, h.change_id\n"
    "FROM p JOIN h ON p.song_id = h.song_id AND (h.valid_from IS NULL OR h.valid_from <= p.ts)\n"
    "  AND (h.valid_to IS NULL OR h.valid_to > p.ts) WHERE p.ts IS NOT NULL"
)


# ---------------------------------------------------------------------------
# Cleaning.
# ---------------------------------------------------------------------------

# White space in any script, and hyphens.
_SPACING = r"[\t-\r\x{85}\p{Z}-]"


def catalog_standard_labels(songs: DataFrame) -> DataFrame:
    """The catalog with one spelling for genres and moods that differ only by case, white
    space or hyphens: the spelling with most catalog rows, ties by the first in order.

    Labels of nothing but white space and hyphens become NULL. Every row is kept.
    """
    out = songs.select(*SONG_COLUMNS)
    for column in ("genre", "mood"):
        key = F.lower(F.regexp_replace(column, _SPACING, ""))
        spellings = songs.groupBy(column).agg(_count("n")).withColumn("_key", key).where("_key != ''")
        standard = spellings.groupBy("_key").agg(F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias("_standard"))
        out = out.withColumn("_key", key).join(broadcast_if_small(standard), "_key", "left")
        out = out.withColumn(column, F.col("_standard")).select(*SONG_COLUMNS)
    return out


CATALOG_STANDARD_LABELS_SQL = r"""
WITH k AS (SELECT *, lower(regexp_replace(genre, '[\t-\r\x{85}\p{Z}-]', '', 'g')) AS gk,
             lower(regexp_replace(mood, '[\t-\r\x{85}\p{Z}-]', '', 'g')) AS mk FROM songs),
g AS (SELECT gk, genre FROM k WHERE gk <> '' GROUP BY gk, genre
      QUALIFY row_number() OVER (PARTITION BY gk ORDER BY count(*) DESC, genre) = 1),
m AS (SELECT mk, mood FROM k WHERE mk <> '' GROUP BY mk, mood
      QUALIFY row_number() OVER (PARTITION BY mk ORDER BY count(*) DESC, mood) = 1)
SELECT song_id, title, artist, g.genre, m.mood FROM k LEFT JOIN g ON k.gk = g.gk LEFT JOIN m ON k.mk = m.mk
"""


def catalog_conflicts_resolved(songs: DataFrame, changes: DataFrame, shown: DataFrame) -> DataFrame:
    """One copy for every song id whose catalog rows disagree, and what decided for it.

    The copy closest to the song's last change wins (``change_matches`` equal attributes;
    none if that was a delete), then the one that players showed for most plays, then the
    first in order.
    """
    copies = songs.select(*SONG_COLUMNS).distinct()
    disputed = copies.groupBy("song_id").agg(_count("_copies")).where("_copies > 1").select("song_id")
    disputed = broadcast_if_small(disputed)
    copies = copies.join(disputed, "song_id", "left_semi")

    last = changes.groupBy("song_id").agg(F.max_by(F.struct("op", *ATTRIBUTES), F.struct("changed_at", "change_id")).alias("_last"))
    equal = sum((F.col(a).eqNullSafe(F.col("_last")[a]).cast("int") for a in ATTRIBUTES), F.lit(0))
    matches = F.when(F.col("_last.op") != "delete", equal).otherwise(F.lit(0))
    copies = copies.join(last, "song_id", "left").select(*SONG_COLUMNS, matches.alias("change_matches"))

    seen = shown.join(disputed, "song_id", "left_semi").groupBy(*SONG_COLUMNS).agg(F.countDistinct("report_id").alias("plays"))
    c, v = copies.alias("c"), seen.alias("v")
    same = F.col("c.song_id") == F.col("v.song_id")
    for a in ATTRIBUTES:
        same &= F.col(f"c.{a}").eqNullSafe(F.col(f"v.{a}"))
    scored = c.join(v, same, "left").select("c.*", F.coalesce("v.plays", F.lit(0)).cast("bigint").alias("plays"))

    best_first = Window.partitionBy("song_id").orderBy(
        F.desc("change_matches"), F.desc("plays"), *(F.asc_nulls_last(a) for a in ATTRIBUTES)
    )
    decided = (
        F.when(F.lead("change_matches").over(best_first) < F.col("change_matches"), "change")
        .when(F.lead("plays").over(best_first) < F.col("plays"), "plays")
        .otherwise("order")
    )
    ranked = scored.withColumn("decided_by", decided).withColumn("_r", F.row_number().over(best_first))
    return ranked.where("_r = 1").drop("_r")


CATALOG_CONFLICTS_RESOLVED_SQL = """
WITH c AS (SELECT * FROM (SELECT DISTINCT song_id, title, artist, genre, mood FROM songs)
           QUALIFY count(*) OVER (PARTITION BY song_id) > 1),
l AS (SELECT * FROM (SELECT DISTINCT * FROM song_changes)
      QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY changed_at DESC, change_id DESC) = 1),
s AS (SELECT c.*, CASE WHEN l.op <> 'delete' THEN CAST(c.title IS NOT DISTINCT FROM l.title AS INTEGER)
          + CAST(c.artist IS NOT DISTINCT FROM l.artist AS INTEGER) + CAST(c.genre IS NOT DISTINCT FROM l.genre AS INTEGER)
          + CAST(c.mood IS NOT DISTINCT FROM l.mood AS INTEGER) ELSE 0 END AS change_matches,
        (SELECT count(DISTINCT report_id) FROM shown_songs v WHERE v.song_id = c.song_id AND v.title IS NOT DISTINCT FROM c.title
          AND v.artist IS NOT DISTINCT FROM c.artist AND v.genre IS NOT DISTINCT FROM c.genre
          AND v.mood IS NOT DISTINCT FROM c.mood) AS plays
      FROM c LEFT JOIN l ON c.song_id = l.song_id),
r AS (SELECT *, rank() OVER (PARTITION BY song_id ORDER BY change_matches DESC) AS by_change,
        rank() OVER (PARTITION BY song_id ORDER BY change_matches DESC, plays DESC) AS by_plays FROM s),
t AS (SELECT *, count(*) FILTER (by_change = 1) OVER (PARTITION BY song_id) AS tied_change,
        count(*) FILTER (by_plays = 1) OVER (PARTITION BY song_id) AS tied_plays FROM r)
SELECT song_id, title, artist, genre, mood, change_matches, plays,
       CASE WHEN tied_change = 1 THEN 'change' WHEN tied_plays = 1 THEN 'plays' ELSE 'order' END AS decided_by
FROM t QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY change_matches DESC, plays DESC, title NULLS LAST,
                                  artist NULLS LAST, genre NULLS LAST, mood NULLS LAST) = 1
"""
