"""Single relational steps of the listening report, each usable on its own.

The report's analyses are built from a few primitive steps: projecting and deriving
columns, equality, time and hour filters, joins to the catalog and between
aggregates, counting per key, per-group winners, global top-k, seeded per-group
samples and unions. Each function here applies one of them to the play log or the
catalog, with the parameters the report uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.keys import md5_text_key
from cadence.functions.time import ntz_literal, parse_play_time, text_since
from cadence.operators.joins import broadcast_if_small, with_scalar_row
from cadence.operators.ranking import rows_at_group_max, top_n_per_group
from cadence.plans.common import SQL_WITH, SQL_WITH_PLAYS
from cadence.plans.recommend import dominant_label_users
from cadence.sources.storage import cut_lineage

AS_OF = dt.datetime(2026, 3, 31)


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


def project_columns(enriched: DataFrame) -> DataFrame:
    """Select and reorder columns: each enriched play as (user_id, genre, song_id)."""
    return enriched.select("user_id", "genre", "song_id")


PROJECT_COLUMNS_SQL = SQL_WITH + "SELECT user_id, genre, song_id FROM e\n"


def derive_column(plays: DataFrame) -> DataFrame:
    """Replace the time text by the parsed time and add a constant source column."""
    return plays.select(
        "user_id", "song_id", parse_play_time("timestamp").alias("timestamp"), "duration_sec", F.lit("log").alias("source")
    )


DERIVE_COLUMN_SQL = SQL_WITH_PLAYS + 'SELECT user_id, song_id, ts AS "timestamp", duration_sec, \'log\' AS source FROM p\n'


def count_by_key(plays: DataFrame) -> DataFrame:
    """Plays per listener (a NULL listener is one key), named ``play_count``."""
    return plays.groupBy("user_id").agg(_count("play_count"))


COUNT_BY_KEY_SQL = "SELECT user_id, count(*) AS play_count FROM plays GROUP BY user_id\n"


def count_by_keys(enriched: DataFrame) -> DataFrame:
    """Plays per listener and genre."""
    return enriched.groupBy("user_id", "genre").agg(_count("play_count"))


COUNT_BY_KEYS_SQL = SQL_WITH + "SELECT user_id, genre, count(*) AS play_count FROM e GROUP BY user_id, genre\n"


def filter_equals(songs: DataFrame, column: str = "mood", value: str = "Happy") -> DataFrame:
    """Catalog rows whose ``column`` equals ``value`` exactly."""
    return songs.where(F.col(column) == value)


FILTER_EQUALS_SQL = "SELECT * FROM songs WHERE mood = 'Happy'\n"


def filter_since(enriched: DataFrame, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """Enriched plays at or after ``as_of`` minus ``days`` (no upper bound)."""
    return enriched.where(F.col("timestamp") >= ntz_literal(as_of - dt.timedelta(days=days)))


FILTER_SINCE_SQL = SQL_WITH + """
SELECT song_id, user_id, ts AS "timestamp", duration_sec, title, artist, genre, mood FROM e
WHERE ts >= TIMESTAMP '2026-03-24 00:00:00'
"""


def filter_hour_range(plays: DataFrame, start_hour: int = 0, end_hour: int = 5) -> DataFrame:
    """Plays whose time's hour lies in [``start_hour``, ``end_hour``)."""
    h = F.hour(parse_play_time("timestamp"))
    return plays.where((h >= start_hour) & (h < end_hour))


FILTER_HOUR_RANGE_SQL = SQL_WITH_PLAYS + """
SELECT user_id, song_id, "timestamp", duration_sec, received_at FROM p WHERE hour(ts) >= 0 AND hour(ts) < 5
"""


def filter_not_in(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays whose non-NULL song id is in no catalog row (a set difference by anti-join)."""
    known = broadcast_if_small(songs.select("song_id").distinct())
    return plays.where(F.col("song_id").isNotNull()).join(known, "song_id", "left_anti").select(*plays.columns)


FILTER_NOT_IN_SQL = """
SELECT * FROM plays WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs)
"""


def join_aggregates(enriched: DataFrame) -> DataFrame:
    """Each listener's top-genre play count joined to their total catalogued plays."""
    counts = cut_lineage(
        enriched.where(F.col("user_id").isNotNull()).groupBy("user_id", "genre").agg(_count("n")), enriched.sparkSession
    )
    top = counts.groupBy("user_id").agg(F.max("n").alias("top_plays"))
    totals = counts.groupBy("user_id").agg(F.sum("n").cast("bigint").alias("total_plays"))
    return top.join(totals, "user_id").select("user_id", "top_plays", "total_plays")


JOIN_AGGREGATES_SQL = SQL_WITH + """
, c AS (SELECT user_id, genre, count(*) AS n FROM e WHERE user_id IS NOT NULL GROUP BY ALL),
t AS (SELECT user_id, max(n) AS top_plays FROM c GROUP BY user_id),
a AS (SELECT user_id, count(*) AS total_plays FROM e WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT t.user_id, top_plays, total_plays FROM t JOIN a ON t.user_id = a.user_id
"""


def distinct_pairs(enriched: DataFrame) -> DataFrame:
    """Distinct (listener, song) pairs of the enriched log."""
    return enriched.select("user_id", "song_id").distinct()


DISTINCT_PAIRS_SQL = SQL_WITH + "SELECT DISTINCT user_id, song_id FROM e\n"


def group_max_with_ties(enriched: DataFrame) -> DataFrame:
    """Every (listener, genre) whose play count equals the listener's maximum."""
    counts = enriched.groupBy("user_id", "genre").agg(_count("play_count"))
    return rows_at_group_max(counts, ["user_id"], "play_count")


GROUP_MAX_WITH_TIES_SQL = SQL_WITH + """
SELECT user_id, genre, count(*) AS play_count FROM e GROUP BY user_id, genre
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY user_id)
"""


def sort_global(plays: DataFrame) -> DataFrame:
    """Plays per listener in one total order: count descending, then listener."""
    return plays.groupBy("user_id").agg(_count("play_count")).orderBy(F.desc("play_count"), F.asc_nulls_first("user_id"))


SORT_GLOBAL_SQL = COUNT_BY_KEY_SQL


def sample_k_per_group(plays: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Up to ``k`` distinct songs per listener, drawn uniformly without replacement by a
    seeded md5 order (the same answer on any cluster)."""
    pairs = plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull()).select("user_id", "song_id").distinct()
    keyed = pairs.withColumn("_k", md5_text_key(seed, F.col("user_id"), F.col("song_id")))
    return top_n_per_group(keyed, ["user_id"], [F.asc("_k"), F.asc("song_id")], k).select("user_id", "song_id")


SAMPLE_K_PER_GROUP_SQL = """
SELECT user_id, song_id FROM (SELECT DISTINCT user_id, song_id FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY md5('42|' || user_id || '|' || song_id), song_id) <= 3
"""


def extract_hour(plays: DataFrame) -> DataFrame:
    """Each play's hour of day (NULL when its time does not read)."""
    return plays.select("user_id", "song_id", F.hour(parse_play_time("timestamp")).alias("hour"))


EXTRACT_HOUR_SQL = SQL_WITH_PLAYS + "SELECT user_id, song_id, CAST(hour(ts) AS INTEGER) AS hour FROM p\n"


def lookback_cutoff(plays: DataFrame, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """The look-back bound (``as_of`` minus ``days``) and how many plays fall on or after it."""
    cutoff = ntz_literal(as_of) - F.make_dt_interval(days=F.lit(days))
    return plays.where(text_since("timestamp", as_of - dt.timedelta(days=days))).agg(
        F.count(F.when(parse_play_time("timestamp") >= cutoff, F.lit(1))).alias("plays_since")
    ).select(cutoff.alias("cutoff"), "plays_since")


LOOKBACK_CUTOFF_SQL = SQL_WITH_PLAYS + """
SELECT TIMESTAMP '2026-03-24 00:00:00' AS cutoff, count(*) FILTER (WHERE ts >= TIMESTAMP '2026-03-24 00:00:00') AS plays_since FROM p
"""


def ratio(enriched: DataFrame) -> DataFrame:
    """Each listener's share of catalogued plays in each genre (true division)."""
    counts = enriched.groupBy("user_id", "genre").agg(_count("n"))
    return counts.select("user_id", "genre", (F.col("n") / F.sum("n").over(Window.partitionBy("user_id"))).alias("ratio"))


RATIO_SQL = SQL_WITH + """
SELECT user_id, genre, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY user_id) AS ratio
FROM e GROUP BY user_id, genre
"""


def random_key(songs: DataFrame, seed: int = 42) -> DataFrame:
    """A seeded, partition-independent random sort key per catalog row."""
    return songs.select("song_id", "title", md5_text_key(seed, F.col("song_id")).alias("random_key"))


RANDOM_KEY_SQL = "SELECT song_id, title, md5('42|' || song_id) AS random_key FROM songs\n"


def join_cross_candidates(enriched: DataFrame, songs: DataFrame, from_mood: str = "Sad", to_mood: str = "Happy") -> DataFrame:
    """Number of candidate songs each listener of ``from_mood`` is paired with.

    The pairing itself (every cohort listener with every ``to_mood`` song) is never
    materialised: its size per listener is the pool size, attached by a one-row join.
    """
    cohort = dominant_label_users(enriched, "mood", from_mood)
    pool = songs.where(F.col("mood") == to_mood).select("song_id", "title", "artist").distinct().agg(_count("candidates"))
    return with_scalar_row(cohort, pool)


JOIN_CROSS_CANDIDATES_SQL = SQL_WITH + """
, m AS (SELECT user_id, mood, count(*) AS n FROM e WHERE user_id IS NOT NULL GROUP BY user_id, mood),
d AS (SELECT user_id, mood FROM m QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, mood ASC NULLS LAST) = 1)
SELECT user_id, (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist FROM songs WHERE mood = 'Happy')) AS candidates
FROM d WHERE mood = 'Sad'
"""


def join_anti_unheard(plays: DataFrame, songs: DataFrame, enriched: DataFrame, from_mood: str = "Sad", to_mood: str = "Happy") -> DataFrame:
    """Per cohort listener, how many ``to_mood`` candidates remain after removing songs
    they have played: pool size minus heard pool songs (an anti-join counted per
    listener, without listing every pair)."""
    cohort = dominant_label_users(enriched, "mood", from_mood)
    pool = songs.where(F.col("mood") == to_mood).select("song_id", "title", "artist").distinct()
    per_song = pool.groupBy("song_id").agg(_count("_rows"))
    total = pool.agg(_count("_pool"))
    heard = (
        plays.where(F.col("user_id").isNotNull())
        .select("user_id", "song_id")
        .distinct()
        .join(broadcast_if_small(per_song), "song_id")
        .groupBy("user_id")
        .agg(F.sum("_rows").alias("_heard"))
    )
    out = with_scalar_row(cohort.join(heard, "user_id", "left"), total)
    return out.select("user_id", (F.col("_pool") - F.coalesce(F.col("_heard"), F.lit(0))).alias("unheard"))


JOIN_ANTI_UNHEARD_SQL = SQL_WITH + """
, m AS (SELECT user_id, mood, count(*) AS n FROM e WHERE user_id IS NOT NULL GROUP BY user_id, mood),
d AS (SELECT user_id, mood FROM m QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, mood ASC NULLS LAST) = 1),
pool AS (SELECT DISTINCT song_id, title, artist FROM songs WHERE mood = 'Happy')
SELECT d.user_id, count(pool.song_id) AS unheard FROM d LEFT JOIN pool
  ON NOT EXISTS (SELECT 1 FROM plays p WHERE p.user_id = d.user_id AND p.song_id = pool.song_id)
WHERE d.mood = 'Sad' GROUP BY d.user_id
"""
