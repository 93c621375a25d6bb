"""Listening analyses over the play log and the enriched log.

The enriched log is the play log joined to the catalog (see
:func:`cadence.operators.joins.enrich`). Labels (genre, mood, artist) are compared
exactly as stored: case and spaces matter and NULL is a label of its own. Ties are
broken by name so every answer is deterministic.

Every per-listener or per-label ranking aggregates first, so a window partition holds
one row per (listener, label) and a hot song or listener never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import ntz_literal, parse_play_time, text_since
from cadence.operators.distinct import sketched_distinct_count
from cadence.operators.joins import with_scalar_row
from cadence.operators.quantiles import value_at_rank
from cadence.operators.ranking import top_k, top_n_per_group
from cadence.plans.common import SQL_WITH, SQL_WITH_PLAYS, non_negative_seconds, valid_time_plays
from cadence.sources.storage import cut_lineage

AS_OF = dt.datetime(2026, 3, 31, 0, 0, 0)


def _since(as_of: dt.datetime, days: int) -> F.Column:
    return ntz_literal(as_of - dt.timedelta(days=days))


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


# ---------------------------------------------------------------------------
# The six report analyses.
# ---------------------------------------------------------------------------


def favorite_genre(enriched: DataFrame) -> DataFrame:
    """Each listener's most-played genre and its play count (ties: genre ascending, NULL last).

    One row per listener, a NULL listener included; ordered by listener.
    """
    counts = enriched.groupBy("user_id", "genre").agg(_count("play_count"))
    best = top_n_per_group(counts, ["user_id"], [F.desc("play_count"), F.asc_nulls_last("genre")], 1)
    return best.select("user_id", "genre", "play_count").orderBy("user_id")


FAVORITE_GENRE_SQL = SQL_WITH + """
SELECT user_id, genre, count(*) AS play_count FROM e GROUP BY user_id, genre
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre ASC NULLS LAST) = 1
"""


def favorite_mood(enriched: DataFrame) -> DataFrame:
    """Each listener's most-played mood and its play count (ties: mood ascending, NULL last)."""
    counts = enriched.groupBy("user_id", "mood").agg(_count("play_count"))
    best = top_n_per_group(counts, ["user_id"], [F.desc("play_count"), F.asc_nulls_last("mood")], 1)
    return best.select("user_id", "mood", "play_count")


FAVORITE_MOOD_SQL = SQL_WITH + """
SELECT user_id, mood, count(*) AS play_count FROM e GROUP BY user_id, mood
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, mood ASC NULLS LAST) = 1
"""


def song_listen_stats(plays: DataFrame) -> DataFrame:
    """Per song id of the raw log: mean non-NULL seconds listened and number of plays.

    Unknown song ids are kept, unplayed catalog songs are absent. Ordered by plays
    descending, then song id.
    """
    stats = plays.groupBy("song_id").agg(
        F.avg("duration_sec").alias("avg_duration_sec"),
        _count("play_count"),
    )
    return stats.orderBy(F.desc("play_count"), F.asc("song_id"))


SONG_LISTEN_STATS_SQL = """
SELECT song_id, avg(duration_sec) AS avg_duration_sec, count(*) AS play_count FROM plays GROUP BY song_id
"""


def top_songs_week(enriched: DataFrame, as_of: dt.datetime = AS_OF, days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` most-played catalogued songs from ``as_of`` minus ``days`` on.

    The lower bound is inclusive and there is no upper bound. Ties are broken by song
    id, title and artist.
    """
    recent = enriched.where(F.col("timestamp") >= _since(as_of, days))
    counts = recent.groupBy("song_id", "title", "artist").agg(_count("play_count"))
    return top_k(counts, [F.desc("play_count"), F.asc("song_id"), F.asc("title"), F.asc("artist")], k)


TOP_SONGS_WEEK_SQL = SQL_WITH + """
SELECT song_id, title, artist, count(*) AS play_count FROM e
WHERE ts >= TIMESTAMP '2026-03-24 00:00:00'
GROUP BY song_id, title, artist ORDER BY play_count DESC, song_id, title, artist LIMIT 10
"""


def genre_loyalty(enriched: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Listeners whose top genre holds more than ``threshold`` of their catalogued plays.

    Every genre tied at the listener's maximum is kept. One aggregate and one window:
    the listener's total is a window sum over its (listener, genre) counts.
    """
    counts = enriched.where(F.col("user_id").isNotNull()).groupBy("user_id", "genre").agg(_count("n"))
    w = Window.partitionBy("user_id")
    scored = counts.select(
        "user_id",
        "genre",
        "n",
        (F.col("n") / F.sum("n").over(w)).alias("loyalty_score"),
        F.max("n").over(w).alias("_max"),
    )
    loyal = scored.where((F.col("n") == F.col("_max")) & (F.col("loyalty_score") > F.lit(threshold)))
    return loyal.select("user_id", "genre", "loyalty_score").orderBy(
        F.desc("loyalty_score"), F.asc("user_id"), F.asc_nulls_last("genre")
    )


GENRE_LOYALTY_SQL = SQL_WITH + """
, c AS (SELECT user_id, genre, count(*) AS n FROM e WHERE user_id IS NOT NULL GROUP BY user_id, genre)
SELECT user_id, genre, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY user_id) AS loyalty_score
FROM c QUALIFY n = max(n) OVER (PARTITION BY user_id) AND loyalty_score > 0.8
"""


def night_owls(plays: DataFrame, start_hour: int = 0, end_hour: int = 5) -> DataFrame:
    """Plays per listener starting in [``start_hour``, ``end_hour``) on the raw log.

    Ordered by count descending, then listener.
    """
    h = F.hour(parse_play_time("timestamp"))
    night = plays.where((h >= start_hour) & (h < end_hour))
    counts = night.groupBy("user_id").agg(_count("night_plays"))
    return counts.orderBy(F.desc("night_plays"), F.asc("user_id"))


NIGHT_OWLS_SQL = SQL_WITH_PLAYS + """
SELECT user_id, count(*) AS night_plays FROM p WHERE hour(ts) >= 0 AND hour(ts) < 5 GROUP BY user_id
"""


ENRICHED_PLAYS_SQL = SQL_WITH + """
SELECT song_id, user_id, ts AS "timestamp", duration_sec, title, artist, genre, mood FROM e
"""


# ---------------------------------------------------------------------------
# Per-listener profiles.
# ---------------------------------------------------------------------------


def favorite_genre_by_listen_time(enriched: DataFrame) -> DataFrame:
    """Each listener's genre with the most seconds listened (negative seconds count as 0)."""
    sums = (
        enriched.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "genre")
        .agg(F.sum(non_negative_seconds()).cast("bigint").alias("listen_sec"))
    )
    best = top_n_per_group(sums, ["user_id"], [F.desc("listen_sec"), F.asc_nulls_last("genre")], 1)
    return best.select("user_id", "genre", "listen_sec")


FAVORITE_GENRE_BY_LISTEN_TIME_SQL = SQL_WITH + """
, c AS (SELECT user_id, genre, CAST(sum(CASE WHEN duration_sec >= 0 THEN duration_sec ELSE 0 END) AS BIGINT) AS listen_sec
        FROM e WHERE user_id IS NOT NULL GROUP BY user_id, genre)
SELECT user_id, genre, listen_sec FROM c
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY listen_sec DESC, genre ASC NULLS LAST) = 1
"""


def genre_share_per_user(enriched: DataFrame) -> DataFrame:
    """Per listener and genre played: plays and share of the listener's enriched plays."""
    counts = enriched.where(F.col("user_id").isNotNull()).groupBy("user_id", "genre").agg(_count("plays"))
    w = Window.partitionBy("user_id")
    return counts.select("user_id", "genre", "plays", (F.col("plays") / F.sum("plays").over(w)).alias("share"))


GENRE_SHARE_PER_USER_SQL = SQL_WITH + """
, c AS (SELECT user_id, genre, count(*) AS plays FROM e WHERE user_id IS NOT NULL GROUP BY user_id, genre)
SELECT user_id, genre, plays, CAST(plays AS DOUBLE) / sum(plays) OVER (PARTITION BY user_id) AS share FROM c
"""


def genre_diversity(enriched: DataFrame) -> DataFrame:
    """Per listener: plays, genres played and the natural-log entropy of genre shares."""
    counts = enriched.where(F.col("user_id").isNotNull()).groupBy("user_id", "genre").agg(_count("n"))
    w = Window.partitionBy("user_id")
    shares = counts.withColumn("p", F.col("n") / F.sum("n").over(w))
    return shares.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("plays"),
        F.count(F.lit(1)).alias("genres"),
        (F.lit(0.0) - F.sum(F.col("p") * F.log(F.col("p")))).alias("entropy"),
    )


GENRE_DIVERSITY_SQL = SQL_WITH + """
, c AS (SELECT user_id, genre, count(*) AS n FROM e WHERE user_id IS NOT NULL GROUP BY user_id, genre),
s AS (SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY user_id) AS p FROM c)
SELECT user_id, CAST(sum(n) AS BIGINT) AS plays, count(*) AS genres, 0.0 - sum(p * ln(p)) AS entropy
FROM s GROUP BY user_id
"""


# ---------------------------------------------------------------------------
# Songs, artists and genres.
# ---------------------------------------------------------------------------


def artist_stats(enriched: DataFrame) -> DataFrame:
    """Per artist: plays, distinct listeners, distinct songs and mean seconds listened."""
    return enriched.groupBy("artist").agg(
        _count("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
        F.avg("duration_sec").alias("avg_duration_sec"),
    )


ARTIST_STATS_SQL = SQL_WITH + """
SELECT artist, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs,
       avg(duration_sec) AS avg_duration_sec FROM e GROUP BY artist
"""


def top_artists_week(enriched: DataFrame, as_of: dt.datetime = AS_OF, days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` most-played artists from ``as_of`` minus ``days`` on (no upper bound)."""
    recent = enriched.where(F.col("timestamp") >= _since(as_of, days))
    counts = recent.groupBy("artist").agg(_count("play_count"))
    return top_k(counts, [F.desc("play_count"), F.asc("artist")], k)


TOP_ARTISTS_WEEK_SQL = SQL_WITH + """
SELECT artist, count(*) AS play_count FROM e WHERE ts >= TIMESTAMP '2026-03-24 00:00:00'
GROUP BY artist ORDER BY play_count DESC, artist LIMIT 10
"""


def top_songs_per_genre(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-played songs within each genre, with their 1-based rank."""
    counts = enriched.groupBy("genre", "song_id").agg(_count("play_count"))
    ranked = top_n_per_group(counts, ["genre"], [F.desc("play_count"), F.asc("song_id")], k, rank_col="rank")
    return ranked.select("genre", F.col("rank").cast("int"), "song_id", "play_count")


TOP_SONGS_PER_GENRE_SQL = SQL_WITH + """
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, song_id) AS INTEGER) AS rank,
       song_id, count(*) AS play_count
FROM e GROUP BY genre, song_id QUALIFY rank <= 5
"""


def artist_superfans(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Each artist's ``k`` heaviest listeners (ties: listener ascending)."""
    counts = enriched.where(F.col("user_id").isNotNull()).groupBy("artist", "user_id").agg(_count("plays"))
    ranked = top_n_per_group(counts, ["artist"], [F.desc("plays"), F.asc("user_id")], k, rank_col="rank")
    return ranked.select("artist", F.col("rank").cast("int"), "user_id", "plays")


ARTIST_SUPERFANS_SQL = SQL_WITH + """
SELECT artist, CAST(row_number() OVER (PARTITION BY artist ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank,
       user_id, count(*) AS plays
FROM e WHERE user_id IS NOT NULL GROUP BY artist, user_id QUALIFY rank <= 3
"""


def genre_artist_rollup(enriched: DataFrame) -> DataFrame:
    """Plays and listeners by genre and artist, with genre subtotals and a grand total.

    ``level`` ('genre_artist', 'genre', 'total') tells a subtotal from a NULL label.
    """
    rolled = enriched.rollup("genre", "artist").agg(
        F.grouping_id().alias("_gid"),
        _count("plays"),
        F.countDistinct("user_id").alias("listeners"),
    )
    level = (
        F.when(F.col("_gid") == 0, "genre_artist").when(F.col("_gid") == 1, "genre").otherwise("total")
    )
    return rolled.select(level.alias("level"), "genre", "artist", "plays", "listeners")


GENRE_ARTIST_ROLLUP_SQL = SQL_WITH + """
SELECT CASE grouping(genre, artist) WHEN 0 THEN 'genre_artist' WHEN 1 THEN 'genre' ELSE 'total' END AS level,
       genre, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM e GROUP BY ROLLUP (genre, artist)
"""


def genre_daily_trend(enriched: DataFrame) -> DataFrame:
    """Plays and distinct listeners per play date and genre (rows with a real time)."""
    dated = enriched.where(F.col("timestamp").isNotNull()).withColumn("play_date", F.to_date("timestamp"))
    return dated.groupBy("play_date", "genre").agg(_count("plays"), F.countDistinct("user_id").alias("listeners"))


GENRE_DAILY_TREND_SQL = SQL_WITH + """
SELECT CAST(ts AS DATE) AS play_date, genre, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM e WHERE ts IS NOT NULL GROUP BY ALL
"""


def duration_histogram(enriched: DataFrame, width: int = 30, cap: int = 600) -> DataFrame:
    """Plays per genre and ``width``-second bucket of seconds listened; the last bucket
    starts at ``cap`` and holds everything above."""
    rows = enriched.where(F.col("duration_sec") >= 0)
    bucket = F.least(F.floor(F.col("duration_sec") / width) * width, F.lit(cap)).cast("int")
    return rows.groupBy("genre", bucket.alias("bucket_start")).agg(_count("plays"))


DURATION_HISTOGRAM_SQL = SQL_WITH + """
SELECT genre, CAST(least(floor(duration_sec / 30) * 30, 600) AS INTEGER) AS bucket_start, count(*) AS plays
FROM e WHERE duration_sec >= 0 GROUP BY ALL
"""


def genre_duration_median(enriched: DataFrame) -> DataFrame:
    """Exact lower median of seconds listened per genre (value at position ceil(n/2))."""
    rows = enriched.where(F.col("duration_sec") >= 0).select("genre", "duration_sec")
    med = value_at_rank(rows, ["genre"], "duration_sec", 0.5, "median_sec")
    return med.select("genre", "n", F.col("median_sec").cast("int"))


GENRE_DURATION_MEDIAN_SQL = SQL_WITH + """
, r AS (SELECT genre, duration_sec, row_number() OVER (PARTITION BY genre ORDER BY duration_sec) AS pos,
               count(*) OVER (PARTITION BY genre) AS n FROM e WHERE duration_sec >= 0)
SELECT genre, n, duration_sec AS median_sec FROM r WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)
"""


def approx_duration_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of seconds listened per genre.

    ``percentile_approx`` keeps a bounded summary per genre (rank error about n /
    ``accuracy``) that merges map-side; the returned values occur in the data.
    """
    rows = enriched.where(F.col("duration_sec") >= 0)
    q = rows.groupBy("genre").agg(
        _count("n"),
        F.percentile_approx("duration_sec", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("genre", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def skip_rate_per_song(plays: DataFrame, skip_below: int = 30) -> DataFrame:
    """Per song: plays with a known non-negative duration, skips below ``skip_below``
    seconds, and their ratio."""
    rows = plays.where(F.col("song_id").isNotNull() & (F.col("duration_sec") >= 0))
    agg = rows.groupBy("song_id").agg(
        _count("plays"),
        F.count(F.when(F.col("duration_sec") < skip_below, F.lit(1))).alias("skips"),
    )
    return agg.withColumn("skip_rate", F.col("skips") / F.col("plays"))


SKIP_RATE_PER_SONG_SQL = """
SELECT song_id, count(*) AS plays, count(*) FILTER (WHERE duration_sec < 30) AS skips,
       CAST(count(*) FILTER (WHERE duration_sec < 30) AS DOUBLE) / count(*) AS skip_rate
FROM plays WHERE song_id IS NOT NULL AND duration_sec >= 0 GROUP BY song_id
"""


def song_reach(plays: DataFrame) -> DataFrame:
    """Per song id of the raw log: distinct listeners and plays."""
    return (
        plays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.countDistinct("user_id").alias("listeners"), _count("plays"))
    )


SONG_REACH_SQL = """
SELECT song_id, count(DISTINCT user_id) AS listeners, count(*) AS plays FROM plays
WHERE song_id IS NOT NULL GROUP BY song_id
"""


def approx_song_reach(plays: DataFrame) -> DataFrame:
    """Estimated distinct listeners per song, from one mergeable sketch per song."""
    rows = plays.where(F.col("song_id").isNotNull()).select("song_id", "user_id")
    return sketched_distinct_count(rows, ["song_id"], "user_id", "listeners_est")


def heavy_hitter_songs(plays: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs with more than ``share`` of all plays (non-NULL song ids).

    Counting per song is one pass with map-side partial aggregation: each task ships
    one row per song it saw, bounded by the catalog, however large the log is.
    """
    rows = plays.where(F.col("song_id").isNotNull()).select("song_id")
    counts = cut_lineage(rows.groupBy("song_id").agg(_count("n")), plays.sparkSession)
    total = counts.agg(F.sum("n").alias("_total"))
    shares = with_scalar_row(counts, total).select(
        "song_id", (F.col("n") / F.col("_total")).alias("share_est")
    )
    return shares.where(F.col("share_est") > F.lit(share))


HEAVY_HITTER_SONGS_SQL = """
WITH c AS (SELECT song_id, count(*) AS n FROM plays WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT song_id, CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) AS share_est FROM c
WHERE CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) > 0.01
"""


# ---------------------------------------------------------------------------
# Listener and song pairs.
# ---------------------------------------------------------------------------


def user_song_history(plays: DataFrame) -> DataFrame:
    """Every distinct (listener, song) of the raw log with plays and first and last play."""
    rows = plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    ts = parse_play_time("timestamp")
    return rows.groupBy("user_id", "song_id").agg(
        _count("play_count"),
        F.min(ts).alias("first_played"),
        F.max(ts).alias("last_played"),
    )


USER_SONG_HISTORY_SQL = SQL_WITH_PLAYS + """
SELECT user_id, song_id, count(*) AS play_count, min(ts) AS first_played, max(ts) AS last_played
FROM p WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id
"""


def repeat_listens(plays: DataFrame, min_plays: int = 5) -> DataFrame:
    """(listener, song) pairs played at least ``min_plays`` times, with seconds listened."""
    rows = plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    agg = rows.groupBy("user_id", "song_id").agg(
        _count("play_count"),
        F.sum(non_negative_seconds()).cast("bigint").alias("listen_sec"),
    )
    return agg.where(F.col("play_count") >= min_plays)


REPEAT_LISTENS_SQL = """
SELECT user_id, song_id, count(*) AS play_count,
       CAST(sum(CASE WHEN duration_sec >= 0 THEN duration_sec ELSE 0 END) AS BIGINT) AS listen_sec
FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id HAVING count(*) >= 5
"""


# ---------------------------------------------------------------------------
# Trends.
# ---------------------------------------------------------------------------


def trending_songs(
    plays: DataFrame, as_of: dt.datetime = AS_OF, min_recent: int = 20, k: int = 20
) -> DataFrame:
    """Songs whose plays grew most from the previous week to the last week before ``as_of``.

    growth = recent / (previous + 1); songs need ``min_recent`` recent plays. Only the
    two weeks are read past the time filter.
    """
    rows = valid_time_plays(plays.where(text_since("timestamp", as_of - dt.timedelta(days=14))), require_song=True)
    week1 = _since(as_of, 7)
    week2 = _since(as_of, 14)
    end = ntz_literal(as_of)
    rows = rows.where((F.col("ts") >= week2) & (F.col("ts") < end))
    agg = rows.groupBy("song_id").agg(
        F.count(F.when(F.col("ts") >= week1, F.lit(1))).alias("recent"),
        F.count(F.when(F.col("ts") < week1, F.lit(1))).alias("previous"),
    )
    scored = agg.where(F.col("recent") >= min_recent).withColumn(
        "growth", F.col("recent") / (F.col("previous") + F.lit(1))
    )
    return top_k(scored, [F.desc("growth"), F.desc("recent"), F.asc("song_id")], k)


TRENDING_SONGS_SQL = SQL_WITH_PLAYS + """
, c AS (SELECT song_id,
          count(*) FILTER (WHERE ts >= TIMESTAMP '2026-03-24 00:00:00') AS recent,
          count(*) FILTER (WHERE ts < TIMESTAMP '2026-03-24 00:00:00') AS previous
        FROM p WHERE song_id IS NOT NULL AND ts >= TIMESTAMP '2026-03-17 00:00:00' AND ts < TIMESTAMP '2026-03-31 00:00:00'
        GROUP BY song_id)
SELECT song_id, recent, previous, CAST(recent AS DOUBLE) / (previous + 1) AS growth FROM c
WHERE recent >= 20 ORDER BY growth DESC, recent DESC, song_id LIMIT 20
"""


def song_plays_rolling_7day(
    plays: DataFrame,
    first_day: dt.date = dt.date(2026, 3, 1),
    last_day: dt.date = dt.date(2026, 3, 30),
    days: int = 7,
) -> DataFrame:
    """Each song's plays over the ``days`` days ending each date from ``first_day`` to
    ``last_day`` (rows only where that sum is positive).

    Daily counts per song are computed once; each daily count is then spread to the
    ``days`` dates whose window holds it, so the work is per (song, day), not per play.
    """
    lo = F.lit(first_day - dt.timedelta(days=days - 1))
    hi = F.lit(last_day)
    rows = valid_time_plays(plays, require_song=True).withColumn("d", F.to_date("ts"))
    daily = rows.where((F.col("d") >= lo) & (F.col("d") <= hi)).groupBy("song_id", "d").agg(_count("n"))
    spread = daily.select(
        "song_id",
        "n",
        F.explode(
            F.sequence(
                F.greatest(F.col("d"), F.lit(first_day)),
                F.least(F.date_add(F.col("d"), days - 1), F.lit(last_day)),
            )
        ).alias("play_date"),
    )
    return spread.groupBy("song_id", "play_date").agg(F.sum("n").cast("bigint").alias("plays_7d"))


SONG_PLAYS_ROLLING_7DAY_SQL = SQL_WITH_PLAYS + """
, d AS (SELECT song_id, CAST(ts AS DATE) AS d, count(*) AS n FROM p WHERE song_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(x AS DATE) AS play_date FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(x))
SELECT song_id, play_date, CAST(sum(n) AS BIGINT) AS plays_7d FROM days JOIN d
  ON d.d BETWEEN play_date - INTERVAL 6 DAY AND play_date
GROUP BY song_id, play_date HAVING sum(n) > 0
"""
