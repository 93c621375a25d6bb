"""Recommendations and taste-weighted sampling.

Draws are seeded by hashing (seed, listener, item) with md5, so they are the same on
any cluster and can be checked by any SQL engine; ``rand(seed)`` would change with
partitioning.

Nothing here stores or shuffles a listeners x catalog table. Candidate pools and
(genre, mood) cells are bounded by the catalog and travel to executors; each listener's
row then does its own selection on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.keys import Md5Ends, md5_draw
from cadence.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small, with_scalar_row
from cadence.operators.ranking import top_n_per_group
from cadence.plans.common import SQL_WITH
from cadence.sources.storage import cut_lineage

# Keys that one task computes, about.
KEYS_PER_TASK = 20_000_000
# Songs whose keys are computed at once, and the most listeners that take turns with them.
SONGS_AT_ONCE, LISTENERS_AT_ONCE = 32_768, 256
# Greater than the first 32 bits of any key.
ALL_KEYS = 1 << 32


def _count(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


def dominant_label_users(enriched: DataFrame, label: str, value: str) -> DataFrame:
    """Non-NULL listeners whose most-played ``label`` (ties: ascending, NULL last) is ``value``."""
    counts = enriched.where(F.col("user_id").isNotNull()).groupBy("user_id", label).agg(_count("n"))
    top = top_n_per_group(counts, ["user_id"], [F.desc("n"), F.asc_nulls_last(label)], 1)
    return top.where(F.col(label) == value).select("user_id")


def small_keys(spark: SparkSession, users: DataFrame, n_users: int, ids: DataFrame, n_ids: int, seed: int) -> DataFrame:
    """(user_id, song_id, _key): of every user and song, the md5 of ``seed|user|song`` if its
    first 32 bits are below the user's ``_bound``.

    Users and songs are dealt into groups, and every group of users meets every group of songs.
    """
    songs = ids.groupBy(F.pmod(F.xxhash64("song_id"), F.lit(1 + n_ids // SONGS_AT_ONCE))).agg(F.collect_list("song_id").alias("songs"))
    together = min(max(KEYS_PER_TASK // max(n_ids, 1), 1), LISTENERS_AT_ONCE, 1 + n_users // spark.sparkContext.defaultParallelism)
    groups = 1 + n_users // together
    listeners = users.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("_group"))
    listeners = listeners.agg(F.collect_list(F.struct("user_id", "_bound")).alias("users")).select("users")
    tasks = max(spark.sparkContext.defaultParallelism, 1 + n_users * n_ids // KEYS_PER_TASK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names = batch.column("songs")[row].values
                ends, found = Md5Ends(names), []
                for user in batch.column("users")[row].as_py():
                    beginning = f"{seed}|{user['user_id']}|".encode()
                    for n in np.flatnonzero(ends.first_bits(beginning) < user["_bound"]).tolist():
                        found.append((user["user_id"], ends.texts[n].decode(), md5(beginning + ends.texts[n]).hexdigest()))
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["user_id", "song_id", "_key"])

    songs = songs.select("songs")
    met = listeners.repartition(min(tasks, groups)).crossJoin(F.broadcast(songs) if n_ids <= BROADCAST_MAX_ROWS else songs)
    return met.mapInArrow(run, "user_id string, song_id string, _key string")


def mood_recommendations(
    enriched: DataFrame,
    plays: DataFrame,
    songs: DataFrame,
    from_mood: str = "Sad",
    to_mood: str = "Happy",
    k: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Up to ``k`` unheard ``to_mood`` songs for each listener whose top mood is ``from_mood``.

    Candidates are the song ids with a catalog row in ``to_mood``, played or not, minus every
    song id the listener has in the log. Title and artist are those of the first such row. Per
    listener the ``k`` candidates with the smallest md5 of ``seed|user|song`` win.

    Plan: the draw needs a key for every listener and candidate, so listeners are dealt over
    tasks by the number of keys to compute. Keys are uniform: those a listener needs almost
    surely lie below a bound, and only they are computed whole and leave the task. A listener for whom too few do is
    drawn again without a bound, so the answer is exact either way.
    """
    spark = enriched.sparkSession
    # The cohort (one row per listener in it) feeds two branches; checkpointing it
    # keeps the enriched log from being read and aggregated twice.
    cohort = cut_lineage(dominant_label_users(enriched, "mood", from_mood), spark)
    pool = songs.where(F.col("mood") == to_mood).groupBy("song_id").agg(F.min(F.struct("title", "artist")).alias("_row"))
    pool = cut_lineage(pool.select("song_id", "_row.*"), spark)
    n_pool = pool.count()
    ids = pool.select("song_id")
    if n_pool <= BROADCAST_MAX_ROWS:
        pool, ids = F.broadcast(pool), F.broadcast(ids)
    heard = plays.select("user_id", "song_id").join(ids, "song_id").join(cohort, "user_id", "left_semi").distinct()
    heard = cut_lineage(heard, spark)
    # Of the smallest keys, as many as the listener has heard may drop out.
    need = F.coalesce("_heard", F.lit(0)) + F.lit(k)
    share = (need + 8 * F.sqrt(need) + 16) / F.lit(float(max(n_pool, 1)))
    bound = F.when(share < 1, F.floor(share * F.lit(float(1 << 32))).cast("bigint"))
    listeners = cohort.join(heard.groupBy("user_id").agg(_count("_heard")), "user_id", "left")
    listeners = listeners.select("user_id", F.coalesce(bound, F.lit(ALL_KEYS).cast("bigint")).alias("_bound"))

    def draw(users: DataFrame) -> DataFrame:
        drawn = small_keys(spark, users, users.count(), ids, n_pool, seed)
        unheard = drawn.join(heard, ["user_id", "song_id"], "left_anti")
        return cut_lineage(top_n_per_group(unheard, ["user_id"], [F.asc("_key"), F.asc("song_id")], k), spark)

    best = draw(listeners)
    full = best.groupBy("user_id").agg(_count("_n")).where(F.col("_n") >= k)
    short = cut_lineage(listeners.where(F.col("_bound") < ALL_KEYS).join(full, "user_id", "left_anti"), spark)
    if not short.isEmpty():
        best = best.join(short, "user_id", "left_anti").unionByName(draw(short.withColumn("_bound", F.lit(ALL_KEYS).cast("bigint"))))
    return best.join(pool, "song_id").select("user_id", "song_id", "title", "artist")


MOOD_RECOMMENDATIONS_SQL = SQL_WITH + """
, m AS (SELECT user_id, mood, count(*) AS n FROM e WHERE user_id IS NOT NULL GROUP BY user_id, mood),
d AS (SELECT user_id, mood FROM m QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, mood ASC NULLS LAST) = 1),
pool AS (SELECT song_id, title, artist FROM songs WHERE mood = 'Happy'
         QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title NULLS FIRST, artist NULLS FIRST) = 1)
SELECT d.user_id, pool.song_id, pool.title, pool.artist FROM d, pool
WHERE d.mood = 'Sad'
  AND NOT EXISTS (SELECT 1 FROM plays p WHERE p.user_id = d.user_id AND p.song_id = pool.song_id)
QUALIFY row_number() OVER (PARTITION BY d.user_id
  ORDER BY md5('42|' || d.user_id || '|' || pool.song_id), pool.song_id) <= 3
"""


def _favourites(gm: DataFrame, label: str, n: int) -> DataFrame:
    """Every listener of ``gm`` with the array of their ``n`` most-played non-NULL labels."""
    counts = gm.groupBy("user_id", label).agg(F.sum("n").alias("n"))
    order = Window.partitionBy("user_id").orderBy(F.col(label).isNull(), F.desc("n"), F.asc(label))
    ranked = counts.withColumn("_r", F.row_number().over(order))
    fav = F.when((F.col("_r") <= n) & F.col(label).isNotNull(), F.col(label))
    return ranked.groupBy("user_id").agg(F.collect_list(fav).alias(f"_fav_{label}"))


def taste_weights(
    enriched: DataFrame,
    songs: DataFrame,
    favourites: int = 3,
    genre_boost: int = 3,
    mood_boost: int = 2,
) -> DataFrame:
    """Per listener and catalog (genre, mood) cell: a weight and the play probability of
    each song in the cell.

    A listener's favourite genres and moods are their ``favourites`` most-played
    (ties by name). weight = ``genre_boost`` if the genre is a favourite (else 1) times
    ``mood_boost`` if the mood is (else 1); song_prob = weight / sum(weight x n_songs)
    over the listener's cells.

    One pass over the enriched log counts plays per (listener, genre, mood); both
    favourite lists derive from that small table. The cell list is catalog-sized and
    reaches each listener row through a one-row broadcast; the listener's total is a
    window over its own cells, which are already grouped by listener.
    """
    # The (listener, genre, mood) counts feed both favourite lists; they are far
    # smaller than the log, so they are checkpointed once instead of counted twice.
    gm = enriched.where(F.col("user_id").isNotNull()).groupBy("user_id", "genre", "mood").agg(_count("n"))
    gm = cut_lineage(gm, enriched.sparkSession)
    users = _favourites(gm, "genre", favourites).join(_favourites(gm, "mood", favourites), "user_id")
    cells = (
        songs.where(F.col("genre").isNotNull() & F.col("mood").isNotNull())
        .groupBy("genre", "mood")
        .agg(_count("n_songs"))
        .agg(F.collect_list(F.struct("genre", "mood", "n_songs")).alias("_cells"))
    )
    per_user = with_scalar_row(users, cells).select(
        "user_id", "_fav_genre", "_fav_mood", F.explode("_cells").alias("c")
    )
    w = (
        F.when(F.array_contains(F.col("_fav_genre"), F.col("c.genre")), F.lit(genre_boost)).otherwise(F.lit(1))
        * F.when(F.array_contains(F.col("_fav_mood"), F.col("c.mood")), F.lit(mood_boost)).otherwise(F.lit(1))
    ).cast("int")
    rows = per_user.select(
        "user_id",
        F.col("c.genre").alias("genre"),
        F.col("c.mood").alias("mood"),
        F.col("c.n_songs").alias("n_songs"),
        w.alias("weight"),
    )
    total = F.sum(F.col("weight") * F.col("n_songs")).over(Window.partitionBy("user_id"))
    return rows.withColumn("song_prob", F.col("weight") / total)


_WEIGHTS_SQL = SQL_WITH + """
, fg AS (SELECT user_id, genre, 3 AS f FROM e WHERE user_id IS NOT NULL AND genre IS NOT NULL GROUP BY user_id, genre
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) <= 3),
fm AS (SELECT user_id, mood, 2 AS f FROM e WHERE user_id IS NOT NULL AND mood IS NOT NULL GROUP BY user_id, mood
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, mood) <= 3),
w AS (SELECT user_id, genre, mood, n_songs, CAST(coalesce(fg.f, 1) * coalesce(fm.f, 1) AS INTEGER) AS weight
  FROM (SELECT DISTINCT user_id FROM e WHERE user_id IS NOT NULL)
  CROSS JOIN (SELECT genre, mood, count(*) AS n_songs FROM songs WHERE genre IS NOT NULL AND mood IS NOT NULL GROUP BY genre, mood)
  LEFT JOIN fg USING (user_id, genre) LEFT JOIN fm USING (user_id, mood))
"""

TASTE_WEIGHTS_SQL = _WEIGHTS_SQL + """
SELECT user_id, genre, mood, n_songs, weight,
       CAST(weight AS DOUBLE) / sum(weight * n_songs) OVER (PARTITION BY user_id) AS song_prob FROM w
"""


def weighted_song_sample(weights: DataFrame, songs: DataFrame, draws: int = 5, seed: int = 42) -> DataFrame:
    """Draw ``draws`` songs per listener, with replacement, in proportion to taste weights.

    Cells are ordered by (genre, mood); each spans weight x n_songs integer slots. Draw
    d picks slot x = md5(seed|user|d) mod total, the cell holding x, and the song at
    position floor((x - lo) / weight) among the cell's catalog rows by song id. Integer
    arithmetic keeps the draw exact.
    """
    w_user = Window.partitionBy("user_id").orderBy("genre", "mood")
    span = F.col("weight").cast("bigint") * F.col("n_songs")
    spans = weights.select(
        "user_id",
        "genre",
        "mood",
        "weight",
        (F.sum(span).over(w_user) - span).alias("lo"),
        span.alias("span"),
        F.sum(span).over(Window.partitionBy("user_id")).alias("total"),
    )
    totals = spans.select("user_id", "total").distinct()
    picks = totals.select(
        "user_id", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"), "total"
    ).withColumn("x", F.pmod(md5_draw(seed, F.col("user_id"), F.col("draw")), F.col("total")))
    s = spans.alias("s")
    p = picks.alias("p")
    hit = p.join(
        s,
        (F.col("p.user_id") == F.col("s.user_id")) & (F.col("p.x") >= F.col("s.lo")) & (F.col("p.x") < F.col("s.lo") + F.col("s.span")),
    ).select(
        F.col("p.user_id").alias("user_id"),
        F.col("p.draw").cast("int").alias("draw"),
        F.col("s.genre").alias("genre"),
        F.col("s.mood").alias("mood"),
        F.floor((F.col("p.x") - F.col("s.lo")) / F.col("s.weight")).cast("bigint").alias("slot"),
    )
    slots = songs.where(F.col("genre").isNotNull() & F.col("mood").isNotNull()).select(
        "genre",
        "mood",
        "song_id",
        (F.row_number().over(Window.partitionBy("genre", "mood").orderBy("song_id")) - 1).cast("bigint").alias("slot"),
    )
    return hit.join(broadcast_if_small(slots), ["genre", "mood", "slot"]).select("user_id", "draw", "song_id")


WEIGHTED_SONG_SAMPLE_SQL = _WEIGHTS_SQL + """
, spans AS (SELECT *,
    sum(weight * n_songs) OVER (PARTITION BY user_id ORDER BY genre, mood) - weight * n_songs AS lo,
    sum(weight * n_songs) OVER (PARTITION BY user_id) AS total FROM w),
hits AS (SELECT *, CAST(('0x' || substr(md5('42|' || user_id || '|' || draw), 1, 15))::BIGINT % total AS BIGINT) AS x
  FROM spans CROSS JOIN range(1, 6) AS t(draw)),
slots AS (SELECT *, row_number() OVER (PARTITION BY genre, mood ORDER BY song_id) - 1 AS slot FROM songs
          WHERE genre IS NOT NULL AND mood IS NOT NULL)
SELECT user_id, CAST(draw AS INTEGER) AS draw, song_id FROM hits JOIN slots USING (genre, mood)
WHERE x >= lo AND x < lo + weight * n_songs AND slot = (x - lo) // weight
"""
