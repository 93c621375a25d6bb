"""How a month's payout pool is split over artists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import ntz_literal, text_since
from cadence.operators.joins import broadcast_if_small, with_scalar_row
from cadence.plans.common import SQL_WITH_PLAYS, valid_time_plays
from cadence.sources.storage import cut_lineage

MONTH = dt.datetime(2026, 3, 1)


def artist_payout_shares(plays: DataFrame, songs: DataFrame, month: dt.datetime = MONTH, min_sec: int = 30) -> DataFrame:
    """Each artist's share of the pool by all streams, and with an equal part per listener.

    A stream is a play of a catalog song by a known listener that lasted ``min_sec`` or
    more; repeated deliveries of a play count once. A song listed under several artists is
    split evenly between them. ``stream_share`` divides the pool by streams;
    ``listener_share`` gives every listener the same amount, divided by their own streams.
    Both add up to 1.
    """
    after = (month + dt.timedelta(days=31)).replace(day=1)
    streams = (
        valid_time_plays(plays.where(text_since("timestamp", month)), require_user=True, require_song=True)
        .where((F.col("ts") >= ntz_literal(month)) & (F.col("ts") < ntz_literal(after)) & (F.col("duration_sec") >= min_sec))
        .select("user_id", "song_id", "timestamp", "duration_sec")
        .distinct()
        .groupBy("user_id", "song_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    credits = songs.select("song_id", "artist").distinct()
    credits = credits.withColumn("_part", 1 / F.count(F.lit(1)).over(Window.partitionBy("song_id")))
    # One row per listener and artist: a listener's window is bounded by the catalog.
    heard = streams.join(broadcast_if_small(credits), "song_id").groupBy("user_id", "artist").agg(F.sum(F.col("_n") * F.col("_part")).alias("_n"))
    heard = heard.withColumn("_own", F.col("_n") / F.sum("_n").over(Window.partitionBy("user_id")))
    artists = heard.groupBy("artist").agg(F.count(F.lit(1)).alias("listeners"), F.sum("_n").alias("_n"), F.sum("_own").alias("_own"))
    artists = cut_lineage(artists, plays.sparkSession)
    totals = artists.agg(F.sum("_n").alias("_all"), F.sum("_own").alias("_users"))
    return with_scalar_row(artists, totals).select(
        "artist", "listeners", (F.col("_n") / F.col("_all")).alias("stream_share"), (F.col("_own") / F.col("_users")).alias("listener_share")
    )


ARTIST_PAYOUT_SHARES_SQL = SQL_WITH_PLAYS + """
, d AS (SELECT DISTINCT user_id, song_id, "timestamp", duration_sec FROM p
        WHERE user_id IS NOT NULL AND duration_sec >= 30 AND ts >= '2026-03-01' AND ts < '2026-04-01'),
s AS (SELECT song_id, artist, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY song_id) AS part
      FROM (SELECT DISTINCT song_id, artist FROM songs)),
w AS (SELECT user_id, artist, sum(part) AS n FROM d JOIN s ON d.song_id = s.song_id GROUP BY user_id, artist),
u AS (SELECT user_id, sum(n) AS t FROM w GROUP BY user_id)
SELECT artist, count(*) AS listeners, sum(n) / (SELECT sum(n) FROM w) AS stream_share,
       sum(n / t) / (SELECT count(*) FROM u) AS listener_share
FROM w JOIN u ON w.user_id = u.user_id GROUP BY artist
"""
