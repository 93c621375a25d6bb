"""How listening flows from song to song.

A transition is a listener playing one song and then, within a gap, the next. The
transition graph is bounded by the catalog (nodes are song ids), however long the
log grows; iterating on it therefore joins a catalog-sized score vector, which is
broadcast after a size check, against an edge table that stays in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.operators.ranking import top_n_per_group
from cadence.operators.sessions import next_row_within
from cadence.plans.common import SQL_WITH_PLAYS, valid_time_plays
from cadence.sources.storage import checkpoint_partitioned, cut_lineage


def song_transitions(plays: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Counts of (from_song, to_song) where a listener's next play starts at most
    ``max_gap_seconds`` later. Plays are ordered per listener by time, song id,
    duration (NULL first) and arrival time; repeats count."""
    rows = valid_time_plays(plays, require_user=True, require_song=True).select(
        "user_id", "ts", "song_id", "duration_sec", "received_at"
    )
    paired = next_row_within(rows, ["ts", "song_id", "duration_sec", "received_at"], ["ts", "song_id"])
    within = paired.where(
        F.col("next_ts").isNotNull() & (F.col("next_ts") <= F.col("ts") + F.make_dt_interval(secs=F.lit(max_gap_seconds)))
    )
    return within.groupBy(F.col("song_id").alias("from_song"), F.col("next_song_id").alias("to_song")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


_TRANSITIONS_SQL = """
, r AS (SELECT user_id, ts, song_id,
          lead(ts) OVER w AS next_ts, lead(song_id) OVER w AS next_song
        FROM p WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND ts IS NOT NULL
        WINDOW w AS (PARTITION BY user_id ORDER BY ts, song_id, duration_sec NULLS FIRST, received_at)),
t AS (SELECT song_id AS from_song, next_song AS to_song, count(*) AS transitions FROM r
      WHERE next_ts IS NOT NULL AND next_ts <= ts + INTERVAL 30 MINUTE GROUP BY ALL)
"""

SONG_TRANSITIONS_SQL = SQL_WITH_PLAYS + _TRANSITIONS_SQL + "SELECT * FROM t\n"


def next_song_recommendations(transitions: DataFrame, k: int = 3) -> DataFrame:
    """For each song, the ``k`` other songs most often played right after it."""
    moves = transitions.where(F.col("from_song") != F.col("to_song"))
    ranked = top_n_per_group(moves, ["from_song"], [F.desc("transitions"), F.asc("to_song")], k, rank_col="rank")
    return ranked.select(
        F.col("from_song").alias("song_id"),
        F.col("rank").cast("int"),
        F.col("to_song").alias("next_song_id"),
        "transitions",
    )


NEXT_SONG_RECOMMENDATIONS_SQL = SQL_WITH_PLAYS + _TRANSITIONS_SQL + """
SELECT from_song AS song_id,
       CAST(row_number() OVER (PARTITION BY from_song ORDER BY transitions DESC, to_song) AS INTEGER) AS rank,
       to_song AS next_song_id, transitions
FROM t WHERE from_song <> to_song QUALIFY rank <= 3
"""


def song_transition_rank(
    spark: SparkSession,
    transitions: DataFrame,
    work_dir: str,
    damping: float = 0.85,
    tol: float = 1e-7,
    max_iter: int = 1000,
    steps_per_job: int = 10,
) -> DataFrame:
    """Stationary score of the weighted transition graph (PageRank with damping).

    score(v) = (1-d)/N + d * (sum over u->v of score(u) w(u,v)/out(u) + dangling/N),
    where dangling is the total score of nodes without out-edges.

    Power iteration on DataFrames over an equivalent graph with one extra sink node:
    every node without out-edges sends d x its score to the sink, and the sink sends
    its whole score back spread evenly over the N songs. At the fixed point the sink
    holds d x dangling, so the songs' scores are exactly those above, and each step is
    just "join scores to edges, sum per target, add (1-d)/N": it reads the previous
    scores once and needs no global total. ``steps_per_job`` steps are planned
    together and written to shared storage (which cuts the lineage); iteration stops
    when no score changed by more than ``tol`` relative over the last batch of steps.
    """
    w_src = Window.partitionBy("from_song")
    real = transitions.select(
        F.col("from_song").alias("src"),
        F.lit(False).alias("src_sink"),
        F.col("to_song").alias("dst"),
        F.lit(False).alias("dst_sink"),
        (F.lit(damping) * F.col("transitions") / F.sum("transitions").over(w_src)).alias("w"),
    )
    real = cut_lineage(real, spark)
    sources = real.select(F.col("src").alias("song_id")).distinct().withColumn("_out", F.lit(True))
    targets = real.select(F.col("dst").alias("song_id")).distinct()
    nodes = cut_lineage(
        sources.join(targets, "song_id", "full").select("song_id", F.coalesce("_out", F.lit(False)).alias("_out")),
        spark,
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("song_id", F.lit(0.0).alias("score"))
    to_sink = nodes.where(~F.col("_out")).select(
        F.col("song_id").alias("src"), F.lit(False).alias("src_sink"), F.lit("").alias("dst"),
        F.lit(True).alias("dst_sink"), F.lit(damping).alias("w"),
    )
    from_sink = nodes.select(
        F.lit("").alias("src"), F.lit(True).alias("src_sink"), F.col("song_id").alias("dst"),
        F.lit(False).alias("dst_sink"), F.lit(1.0 / n).alias("w"),
    )
    # Edges are hash-partitioned on their source once; each step's scores come out of
    # an aggregate partitioned the same way, so the join needs no shuffle and a step
    # costs one exchange (the sum per target).
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = checkpoint_partitioned(
        real.unionByName(to_sink).unionByName(from_sink).repartition(parts, "src", "src_sink"), spark
    )
    teleport = (1 - damping) / n

    def step(scores: DataFrame) -> DataFrame:
        joined = edges.join(scores, ["src", "src_sink"])
        summed = joined.groupBy(F.col("dst").alias("src"), F.col("dst_sink").alias("src_sink")).agg(
            F.sum(F.col("score") * F.col("w")).alias("c")
        )
        return summed.select(
            "src",
            "src_sink",
            (F.col("c") + F.when(F.col("src_sink"), F.lit(0.0)).otherwise(F.lit(teleport))).alias("score"),
        )

    scores = nodes.select(F.col("song_id").alias("src"), F.lit(False).alias("src_sink"), F.lit(1.0 / n).alias("score"))
    done = 0
    batch = 0
    while done < max_iter:
        nxt = scores
        for _ in range(min(steps_per_job, max_iter - done)):
            nxt = step(nxt)
        done += min(steps_per_job, max_iter - done)
        path = f"{work_dir}/scores_{batch % 2}"
        nxt.write.mode("overwrite").parquet(path)
        nxt = spark.read.parquet(path)
        change = (
            nxt.where(~F.col("src_sink"))
            .join(scores.where(~F.col("src_sink")).select("src", F.col("score").alias("_old")), "src")
            .agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("_old")))
            .first()[0]
        )
        scores = nxt
        batch += 1
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"the scores still change by more than {tol} after {max_iter} steps")
    return scores.where(~F.col("src_sink")).select(F.col("src").alias("song_id"), "score")
