"""Physical plans: analyses stay in the JVM, and scans read only what they need."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.operators import joins, sessions
from cadence.plans import listening, loads, recommend
from cadence.sources.tables import PLAYS_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JVM_ONLY = [
    "enriched_plays", "favorite_genre", "song_listen_stats", "top_songs_week", "mood_recommendations",
    "genre_loyalty", "night_owls", "taste_weights", "weighted_song_sample", "listener_sessions",
    "song_transitions", "enrich_as_of_catalog", "scan_play_files", "dedupe_plays", "rolling_7day_listeners",
    "genre_duration_median", "catalog_history", "validate_plays",
]


# Jobs that return what they have written: the plan to look at is that of the analysis.
ANALYSES = {
    "favorite_genre": lambda s, t: listening.favorite_genre(jobs.enriched_log(s, t)),
    "song_listen_stats": lambda s, t: listening.song_listen_stats(jobs.plays_table(s, t)),
    "top_songs_week": lambda s, t: listening.top_songs_week(jobs.recent_log(s, t)),
    "mood_recommendations": lambda s, t: recommend.mood_recommendations(
        jobs.enriched_log(s, t), jobs.plays_table(s, t), jobs.songs_table(s, t)
    ),
    "genre_loyalty": lambda s, t: listening.genre_loyalty(jobs.enriched_log(s, t)),
    "night_owls": lambda s, t: listening.night_owls(jobs.plays_table(s, t)),
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, data_dir, name):
    df = ANALYSES.get(name, getattr(jobs, name))(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = ANALYSES["night_owls"](spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<user_id:string,timestamp:string>" in plan or (
        "received_at" not in plan and "duration_sec" not in plan
    )


def test_top_k_without_full_sort(spark, data_dir):
    plan = _plan(ANALYSES["top_songs_week"](spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "GreaterThanOrEqual(timestamp,2026-03-24 00:00:00)" in plan


def test_catalog_join_is_broadcast(spark, data_dir):
    plan = _plan(jobs.enriched_log(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["lookback_cutoff", "trending_songs", "weekly_retention_cohorts"])
def test_time_bound_reaches_the_scan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(timestamp," in plan


def test_tasks_that_sort_grow_in_number_with_the_log(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    start = dt.datetime(2026, 3, 1)
    rows = [(f"u{n % 70}", f"s{n}", str(start + dt.timedelta(minutes=n)), 60, start + dt.timedelta(minutes=n)) for n in range(2000)]
    plays = spark.createDataFrame(rows, PLAYS_SCHEMA)
    timed = plays.withColumn("ts", F.col("timestamp").cast("timestamp_ntz"))
    per_task = sessions.session_segments(timed).groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.max("count")).first()[0] < 200
    loads.load_plays_by_date(plays, scratch_dir + "/plays")
    per_file = spark.read.parquet(scratch_dir + "/plays").groupBy("_metadata.file_path").count()
    assert per_file.agg(F.max("count"), F.sum("count")).first()[0] < 200
