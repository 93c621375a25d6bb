"""The listening report: six analyses and the enriched export, each in its own folder.

The run writes the enriched log (plays joined to the catalog) first, as Parquet, and
the analyses that need it read that written table back. The join therefore runs once,
its result is on shared storage rather than in executor memory, and a lost executor
costs a re-read of files, not a recomputation of the join.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.joins import enrich
from cadence.plans import listening, recommend
from cadence.plans.catalog import check_catalog_keys
from cadence.sources.sinks import write_json, write_parquet

# Output folder of each result, in the order the run writes them.
OUTPUT_FOLDERS = (
    "enriched_logs",
    "user_favorite_genres",
    "avg_listen_time_per_song",
    "top_songs_this_week",
    "happy_recommendations",
    "genre_loyalty_scores",
    "night_owl_users",
)

REPORT_SCHEMA = T.StructType(
    [T.StructField("output_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the given input tables, repeated rows and rows with NULLs included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_run(
    spark: SparkSession,
    plays: DataFrame,
    songs: DataFrame,
    out_dir: str,
    as_of: dt.datetime = listening.AS_OF,
    seed: int = 42,
    parallel_jobs: int = 3,
) -> DataFrame:
    """Run the report into ``out_dir`` and return rows written per output.

    Writes JSON Lines folders for the six analyses and a Parquet folder for the
    enriched log. Each folder is replaced whole; other folders under ``out_dir`` are
    left alone, so a rerun after a stop rewrites exactly the same folders. The
    returned ``row_count`` of each output is counted from the written files; the two
    inputs are reported as ``input_plays`` and ``input_songs``.
    """
    check_catalog_keys(songs)
    path = {name: f"{out_dir}/{name}" for name in OUTPUT_FOLDERS}

    write_parquet(enrich(plays, songs), path["enriched_logs"])
    enriched = spark.read.parquet(path["enriched_logs"])

    results = {
        "user_favorite_genres": lambda: listening.favorite_genre(enriched),
        "avg_listen_time_per_song": lambda: listening.song_listen_stats(plays),
        "top_songs_this_week": lambda: listening.top_songs_week(enriched, as_of=as_of),
        "happy_recommendations": lambda: recommend.mood_recommendations(enriched, plays, songs, seed=seed),
        "genre_loyalty_scores": lambda: listening.genre_loyalty(enriched),
        "night_owl_users": lambda: listening.night_owls(plays),
    }
    # The six analyses are independent jobs; submitting them together lets the
    # scheduler overlap them instead of leaving executors idle between jobs.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        done = [pool.submit(write_json, build(), path[name]) for name, build in results.items()]
        for f in done:
            f.result()

    counts = [("input_plays", plays.count()), ("input_songs", songs.count())]
    counts.append(("enriched_logs", spark.read.parquet(path["enriched_logs"]).count()))
    for name in OUTPUT_FOLDERS[1:]:
        # JSON Lines: one row per non-empty line.
        counts.append((name, spark.read.text(path[name]).where(F.length("value") > 0).count()))
    return spark.createDataFrame(counts, REPORT_SCHEMA)


TABLE_COUNTS_SQL = """
SELECT 'plays' AS table_name, count(*) AS row_count FROM plays
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'play_lines', count(*) FROM play_lines
UNION ALL SELECT 'song_changes', count(*) FROM song_changes
"""
