"""One function per analysis, taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet`` (plays, songs, play_lines,
song_changes). Each function reads what it needs with the declared schema, runs the
analysis with its documented default parameters and returns the result DataFrame
without collecting it. Functions that also write (exports, loads, running tables,
streams) write under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.time import text_since
from cadence.operators.joins import enrich
from cadence.plans import (
    activity,
    catalog,
    co_listeners,
    forecasts,
    graph,
    listening,
    loads,
    ml,
    payouts,
    primitives,
    quality,
    recommend,
    report,
    same_songs,
    sampling,
    similar_songs,
)
from cadence.plans import similar_listeners as listener_tastes
from cadence.sources.sinks import write_json, write_parquet
from cadence.sources import play_lines
from cadence.sources.storage import cut_lineage, job_dir
from cadence.sources.tables import read_table


def plays_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plays")


def songs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "songs")


def play_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_lines")


def song_changes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_changes")


def enriched_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich(plays_table(spark, tables_dir), songs_table(spark, tables_dir))


def recent_log(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """The enriched log without rows that are surely older; the bound reaches the scan."""
    since = listening.AS_OF - dt.timedelta(days=days)
    return enrich(plays_table(spark, tables_dir).where(text_since("timestamp", since)), songs_table(spark, tables_dir))


def written(spark: SparkSession, tables_dir: str, name: str, result: DataFrame) -> DataFrame:
    """``result``, written as a JSON Lines folder in shared storage and read back."""
    path = job_dir(spark, name, tables_dir)
    write_json(result, path)
    return spark.read.schema(result.schema).json(path)


# --- listening -------------------------------------------------------------


def enriched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched log, exported as a Parquet folder (replaced whole) and read back."""
    path = job_dir(spark, "enriched_plays", tables_dir)
    write_parquet(enriched_log(spark, tables_dir), path)
    return spark.read.parquet(path)


def favorite_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, tables_dir, "user_favorite_genres", listening.favorite_genre(enriched_log(spark, tables_dir)))


def favorite_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.favorite_mood(enriched_log(spark, tables_dir))


def song_listen_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, tables_dir, "avg_listen_time_per_song", listening.song_listen_stats(plays_table(spark, tables_dir)))


def top_songs_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, tables_dir, "top_songs_this_week", listening.top_songs_week(recent_log(spark, tables_dir)))


def genre_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, tables_dir, "genre_loyalty_scores", listening.genre_loyalty(enriched_log(spark, tables_dir)))


def night_owls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, tables_dir, "night_owl_users", listening.night_owls(plays_table(spark, tables_dir)))


def favorite_genre_by_listen_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.favorite_genre_by_listen_time(enriched_log(spark, tables_dir))


def genre_share_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.genre_share_per_user(enriched_log(spark, tables_dir))


def genre_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.genre_diversity(enriched_log(spark, tables_dir))


def artist_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.artist_stats(enriched_log(spark, tables_dir))


def top_artists_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.top_artists_week(recent_log(spark, tables_dir))


def top_songs_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.top_songs_per_genre(enriched_log(spark, tables_dir))


def artist_superfans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.artist_superfans(enriched_log(spark, tables_dir))


def genre_artist_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.genre_artist_rollup(enriched_log(spark, tables_dir))


def genre_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.genre_daily_trend(enriched_log(spark, tables_dir))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.duration_histogram(enriched_log(spark, tables_dir))


def genre_duration_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.genre_duration_median(enriched_log(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.approx_duration_quantiles(enriched_log(spark, tables_dir))


def skip_rate_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.skip_rate_per_song(plays_table(spark, tables_dir))


def song_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.song_reach(plays_table(spark, tables_dir))


def approx_song_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.approx_song_reach(plays_table(spark, tables_dir))


def heavy_hitter_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.heavy_hitter_songs(plays_table(spark, tables_dir))


def user_song_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.user_song_history(plays_table(spark, tables_dir))


def repeat_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.repeat_listens(plays_table(spark, tables_dir))


def trending_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.trending_songs(plays_table(spark, tables_dir))


def song_plays_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.song_plays_rolling_7day(plays_table(spark, tables_dir))


# --- activity --------------------------------------------------------------


def daily_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_listeners(plays_table(spark, tables_dir))


def approx_daily_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_daily_listeners(plays_table(spark, tables_dir))


def rolling_7day_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_7day_listeners(plays_table(spark, tables_dir))


def hourly_play_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_play_profile(plays_table(spark, tables_dir))


def listening_time_per_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.listening_time_per_user_day(plays_table(spark, tables_dir))


def listener_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.listener_activity_span(plays_table(spark, tables_dir))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_retention_cohorts(plays_table(spark, tables_dir))


def inactive_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.inactive_listeners(plays_table(spark, tables_dir))


def new_song_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_song_discovery(plays_table(spark, tables_dir))


def bot_like_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.bot_like_listeners(plays_table(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.late_arrivals_report(plays_table(spark, tables_dir))


def listener_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.listener_sessions(plays_table(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_summary(plays_table(spark, tables_dir))


def listener_weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.listener_weekly_report(plays_table(spark, tables_dir), songs_table(spark, tables_dir))


def artist_payout_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payouts.artist_payout_shares(plays_table(spark, tables_dir), songs_table(spark, tables_dir))


# --- raw files and quality ---------------------------------------------------


def _load_play_files(spark: SparkSession, tables_dir: str, job: str) -> str:
    work = job_dir(spark, job, tables_dir)
    play_lines.load_play_files(play_lines_table(spark, tables_dir), f"{work}/accepted", f"{work}/quarantine")
    return work


def scan_play_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted plays of the raw files, loaded as a table (rejects go to a quarantine)."""
    return spark.read.parquet(f"{_load_play_files(spark, tables_dir, 'scan_play_files')}/accepted")


def quarantine_play_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw lines with their reason, loaded as their own table."""
    return spark.read.parquet(f"{_load_play_files(spark, tables_dir, 'quarantine_play_lines')}/quarantine")


def validate_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play tagged with its first broken rule; valid rows are written to a clean
    table and invalid ones to a quarantine, and both are read back together."""
    work = job_dir(spark, "validate_plays", tables_dir)
    quality.write_validated(plays_table(spark, tables_dir), f"{work}/clean", f"{work}/quarantine")
    clean = spark.read.parquet(f"{work}/clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{work}/quarantine"))


def play_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.play_quality_report(plays_table(spark, tables_dir))


def dedupe_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with repeated deliveries removed, written as a table and read back."""
    path = job_dir(spark, "dedupe_plays", tables_dir)
    write_parquet(quality.dedupe_plays(plays_table(spark, tables_dir)), path)
    return spark.read.parquet(path)


def union_play_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.union_play_sources(plays_table(spark, tables_dir), play_lines_table(spark, tables_dir))


def dedupe_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that repeat another; the plays of the others are loaded to shared storage."""
    lines = play_lines_table(spark, tables_dir)
    write_parquet(quality.load_unique_play_files(lines), job_dir(spark, "unique_play_files", tables_dir))
    return quality.dedupe_delivered_files(lines)


def play_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every delivered file gave; plays and rejected lines are loaded as two tables."""
    work = job_dir(spark, "play_file_load", tables_dir)
    return quality.load_play_files_once(play_lines_table(spark, tables_dir), f"{work}/plays", f"{work}/quarantine")


# --- catalog -----------------------------------------------------------------


def catalog_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song ids that repeat, with a warning in the log if there are any."""
    songs = songs_table(spark, tables_dir)
    catalog.check_catalog_keys(songs)
    return catalog.catalog_key_check(songs)


def orphan_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.orphan_plays(plays_table(spark, tables_dir), songs_table(spark, tables_dir))


def unplayed_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.unplayed_songs(plays_table(spark, tables_dir), songs_table(spark, tables_dir))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.label_variants(songs_table(spark, tables_dir))


def catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog table after applying the change feed (a new version only if it changed)."""
    table = job_dir(spark, "catalog_upsert", tables_dir)
    catalog.upsert_catalog_table(spark, table, songs_table(spark, tables_dir), song_changes_table(spark, tables_dir))
    current, _ = catalog.read_catalog_table(spark, table)
    return current


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog version with its validity period, written as a table and read back."""
    path = job_dir(spark, "catalog_history", tables_dir)
    history = catalog.catalog_history(songs_table(spark, tables_dir), song_changes_table(spark, tables_dir))
    write_parquet(history, path)
    return spark.read.parquet(path)


def enrich_as_of_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.enrich_as_of_catalog(
        plays_table(spark, tables_dir), songs_table(spark, tables_dir), song_changes_table(spark, tables_dir)
    )


def catalog_standard_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with standard genre and mood labels, written as a table and read back."""
    path = job_dir(spark, "catalog_standard_labels", tables_dir)
    write_parquet(catalog.catalog_standard_labels(songs_table(spark, tables_dir)), path)
    return spark.read.parquet(path)


def catalog_conflicts_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    shown = read_table(spark, tables_dir, "shown_songs")
    return catalog.catalog_conflicts_resolved(songs_table(spark, tables_dir), song_changes_table(spark, tables_dir), shown)


# --- recommendations and transitions -----------------------------------------


def mood_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays, songs = plays_table(spark, tables_dir), songs_table(spark, tables_dir)
    return written(spark, tables_dir, "happy_recommendations", recommend.mood_recommendations(enrich(plays, songs), plays, songs))


def taste_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.taste_weights(enriched_log(spark, tables_dir), songs_table(spark, tables_dir))


def weighted_song_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    songs = songs_table(spark, tables_dir)
    weights = recommend.taste_weights(enriched_log(spark, tables_dir), songs)
    return recommend.weighted_song_sample(weights, songs)


def song_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.song_transitions(plays_table(spark, tables_dir))


def next_song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.next_song_recommendations(graph.song_transitions(plays_table(spark, tables_dir)))


def song_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = job_dir(spark, "song_transition_rank", tables_dir)
    return graph.song_transition_rank(spark, graph.song_transitions(plays_table(spark, tables_dir)), work)


# --- report, loads and sampling ----------------------------------------------


def report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "report_run", tables_dir)
    return report.report_run(spark, plays_table(spark, tables_dir), songs_table(spark, tables_dir), out)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("plays", "songs", "play_lines", "song_changes")
    return report.table_counts({n: read_table(spark, tables_dir, n) for n in names})


def daily_plays_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = job_dir(spark, "daily_plays_load", tables_dir)
    return loads.daily_plays_load(spark, plays_table(spark, tables_dir), table)


def incremental_song_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = job_dir(spark, "incremental_song_stats", tables_dir)
    return loads.incremental_song_stats(spark, plays_table(spark, tables_dir), work)


def stratified_play_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.stratified_play_sample(plays_table(spark, tables_dir), songs_table(spark, tables_dir))


# --- learned models ------------------------------------------------------------


def listener_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.listener_clusters(spark, enriched_log(spark, tables_dir))


def mood_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted moods. The held-out accuracy and that of the most frequent mood are written
    beside them as JSON (``mood_classifier_report``)."""
    written(spark, tables_dir, "mood_classifier_report", mood_classifier_quality(spark, tables_dir))
    return ml.mood_classifier(plays_table(spark, tables_dir), songs_table(spark, tables_dir))


def mood_classifier_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.mood_classifier_quality(plays_table(spark, tables_dir), songs_table(spark, tables_dir))


def song_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.song_embeddings(plays_table(spark, tables_dir))


def genre_plays_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays, songs = plays_table(spark, tables_dir), songs_table(spark, tables_dir)
    return ml.genre_plays_forecast(enrich(plays, songs, keep=("received_at",)))


def collaborative_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.collaborative_recommendations(spark, plays_table(spark, tables_dir), songs_table(spark, tables_dir))


def churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.churn_risk(plays_table(spark, tables_dir))


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations and whether they were played. The share that was, and that of the most
    popular songs, are written beside them as JSON (``recommendation_backtest_report``)."""
    plays = plays_table(spark, tables_dir)
    recommended = forecasts.recommendations(plays, songs_table(spark, tables_dir))
    suited, popular = (cut_lineage(forecasts.with_outcome(r, plays), spark) for r in recommended)
    written(spark, tables_dir, "recommendation_backtest_report", forecasts.outcome_report(suited, popular))
    return suited


def song_co_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_listeners.song_co_listeners(plays_table(spark, tables_dir))


def approx_similar_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_songs.similar_songs(plays_table(spark, tables_dir))


def similar_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listener_tastes.similar_listeners(plays_table(spark, tables_dir), songs_table(spark, tables_dir))


def same_song_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return same_songs.same_song_groups(songs_table(spark, tables_dir))


# --- single relational steps ---------------------------------------------------


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.project_columns(enriched_log(spark, tables_dir))


def derive_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.derive_column(plays_table(spark, tables_dir))


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.count_by_key(plays_table(spark, tables_dir))


def count_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.count_by_keys(enriched_log(spark, tables_dir))


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.filter_equals(songs_table(spark, tables_dir))


def filter_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.filter_since(recent_log(spark, tables_dir))


def filter_hour_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.filter_hour_range(plays_table(spark, tables_dir))


def filter_not_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.filter_not_in(plays_table(spark, tables_dir), songs_table(spark, tables_dir))


def join_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.join_aggregates(enriched_log(spark, tables_dir))


def join_cross_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.join_cross_candidates(enriched_log(spark, tables_dir), songs_table(spark, tables_dir))


def join_anti_unheard(spark: SparkSession, tables_dir: str) -> DataFrame:
    plays, songs = plays_table(spark, tables_dir), songs_table(spark, tables_dir)
    return primitives.join_anti_unheard(plays, songs, enrich(plays, songs))


def distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.distinct_pairs(enriched_log(spark, tables_dir))


def group_max_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.group_max_with_ties(enriched_log(spark, tables_dir))


def sort_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.sort_global(plays_table(spark, tables_dir))


def sample_k_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.sample_k_per_group(plays_table(spark, tables_dir))


def extract_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.extract_hour(plays_table(spark, tables_dir))


def lookback_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.lookback_cutoff(plays_table(spark, tables_dir))


def ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.ratio(enriched_log(spark, tables_dir))


def random_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.random_key(songs_table(spark, tables_dir))


def sink_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night owls written as JSON Lines to shared storage and read back."""
    path = job_dir(spark, "sink_json", tables_dir)
    result = listening.night_owls(plays_table(spark, tables_dir))
    write_json(result, path)
    return spark.read.schema(result.schema).json(path)


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched log written as Parquet to shared storage and read back."""
    path = job_dir(spark, "sink_parquet", tables_dir)
    write_parquet(enriched_log(spark, tables_dir), path)
    return spark.read.parquet(path)
