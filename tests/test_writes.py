"""Jobs that write: the report, partitioned loads, the running table, catalog updates
and file formats. Each runs in a fresh scratch folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.operators.joins import enrich
from cadence.plans import catalog, listening, loads, quality, recommend, report
from cadence.sources import csv as csv_io
from cadence.sources.play_lines import classify_play_lines, load_play_files
from cadence.sources.sinks import write_json
from cadence.sources.storage import job_dir
from cadence.sources.tables import PLAYS_SCHEMA
from tests.oracle import duck


def _tables(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.001")


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_run_writes_every_output(spark, data_dir, scratch_dir):
    tables = _tables(data_dir)
    plays, songs = jobs.plays_table(spark, tables), jobs.songs_table(spark, tables)
    out = os.path.join(scratch_dir, "report")
    os.makedirs(os.path.join(out, "unrelated"))
    counts = {r.output_name: r.row_count for r in report.report_run(spark, plays, songs, out).collect()}
    enriched = enrich(plays, songs)
    expected = {
        "input_plays": plays.count(),
        "input_songs": songs.count(),
        "enriched_logs": enriched.count(),
        "user_favorite_genres": listening.favorite_genre(enriched).count(),
        "avg_listen_time_per_song": listening.song_listen_stats(plays).count(),
        "top_songs_this_week": listening.top_songs_week(enriched).count(),
        "happy_recommendations": recommend.mood_recommendations(enriched, plays, songs).count(),
        "genre_loyalty_scores": listening.genre_loyalty(enriched).count(),
        "night_owl_users": listening.night_owls(plays).count(),
    }
    assert counts == expected
    # Written rows equal the query's rows; other folders are untouched.
    written = spark.read.schema("user_id string, genre string, play_count bigint").json(f"{out}/user_favorite_genres")
    assert _same_rows(written, listening.favorite_genre(enriched))
    assert _same_rows(spark.read.parquet(f"{out}/enriched_logs"), enriched)
    assert os.path.isdir(os.path.join(out, "unrelated"))
    # A rerun leaves the same folders and counts.
    again = {r.output_name: r.row_count for r in report.report_run(spark, plays, songs, out).collect()}
    assert again == counts
    assert sorted(os.listdir(out)) == sorted(list(report.OUTPUT_FOLDERS) + ["unrelated"])


def test_daily_load_reloads_one_partition(spark, data_dir, scratch_dir):
    tables = _tables(data_dir)
    plays = jobs.plays_table(spark, tables)
    table = os.path.join(scratch_dir, "by_date")
    first = {r.play_date: r.row_count for r in loads.daily_plays_load(spark, plays, table).collect()}
    assert sum(first.values()) == plays.count()
    assert None in first
    day = dt.date(2026, 3, 15)
    before = {p: os.path.getmtime(os.path.join(table, p)) for p in os.listdir(table) if p.startswith("play_date=")}
    loads.reload_play_date(plays, table, day)
    after = {p: os.path.getmtime(os.path.join(table, p)) for p in os.listdir(table) if p.startswith("play_date=")}
    changed = {p for p in before if before[p] != after[p]}
    assert changed <= {f"play_date={day.isoformat()}"}
    again = {r.play_date: r.row_count for r in loads.partition_counts(spark, table).collect()}
    assert again == first


def test_incremental_stats_resume_without_double_counting(spark, data_dir, scratch_dir):
    tables = _tables(data_dir)
    plays = jobs.plays_table(spark, tables)
    work = os.path.join(scratch_dir, "stats")
    early = plays.where(F.col("received_at") < F.lit(dt.datetime(2026, 3, 10)).cast("timestamp_ntz"))
    loads.update_song_stats(spark, early, work)
    loads.update_song_stats(spark, early, work)  # rerun: nothing new
    final = loads.incremental_song_stats(spark, plays, work)
    expected = plays.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.coalesce(F.sum(F.col("duration_sec").cast("bigint")), F.lit(0)).alias("duration_sum"),
        F.count("duration_sec").alias("duration_count"),
        F.avg("duration_sec").alias("avg_duration_sec"),
    )
    assert _same_rows(final, expected.select(*final.columns))
    stats = {r.song_id: (r.play_count, r.avg_duration_sec) for r in final.collect()}
    ref = {r.song_id: (r.play_count, r.avg_duration_sec) for r in listening.song_listen_stats(plays).collect()}
    assert stats.keys() == ref.keys()
    for k in ref:
        assert stats[k][0] == ref[k][0]


def test_catalog_upsert_table_is_idempotent(spark, data_dir, scratch_dir):
    tables = _tables(data_dir)
    songs, changes = jobs.songs_table(spark, tables), jobs.song_changes_table(spark, tables)
    table = os.path.join(scratch_dir, "catalog")
    v1 = catalog.upsert_catalog_table(spark, table, songs, changes)
    v2 = catalog.upsert_catalog_table(spark, table, songs, changes)
    assert v1 == v2 == 1
    current, version = catalog.read_catalog_table(spark, table)
    assert version == 1
    assert _same_rows(current, catalog.catalog_upsert(songs, changes))


def test_play_lines_each_line_once(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "odd")
    lines = jobs.play_lines_table(spark, tables)
    classified = classify_play_lines(lines)
    assert classified.count() == lines.count()
    assert classified.select("file_name", "line_no").distinct().count() == lines.count()
    accepted, quarantine = os.path.join(scratch_dir, "accepted"), os.path.join(scratch_dir, "quarantine")
    load_play_files(lines, accepted, quarantine)
    skipped = classified.where(F.col("status") == "skipped").count()
    assert spark.read.parquet(accepted).count() + spark.read.parquet(quarantine).count() + skipped == lines.count()


def test_csv_round_trip(spark, data_dir, scratch_dir):
    tables = _tables(data_dir)
    plays = jobs.plays_table(spark, tables)
    path = os.path.join(scratch_dir, "plays_csv")
    typed = plays.select("user_id", "song_id", "timestamp", "duration_sec")
    csv_io.write_plays_csv(typed, path)
    back = csv_io.read_plays_csv(spark, path, parse_time=False)
    # CSV cannot tell an empty string from NULL; compare with empty ids read as NULL.
    norm = typed.select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in ("user_id", "song_id", "timestamp")],
        "duration_sec",
    )
    assert _same_rows(back, norm)
    parsed = csv_io.read_plays_csv(spark, path)
    assert dict(parsed.dtypes)["timestamp"] == "timestamp_ntz"


def test_empty_cohort_is_written_with_its_columns(spark, data_dir, scratch_dir):
    plays, songs = jobs.plays_table(spark, _tables(data_dir)), jobs.songs_table(spark, _tables(data_dir))
    empty = recommend.mood_recommendations(enrich(plays, songs), plays, songs, from_mood=None)
    assert empty.columns == ["user_id", "song_id", "title", "artist"]
    path = os.path.join(scratch_dir, "empty")
    write_json(empty, path)
    assert spark.read.schema(empty.schema).json(path).count() == 0


@pytest.mark.parametrize("name, folder", [
    ("favorite_genre", "user_favorite_genres"), ("song_listen_stats", "avg_listen_time_per_song"),
    ("top_songs_week", "top_songs_this_week"), ("mood_recommendations", "happy_recommendations"),
    ("genre_loyalty", "genre_loyalty_scores"), ("night_owls", "night_owl_users"),
])
def test_analysis_writes_its_json_folder(spark, data_dir, name, folder):
    result = getattr(jobs, name)(spark, _tables(data_dir))
    lines = spark.read.text(job_dir(spark, folder, _tables(data_dir))).where("value != ''")
    assert lines.count() == result.count() > 0


def test_quotes_inside_csv_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "songs.csv")
    with open(path, "w") as out:
        out.write('song_id,title,artist,genre,mood\nS1,"He said ""hi"", ok",A,Pop,Happy\n')
    assert [tuple(r) for r in csv_io.read_songs_csv(spark, path).collect()] == [("S1", 'He said "hi", ok', "A", "Pop", "Happy")]


def test_plays_of_a_day_that_arrive_in_two_parts_all_count(spark, scratch_dir):
    def log(*rows):
        return spark.createDataFrame([("U", s, None, 10, dt.datetime(2026, 3, d, h)) for s, d, h in rows], PLAYS_SCHEMA)

    first, second = [("S1", 1, 5), ("S1", 2, 8)], [("S1", 2, 20), ("S2", 3, 1)]
    work = os.path.join(scratch_dir, "stats")
    for rows, expected in ((first, {"S1": 2}), (first, {"S1": 2}), (first + second, {"S1": 3, "S2": 1})):
        table = loads.incremental_song_stats(spark, log(*rows), work)
        assert {r["song_id"]: r["play_count"] for r in table.collect()} == expected


def test_reloading_a_day_without_plays_empties_it(spark, scratch_dir):
    rows = [("U", "S", f"2026-03-0{d} 10:00:00", 10, dt.datetime(2026, 3, 5)) for d in (1, 2)]
    plays = spark.createDataFrame(rows, PLAYS_SCHEMA)
    table = os.path.join(scratch_dir, "by_day")
    loads.load_plays_by_date(plays, table)
    loads.reload_play_date(plays.where("timestamp < '2026-03-02'"), table, dt.date(2026, 3, 2))
    assert {tuple(r) for r in loads.partition_counts(spark, table).collect()} == {(dt.date(2026, 3, 1), 1)}


def test_a_failed_read_is_not_taken_for_a_missing_table(spark, scratch_dir):
    assert catalog.read_catalog_table(spark, os.path.join(scratch_dir, "none")) is None
    broken = os.path.join(scratch_dir, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as out:
        out.write("not a table")
    with pytest.raises(Exception):
        catalog.read_catalog_table(spark, broken)


def test_catalog_key_check_warns(spark, data_dir, caplog):
    songs = jobs.songs_table(spark, _tables(data_dir))
    expected = duck(_tables(data_dir)).sql("SELECT count(*) FROM (SELECT song_id FROM songs GROUP BY 1 HAVING count(*) > 1)").fetchall()[0][0]
    assert catalog.check_catalog_keys(songs) == expected


def test_play_files_load_once(spark, scratch_dir):
    # Made-up delivery: b repeats a, c is a file of its own with a rejected line.
    play = "u1,s1,2026-03-01 10:00:00,60"
    rows = [("a", 1, play), ("b", 1, play), ("c", 1, play), ("c", 2, "u1,s1,soon,60"), ("c", 3, "# end")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    for _ in range(2):
        report = quality.load_play_files_once(lines, f"{scratch_dir}/plays", f"{scratch_dir}/bad")
        assert sorted(map(tuple, report.collect())) == [("a", None, 1, 0, 0, 1), ("b", "a", 1, 0, 0, 0), ("c", None, 1, 1, 1, 1)]
        assert sorted(r.file_name for r in spark.read.parquet(f"{scratch_dir}/plays").collect()) == ["a", "c"]
        assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == ["bad_timestamp"]
