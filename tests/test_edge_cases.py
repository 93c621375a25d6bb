"""A hand-built nine-play log and six-song catalog with known answers.

The rows are made up for the test: ties, a NULL duration, an unknown song, the night
boundary and a play after the reporting time.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.operators.joins import enrich
from cadence.plans import catalog, listening, quality, recommend
from cadence.functions.time import parse_play_time
from cadence.sources.play_lines import classify_play_lines
from cadence.sources.tables import PLAY_LINES_SCHEMA, PLAYS_SCHEMA, SONGS_SCHEMA

AS_OF = dt.datetime(2024, 1, 31)

SONGS = [
    ("S1", "Alpha", "A", "Pop", "Happy"),
    ("S2", "Bravo", "A", "Pop", "Happy"),
    ("S3", "Charlie", "B", "Rock", "Sad"),
    ("S4", "Delta", "B", "Jazz", "Sad"),
    ("S5", "Echo", "C", "Jazz", "Happy"),
    ("S6", "Foxtrot", "C", "Folk", "Happy"),
]

ARRIVAL = dt.datetime(2024, 3, 1)
PLAYS = [
    ("U1", "S3", "2024-01-24 00:00:00", 100, ARRIVAL),
    ("U1", "S3", "2024-01-23 23:59:59", 200, ARRIVAL),
    ("U1", "S3", "2024-01-25 04:59:59", 300, ARRIVAL),
    ("U1", "S3", "2024-01-25 05:00:00", None, ARRIVAL),
    ("U1", "S1", "2024-01-26 12:00:00", 30, ARRIVAL),
    ("U2", "S1", "2024-01-27 12:00:00", 60, ARRIVAL),
    ("U2", "S4", "2024-02-05 12:00:00", 90, ARRIVAL),
    ("U3", "S4", "2024-01-10 12:00:00", 120, ARRIVAL),
    ("U4", "S9", "2024-01-28 01:00:00", 50, ARRIVAL),
]


@pytest.fixture(scope="module")
def tables(spark):
    plays = spark.createDataFrame(PLAYS, PLAYS_SCHEMA)
    songs = spark.createDataFrame(SONGS, SONGS_SCHEMA)
    return plays, songs, enrich(plays, songs)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_favorite_genre_ties_by_name(tables):
    _, _, enriched = tables
    assert rows(listening.favorite_genre(enriched)) == [("U1", "Rock", 4), ("U2", "Jazz", 1), ("U3", "Jazz", 1)]


def test_listen_stats_keep_unknown_songs_and_skip_null_durations(tables):
    plays, _, _ = tables
    assert rows(listening.song_listen_stats(plays)) == [
        ("S1", 45.0, 2), ("S3", 200.0, 4), ("S4", 105.0, 2), ("S9", 50.0, 1)
    ]


def test_top_songs_week_is_inclusive_without_upper_bound(tables):
    _, _, enriched = tables
    got = {r.song_id: r.play_count for r in listening.top_songs_week(enriched, as_of=AS_OF).collect()}
    assert got == {"S3": 3, "S1": 2, "S4": 1}


def test_mood_recommendations(tables):
    plays, songs, enriched = tables
    got = rows(recommend.mood_recommendations(enriched, plays, songs).select("user_id", "song_id"))
    assert got == [("U1", "S2"), ("U1", "S5"), ("U1", "S6"), ("U3", "S1"), ("U3", "S2"), ("U3", "S5")]


def test_mood_recommendations_empty_cohort_keeps_columns(spark, tables):
    plays, songs, enriched = tables
    out = recommend.mood_recommendations(enriched, plays, songs, from_mood="Nobody")
    assert out.columns == ["user_id", "song_id", "title", "artist"]
    assert out.count() == 0


def test_genre_loyalty_is_strict(tables):
    _, _, enriched = tables
    assert rows(listening.genre_loyalty(enriched)) == [("U3", "Jazz", 1.0)]


def test_night_owls_boundaries(tables):
    plays, _, _ = tables
    assert rows(listening.night_owls(plays)) == [("U1", 2), ("U4", 1)]


def test_enriched_drops_unknown_song(tables):
    _, _, enriched = tables
    assert enriched.count() == 8


def test_validation_reasons_in_order(spark):
    # Made-up rows, each breaking one rule (the first two break several).
    data = [
        (None, None, "bad", -1, ARRIVAL),
        ("", "S1", None, None, ARRIVAL),
        ("U", "", "2024-01-01 00:00:00", 1, ARRIVAL),
        ("U", "S1", "2024-02-30 00:00:00", 1, ARRIVAL),
        ("U", "S1", "2024-01-01T00:00:00", 1, ARRIVAL),
        ("U", "S1", "2024-01-01 00:00:00", -5, ARRIVAL),
        ("U", "S1", "2024-01-01 00:00:00", 0, ARRIVAL),
    ]
    plays = spark.createDataFrame(data, PLAYS_SCHEMA)
    got = [r.reason for r in quality.validate_plays(plays).collect()]
    assert got == ["missing_user", "missing_user", "missing_song", "bad_timestamp", "bad_timestamp", "bad_duration", None]


def test_dedupe_keeps_first_arrival(spark):
    later = ARRIVAL + dt.timedelta(hours=1)
    data = [
        ("U", "S1", "2024-01-01 00:00:00", 1, later),
        ("U", "S1", "2024-01-01 00:00:00", 1, ARRIVAL),
        (None, None, None, None, later),
        (None, None, None, None, ARRIVAL),
        ("U", "S1", "2024-01-01 00:00:00", 2, later),
    ]
    plays = spark.createDataFrame(data, PLAYS_SCHEMA)
    got = quality.dedupe_plays(plays).orderBy(F.col("duration_sec").asc_nulls_first()).collect()
    assert [(r.duration_sec, r.received_at) for r in got] == [(None, ARRIVAL), (1, ARRIVAL), (2, later)]


def test_times_have_exactly_the_form(spark):
    texts = ["2026-03-01 10:00:00", "2026-03-01 10:00:00\n", "2026-03-01 10:00:00\r", "2026-03-01 10:00:00\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_play_time("t").isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False, False]


def test_lines_lose_one_carriage_return_and_durations_are_digits(spark):
    good = "U1,S1,2026-03-01 10:00:00,10"
    lines = [good, good + "\r", good + "\r\r", good + "\n"]
    rows = classify_play_lines(spark.createDataFrame([("f", i + 2, t) for i, t in enumerate(lines)], PLAY_LINES_SCHEMA))
    assert [r["reason"] for r in rows.orderBy("line_no").collect()] == [None, None, "bad_duration", "bad_duration"]


def test_a_heard_song_with_several_catalog_copies_costs_no_recommendation(spark):
    copies = [("H1", f"Heard {i}", "A", "Pop", "Happy") for i in range(3)]
    fresh = [(f"N{i}", "New", "A", "Pop", "Happy") for i in range(3)]
    songs = spark.createDataFrame([*copies, *fresh, ("B1", "Blue", "B", "Pop", "Sad")], SONGS_SCHEMA)
    for user in range(30):  # whatever the draw, three unheard songs are left
        log = [(f"U{user}", s, "2024-01-10 12:00:00", 60, ARRIVAL) for s in ("H1", *["B1"] * 5)]
        plays = log if user == 0 else plays + log
    plays = spark.createDataFrame(plays, PLAYS_SCHEMA)
    found = recommend.mood_recommendations(enrich(plays, songs), plays, songs).groupBy("user_id").count().collect()
    assert len(found) == 30 and {r["count"] for r in found} == {3}


def test_labels_that_differ_by_white_space_of_any_script(spark):
    songs = spark.createDataFrame([("S1", "t", "a", "Pop", None), ("S2", "t", "a", "\u00a0pop\u2003", None), ("S3", "t", "a", "Rock", None)], SONGS_SCHEMA)
    assert {r["value"] for r in catalog.label_variants(songs).collect()} == {"Pop", "\u00a0pop\u2003"}
