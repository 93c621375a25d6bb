"""Forecasts against what listeners did next, and against plain recomputation."""

from __future__ import annotations

import datetime as dt
import os
import random

from cadence import jobs
from cadence.plans import forecasts
from cadence.sources.tables import PLAYS_SCHEMA, SONGS_SCHEMA


def test_risk_of_silence_holds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    plays = jobs.plays_table(spark, tables)
    risks = jobs.churn_risk(spark, tables)
    quality = forecasts.churn_quality(risks, plays).first()
    assert quality["silent"] > 100 and quality["ranked"] > 0.9
    assert quality["silent"] / 2 < quality["expected"] < 2 * quality["silent"]
    rows = {r["user_id"]: r["risk"] for r in risks.collect()}
    assert len(rows) == quality["listeners"] and all(0 <= r <= 1 for r in rows.values())
    assert rows == {r["user_id"]: r["risk"] for r in jobs.churn_risk(spark, tables).collect()}


def test_risk_uses_known_plays_only(spark):
    day = dt.datetime(2026, 3, 20)

    def row(user: str | None, ts: str, at: dt.datetime) -> tuple:
        return user, "S1", ts, 100, at

    plays = [row("a", "2026-03-20 10:00:00", day), row("late", "2026-03-20 10:00:00", dt.datetime(2026, 3, 24)), row("ahead", "2026-03-24 00:00:00", day), row(None, "2026-03-20 10:00:00", day), row("odd", "2026-02-30 10:00:00", day), row("old", "1999-01-01 10:00:00", day)]
    found = forecasts.churn_risk(spark.createDataFrame(plays, PLAYS_SCHEMA)).collect()
    assert {r["user_id"] for r in found} == {"a", "old"}
    assert forecasts.churn_risk(spark.createDataFrame([], PLAYS_SCHEMA)).collect() == []


def test_recommendations_beat_popularity(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    found = jobs.recommendation_backtest(spark, tables)
    report = spark.read.json(jobs.job_dir(spark, "recommendation_backtest_report", tables)).first()
    assert report["share"] >= 1.05 * report["baseline_share"] > 0
    assert found.count() == 10 * jobs.churn_risk(spark, tables).count()


def test_recommendations_equal_plain_scores(spark):
    # A made-up log: few songs, so that some listeners have heard nearly all of them.
    rng, at = random.Random(9), dt.datetime(2026, 3, 20)
    songs = [(f"S{n:02}", "t", "a", rng.choice(["Pop", "Rock", "pop ", None, "Jazz"]), None) for n in range(25)]
    plays = [(f"U{rng.randrange(12)}", f"S{min(int(rng.expovariate(0.15)), 26):02}", "2026-03-20 10:00:00", 60, at) for _ in range(400)]
    plays += [("U0", f"S{n:02}", "2026-03-20 10:00:00", 60, at) for n in range(22)] + [("new", "unknown", "2026-03-20 10:00:00", 60, at)]
    suited, popular = forecasts.recommendations(spark.createDataFrame(plays, PLAYS_SCHEMA), spark.createDataFrame(songs, SONGS_SCHEMA), k=4)
    genre = {s[0]: (s[3] or "").strip().lower() for s in songs}
    known = [(u, s) for u, s, *_ in plays if s in genre]
    share = {g: sum(genre[s] == g for _, s in known) + 1 for g in genre.values()}
    share = {g: n / sum(share.values()) for g, n in share.items()}
    for table, by_taste in ((suited, True), (popular, False)):
        rows = {}
        for r in sorted(table.collect(), key=lambda r: r["rank"]):
            rows.setdefault(r["user_id"], []).append(r["song_id"])
        assert set(rows) == {p[0] for p in plays} and len(rows["U0"]) == min(4, 25 - len({s for u, s in known if u == "U0"}))
        for user, found in rows.items():
            own = [s for u, s in known if u == user]

            def score(song: str) -> float:
                taste = (sum(genre[s] == genre[song] for s in own) / share[genre[song]] + 20) / (len(own) + 20) if by_taste else 1
                return taste * sum(s == song for _, s in known)

            best = sorted((s for s in genre if s not in own), key=lambda s: (-score(s), s))[:4]
            assert [round(score(s), 9) for s in found] == [round(score(s), 9) for s in best]
