"""Analyses whose answer is not one fixed table: checked against exact recomputation,
brute force or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.operators.joins import enrich
from cadence.plans import graph, sampling
from tests.oracle import duck


def _tables(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


def _check_estimates(pairs: list[tuple[int, int]]) -> None:
    """(estimate, exact) pairs: all within 15%, 95% within 5%, exact up to 100."""
    assert pairs
    close = 0
    for est, exact in pairs:
        if exact <= 100:
            assert est == exact
        assert abs(est - exact) <= 0.15 * exact
        close += abs(est - exact) <= 0.05 * exact
    assert close >= 0.95 * len(pairs)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_song_reach_error_bounds(spark, data_dir, table_set):
    tables = _tables(data_dir, table_set)
    est = {r.song_id: r.listeners_est for r in jobs.approx_song_reach(spark, tables).collect()}
    exact = dict(duck(tables).sql(
        "SELECT song_id, count(DISTINCT user_id) FROM plays WHERE song_id IS NOT NULL GROUP BY song_id").fetchall())
    assert set(est) == set(exact)
    _check_estimates([(est[k], exact[k]) for k in exact])


def test_approx_daily_listeners_error_bounds(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    got = {r.play_date: (r.listeners_est, r.plays) for r in jobs.approx_daily_listeners(spark, tables).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(tables).sql(
        "SELECT CAST(try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') AS DATE) d, count(DISTINCT user_id), count(*) "
        "FROM plays WHERE regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') "
        "AND try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    assert all(got[d][1] == exact[d][1] for d in exact)
    _check_estimates([(got[d][0], exact[d][0]) for d in exact])


def test_approx_duration_quantiles_ranks(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    got = {r.genre: r for r in jobs.approx_duration_quantiles(spark, tables).collect()}
    values: dict = {}
    for genre, d in duck(tables).sql(
        "SELECT s.genre, p.duration_sec FROM plays p JOIN songs s ON p.song_id = s.song_id WHERE p.duration_sec >= 0"
    ).fetchall():
        values.setdefault(genre, []).append(d)
    assert set(got) == set(values)
    for genre, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[genre].n == n
        for q, v in ((0.5, got[genre].p50), (0.9, got[genre].p90)):
            target = math.ceil(q * n)
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert v in vals
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_stratified_sample_sizes_and_rows(spark, data_dir):
    tables = _tables(data_dir, "sf0.1")
    plays, songs = jobs.plays_table(spark, tables), jobs.songs_table(spark, tables)
    sample = sampling.stratified_play_sample(plays, songs, fraction=0.01, seed=7)
    sizes = {r.genre: r.n for r in sample.groupBy("genre").agg(F.count(F.lit(1)).alias("n")).collect()}
    full = {r.genre: r.n for r in enrich(plays, songs).groupBy("genre").agg(F.count(F.lit(1)).alias("n")).collect()}
    for genre, n in full.items():
        assert abs(sizes.get(genre, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    # Every sampled row is an enriched row, never more often than it occurs.
    assert sample.exceptAll(enrich(plays, songs)).count() == 0
    again = sampling.stratified_play_sample(plays, songs, fraction=0.01, seed=7)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0


def test_listener_clusters_fixed_point(spark, data_dir):
    tables = _tables(data_dir, "sf0.001")
    clusters = {r.user_id: r.cluster for r in jobs.listener_clusters(spark, tables).collect()}
    rows = duck(tables).sql(
        "SELECT p.user_id, s.genre, count(*) FROM plays p JOIN songs s ON p.song_id = s.song_id "
        "WHERE p.user_id IS NOT NULL GROUP BY ALL").fetchall()
    genres = sorted({g for _, g, _ in rows}, key=lambda g: (g is None, g or ""))
    gi = {g: i for i, g in enumerate(genres)}
    users = sorted({u for u, _, _ in rows})
    x = np.zeros((len(users), len(genres)))
    ui = {u: i for i, u in enumerate(users)}
    for u, g, n in rows:
        x[ui[u], gi[g]] += n
    x /= x.sum(axis=1, keepdims=True)
    assert set(clusters) == set(users)
    labels = np.array([clusters[u] for u in users])
    k = min(8, len({tuple(r) for r in x}))
    assert set(labels) == set(range(k))
    centers = np.array([x[labels == c].mean(axis=0) for c in range(k)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(users)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_transition_rank_solves_the_equation(spark, data_dir, scratch_dir):
    tables = _tables(data_dir, "sf0.001")
    plays = jobs.plays_table(spark, tables)
    edges = graph.song_transitions(plays).collect()
    got = {r.song_id: r.score for r in graph.song_transition_rank(spark, graph.song_transitions(plays), scratch_dir).collect()}
    nodes = sorted({e.from_song for e in edges} | {e.to_song for e in edges})
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges:
        m[idx[e.to_song], idx[e.from_song]] += e.transitions
    out = m.sum(axis=0)
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    dangling = out == 0
    a = np.eye(n) - 0.85 * (p + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-6
    for s, i in idx.items():
        assert abs(got[s] - exact[i]) <= 1e-4 * exact[i]


def test_collaborative_recommendations_are_unheard(spark, data_dir):
    tables = _tables(data_dir, "sf0.001")
    recs = jobs.collaborative_recommendations(spark, tables)
    plays = jobs.plays_table(spark, tables)
    heard = plays.select("user_id", "song_id").distinct()
    assert recs.join(heard, ["user_id", "song_id"], "left_semi").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r"), F.countDistinct("song_id").alias("d"))
    assert per_user.where((F.col("n") > 10) | (F.col("r") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
    catalog = jobs.songs_table(spark, tables).select("song_id").distinct()
    assert recs.join(catalog, "song_id", "left_anti").count() == 0
    # Scores fall with rank.
    rows = sorted(recs.collect(), key=lambda r: (r.user_id, r.rank))
    for a, b in zip(rows, rows[1:]):
        if a.user_id == b.user_id:
            assert a.score >= b.score


def test_genre_forecast_shape(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    fc = jobs.genre_plays_forecast(spark, tables).collect()
    by_genre: dict = {}
    for r in fc:
        by_genre.setdefault(r.genre, []).append(r)
    genres = {r[0] for r in duck(tables).sql(
        "SELECT DISTINCT s.genre FROM plays p JOIN songs s ON p.song_id = s.song_id").fetchall()}
    assert set(by_genre) <= genres
    for rows in by_genre.values():
        dates = sorted(r.forecast_date for r in rows)
        assert len(dates) == 7 and (dates[-1] - dates[0]).days == 6
        assert all(r.plays_forecast >= 0 for r in rows)


def test_stratified_sample_does_not_depend_on_scan_splits(spark, data_dir):
    tables = _tables(data_dir, "sf0.1")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("128m", "300k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(sorted(map(str, jobs.stratified_play_sample(spark, tables).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] and samples[0] == samples[1]


def test_song_embeddings_place_consecutive_songs_closer(spark, data_dir):
    tables = _tables(data_dir, "sf0.01")
    vectors = {r.song_id: np.array(r.vector) for r in jobs.song_embeddings(spark, tables).collect()}
    pairs = (
        graph.song_transitions(jobs.plays_table(spark, tables))
        .where(F.col("from_song") != F.col("to_song"))
        .orderBy(F.desc("transitions"), "from_song", "to_song")
        .limit(200)
        .collect()
    )

    def cosine(a, b):
        return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))

    near = [cosine(vectors[p.from_song], vectors[p.to_song]) for p in pairs]
    ids = sorted(vectors)
    rng = np.random.default_rng(0)
    far = [cosine(vectors[ids[i]], vectors[ids[j]]) for i, j in rng.integers(0, len(ids), size=(500, 2)) if i != j]
    assert np.mean(near) > np.mean(far) + 0.1
