"""Clusters against a plain version that compares each vector with every centroid. All
vectors are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cadence.llm import centroids, vector_search


def plain_clusters(rows: dict[int, list[int]], k: int, rounds: int) -> dict[int, tuple]:
    ids = sorted(rows)
    points = [rows[i] for i in ids]
    chosen = sorted(ids, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centres = [list(rows[i]) for i in chosen]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres)) for p in points]

    for _ in range(rounds):
        groups = assign()
        for n in range(len(centres)):
            mine = [p for p, (_, g) in zip(points, groups) if g == n]
            if mine:
                centres[n] = [sum(c) // len(mine) for c in zip(*mine)]
    found = assign()
    inertia = {n: sum(d for d, g in found if g == n) for n in range(len(centres))}
    return {
        i: (g, d, inertia[g], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[g])).encode()).hexdigest())
        for i, (d, g) in zip(ids, found)
    }


@pytest.mark.parametrize("rows, rounds", [(400, 3), (5, 10), (1, 2)])
def test_clusters_equal_the_plain_version(spark, monkeypatch, rows, rounds):
    monkeypatch.setattr(centroids, "STEP_NUMBERS", 500)  # several blocks
    rng = np.random.default_rng(rows)
    vectors = {i: (rng.normal(size=6) * rng.choice([1, 50], 6)).astype(int).tolist() for i in range(rows)}
    vectors |= {1000 + i: vectors[0] for i in range(3)}  # repeated vectors
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, weights array<long>")
    found = centroids.clusters(frame.repartition(3), 8, rounds).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == plain_clusters(vectors, 8, rounds)
    assert len(found) == len(vectors)


def test_search_meets_few_centroids_and_keeps_ties():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (300, 3))
    centres[7] = centres[200]
    points = np.concatenate([rng.integers(-1000, 1000, (500, 3)), centres[[200]]])
    number, distance = centroids.SortedLists(centres).nearest(points)
    every = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert number[-1] == 7


def test_no_vectors_and_too_large_ones(spark):
    kind = "vec_id long, embedding array<double>"
    assert centroids.clusters(vector_search.scaled(spark.createDataFrame([(1, None)], kind))).collect() == []
    large = vector_search.scaled(spark.createDataFrame([(1, [1e300])], kind))
    with pytest.raises(Exception, match="too large"):
        large.collect()
    fine = vector_search.scaled(spark.createDataFrame([(1, [300_000.5]), (2, [float("inf")])], kind))
    assert [r["weights"] for r in fine.collect()] == [[76_800_128]]
