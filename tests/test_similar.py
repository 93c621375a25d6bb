"""Similar listeners against a comparison of all pairs; similar songs against exact shares."""

from __future__ import annotations

import os

import numpy as np
import pytest

from cadence import jobs
from tests.oracle import duck

# The exact share of common listeners of every two songs, and its place among a song's.
SHARES_SQL = """
WITH h AS (SELECT DISTINCT user_id, song_id FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL),
n AS (SELECT song_id, count(*) AS n FROM h GROUP BY song_id),
c AS (SELECT x.song_id AS a, y.song_id AS b, count(*) AS common
      FROM h x JOIN h y ON x.user_id = y.user_id AND x.song_id != y.song_id GROUP BY ALL)
SELECT a, b, common / (p.n + q.n - common) AS share, row_number() OVER (PARTITION BY a ORDER BY share DESC, b) AS place
FROM c JOIN n p ON p.song_id = a JOIN n q ON q.song_id = b
"""


def test_most_similar_songs_are_found(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exact, last, wanted = {}, {}, 0
    for a, b, share, place in duck(tables).sql(SHARES_SQL).fetchall():
        exact[a, b] = share
        if place <= 10:
            last[a] = min(share, last.get(a, 1.0))
            wanted += 1
    found = jobs.approx_similar_songs(spark, tables).collect()
    assert all(abs(r["similarity"] - exact[r["song_id"], r["similar_song_id"]]) < 1e-9 for r in found)
    assert sum(r["similarity"] > last[r["song_id"]] - 1e-9 for r in found) >= 0.9 * wanted
    assert len({(r["song_id"], r["rank"]) for r in found}) == len(found) and {r["rank"] for r in found} == set(range(1, 11))
