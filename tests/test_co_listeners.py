"""Song pairs with common listeners against a self-join, with few and with many blocks."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from cadence import jobs
from cadence.plans import co_listeners
from tests.oracle import assert_same


@pytest.mark.parametrize("tables, shard_pairs", [("sf0.01", 2_000_000_000), ("sf0.001", 1000), ("odd", 2_000_000_000)])
def test_pairs_equal_a_self_join(spark, data_dir, monkeypatch, tables, shard_pairs):
    monkeypatch.setattr(co_listeners, "SHARD_PAIRS", shard_pairs)
    tables = os.path.join(data_dir, tables)
    assert_same(jobs.song_co_listeners(spark, tables), co_listeners.SONG_CO_LISTENERS_SQL, tables)


def test_a_listener_is_only_read_for_blocks_that_they_played(spark, monkeypatch):
    read = []
    count = co_listeners._counted
    monkeypatch.setattr(co_listeners, "BLOCK_SONGS", (1, 1))
    monkeypatch.setattr(co_listeners, "_counted", lambda lists, *rest: read.append(lists.count()) or count(lists, *rest))
    plays = [(f"u{n}", f"s{song}") for n in range(20) for song in (2 * n, 2 * n + 1)]
    rows = co_listeners.song_co_listeners(spark.createDataFrame(plays, "user_id string, song_id string"), min_common=1)
    assert rows.count() == 20
    assert read == [3 * 20]


def test_short_and_long_lists_add_one_for_each_pair():
    random = np.random.default_rng(5)
    lists = [[random.choice(50, n, replace=False).tolist() for n in random.integers(0, 40, 60)] for _ in range(2)]
    expected = np.zeros((50, 50), np.int32)
    for own, others in zip(*lists):
        for a in own:
            expected[a, others] += 1
    counts = np.zeros((50, 50), np.int32)
    co_listeners._add(counts, *(pa.array(x, pa.list_(pa.int32())) for x in lists))
    assert (counts == expected).all()
