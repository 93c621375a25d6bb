"""Pairs of songs that share many listeners, counted exactly.

The songs are cut into blocks. A task takes two blocks and keeps one count for each pair of
their songs. It reads which songs of the two blocks each listener has played, many listeners at
once, and adds one to all pairs of these. So pairs are never written out or shuffled before
they have enough listeners, and a very active listener's pairs are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.joins import broadcast_if_small
from cadence.plans.ml import dense_ids
from cadence.sources.storage import cut_lineage

# Blocks into which songs are cut, and the fewest and most songs of a block. A task's counts
# take four bytes for every pair of two blocks' songs.
BLOCKS = 24
BLOCK_SONGS = (64, 8192)
# Listener and song pairs from which on listeners are dealt over several tasks for each pair
# of blocks.
SHARD_PAIRS = 2_000_000_000
# Pairs of one listener from which on they are added by themselves.
MANY_PAIRS = 256


def _add(counts: np.ndarray, own: pa.ListArray, others: pa.ListArray) -> None:
    """Add one for each two places that a listener has in ``own`` and in ``others``."""
    size = len(counts)
    a, b = own.flatten().to_numpy(), others.flatten().to_numpy()
    n_a, n_b = (x.value_lengths().to_numpy().astype(np.int64) for x in (own, others))
    from_a, from_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    many = n_a * n_b >= MANY_PAIRS
    for row in np.flatnonzero(many):
        counts[np.ix_(a[from_a[row] : from_a[row] + n_a[row]], b[from_b[row] : from_b[row] + n_b[row]])] += 1
    # Each place in ``own`` meets the run of the same listener's places in ``others``.
    few = np.repeat(~many, n_a)
    runs, starts = np.repeat(n_b, n_a)[few], np.repeat(from_b, n_a)[few]
    within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    pairs = np.repeat(a[few].astype(np.int64) * size, runs) + b[np.repeat(starts, runs) + within]
    np.add.at(counts.reshape(-1), pairs, np.int32(1))


def _counted(lists: DataFrame, size: int, least: int) -> DataFrame:
    """(a, b, common): song numbers a < b with at least ``least`` listeners in a shard.

    ``lists`` (i, j, shard, own, others): the songs of a listener in block i and in block j.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, key = np.zeros((size, size), np.int32), None

        def found() -> pa.RecordBatch:
            a, b = np.nonzero(counts >= least)
            i, j = key[:2]
            if i == j:
                a, b = a[a < b], b[a < b]
            return pa.RecordBatch.from_arrays([pa.array(a + i * size), pa.array(b + j * size), pa.array(counts[a, b].astype(np.int64))], ["a", "b", "common"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("i", "j", "shard")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if key != tuple(keys[start].tolist()):
                    if key is not None:
                        yield found()
                        counts[:] = 0
                    key = tuple(keys[start].tolist())
                part = batch.slice(start, end - start)
                _add(counts, part.column("own"), part.column("others"))
        if key is not None:
            yield found()

    dealt = lists.repartition("i", "j", "shard").sortWithinPartitions("i", "j", "shard")
    return dealt.mapInArrow(run, "a long, b long, common long")


def song_co_listeners(plays: DataFrame, min_common: int = 10) -> DataFrame:
    """(song_a, song_b, common, listeners_a, listeners_b, jaccard) of every two songs that at
    least ``min_common`` listeners have both played; song_a < song_b."""
    spark = plays.sparkSession
    pairs = cut_lineage(plays.where("user_id is not null and song_id is not null").select("user_id", "song_id").distinct(), spark)
    reach = pairs.groupBy("song_id").agg(F.count("*").alias("listeners")).where(F.col("listeners") >= min_common)
    reach = cut_lineage(reach, spark)
    numbered = cut_lineage(dense_ids(spark, reach, "song_id", "number").join(reach, "song_id"), spark)
    size = int(min(max(-(-numbered.count() // BLOCKS), BLOCK_SONGS[0]), BLOCK_SONGS[1]))
    shards = 1 + pairs.count() // SHARD_PAIRS
    number = F.col("number").cast("long")
    placed = pairs.join(broadcast_if_small(numbered.select("song_id", "number")), "song_id")
    placed = placed.select("user_id", F.floor(number / size).alias("block"), (number % size).cast("int").alias("place"))
    # At most a block's songs in a list, and a listener has one for each block at most.
    lists = placed.repartition("user_id").groupBy("user_id", "block").agg(F.collect_list("place").alias("places"))
    shard = F.pmod(F.xxhash64("user_id"), F.lit(shards)).alias("shard")
    met = lists.toDF("user_id", "i", "own").join(lists.toDF("user_id", "j", "others"), "user_id").where("i <= j")
    lists = met.select("i", "j", shard, "own", "others")
    common = _counted(lists, size, min_common if shards == 1 else 1)
    common = common.groupBy("a", "b").agg(F.sum("common").alias("common")).where(F.col("common") >= min_common)
    names = broadcast_if_small(numbered)
    rows = common.join(names.toDF("song_x", "a", "x"), "a").join(names.toDF("song_y", "b", "y"), "b")
    ordered = F.col("song_x") < F.col("song_y")
    rows = rows.select(
        F.least("song_x", "song_y").alias("song_a"), F.greatest("song_x", "song_y").alias("song_b"), "common",
        F.when(ordered, F.col("x")).otherwise(F.col("y")).alias("listeners_a"), F.when(ordered, F.col("y")).otherwise(F.col("x")).alias("listeners_b"),
    )
    return rows.withColumn("jaccard", F.col("common") / (F.col("listeners_a") + F.col("listeners_b") - F.col("common")))


SONG_CO_LISTENERS_SQL = """
WITH h AS (SELECT DISTINCT user_id, song_id FROM plays WHERE user_id IS NOT NULL AND song_id IS NOT NULL),
n AS (SELECT song_id, count(*) AS listeners FROM h GROUP BY song_id),
c AS (SELECT x.song_id AS song_a, y.song_id AS song_b, count(*) AS common
      FROM h x JOIN h y ON x.user_id = y.user_id AND x.song_id < y.song_id GROUP BY ALL HAVING count(*) >= 10)
SELECT song_a, song_b, common, a.listeners AS listeners_a, b.listeners AS listeners_b,
       common / (a.listeners + b.listeners - common) AS jaccard
FROM c JOIN n a ON a.song_id = song_a JOIN n b ON b.song_id = song_b
"""
