"""Centroid clustering of integer vectors, with the nearest centroid by threshold search.

Every dimension keeps the centroids sorted by their value there. To find a vector's nearest
centroid, all lists are walked outward from the vector's own values, one centroid of each
list per step. Every centroid met gets its exact distance. The next values of the lists, the
frontier, bound the distance of all centroids not met yet: once the sum of their squared
gaps exceeds the best distance, the search ends. A block of vectors walks together, and
those that are done drop out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import drop_folder, stored

# Numbers that one step of the walk may hold: vectors x centroids met x dimensions.
STEP_NUMBERS = 4_000_000
# Further than any value of a list: marks a list's end.
NOWHERE = 1 << 40


class SortedLists:
    """Centroids, and for each dimension their values in order."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids  # one row per centroid
        self.order = np.argsort(centroids, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(centroids, self.order.T, axis=0).T.copy()

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid; ties to smaller numbers."""
        count, width = self.centroids.shape
        rows = max(1, STEP_NUMBERS // (width * min(count, width) + count))
        parts = [self._walk(points[i : i + rows]) for i in range(0, len(points), rows)]
        return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int64),) * 2

    def _walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, width = self.centroids.shape
        dimension = np.arange(width)
        distances = np.full((len(points), count), np.iinfo(np.int64).max)
        # In each list, the next value above the point's and the next one below it.
        above = np.stack([np.searchsorted(v, p) for v, p in zip(self.values, points.T)], axis=1) if width else np.zeros((len(points), 0), np.int64)
        below = above - 1
        left = np.arange(len(points))  # points whose search goes on
        for _ in range(count):
            here = points[left]
            up = np.where(above < count, self.values[dimension, np.minimum(above, count - 1)] - here, NOWHERE)
            down = np.where(below >= 0, here - self.values[dimension, np.maximum(below, 0)], NOWHERE)
            frontier = (np.minimum(up, down) ** 2).sum(axis=1)
            open_ = frontier <= distances[left].min(axis=1)
            if not open_.all():
                left, here, up, down, above, below = (a[open_] for a in (left, here, up, down, above, below))
            if not len(left):
                break
            rising = up <= down
            met = np.zeros((len(left), count), bool)
            met[np.arange(len(left))[:, None], self.order[dimension, np.where(rising, above, below)]] = True
            row, centroid = np.nonzero(met & (distances[left] == np.iinfo(np.int64).max))
            distances[left[row], centroid] = ((here[row] - self.centroids[centroid]) ** 2).sum(axis=1)
            above, below = above + rising, below - ~rising
        best = distances.argmin(axis=1)
        return best, distances[np.arange(len(points)), best]


def _points(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("weights").flatten().to_numpy().reshape(-1, width)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The k vectors whose ``seed:vec_id`` has the smallest SHA-256, in that order."""
    key = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id")), 256)
    return [r["weights"] for r in vectors.select(key.alias("key"), "weights").orderBy("key", "weights").limit(k).collect()]


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of the vectors nearest to it, if any."""
    count, width = centroids.shape
    lists = vectors.sparkSession.sparkContext.broadcast(SortedLists(centroids))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            points = _points(batch, width)
            cluster, _ = lists.value.nearest(points)
            for number in np.unique(cluster):
                mine = points[cluster == number]
                sums[number] += mine.sum(axis=0)
                sizes[number] += len(mine)
        used = np.flatnonzero(sizes)
        columns = [pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    parts = parts.select("cluster", "n", F.posexplode("sums").alias("at", "value")).groupBy("cluster", "at")
    # As many rows as all centroids have components.
    totals = parts.agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()
    result = centroids.copy()
    for row in totals:
        result[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    lists.unpersist()
    return result


def clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector.

    ``vectors`` (vec_id, weights) are integer vectors of one length. Distances are squared;
    inertia is their sum, over a cluster and over all. The checksum is that of the centroid's
    components as decimal numbers joined by commas. Fewer vectors than ``k`` give as many
    centroids; an empty centroid stays where it was; equal vectors share a cluster. Without
    vectors the result is empty.
    """
    spark = vectors.sparkSession
    vectors, scratch = stored(vectors.select("vec_id", "weights"), "vectors")
    centroids = np.array(first_centroids(vectors, k, seed), np.int64)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    for _ in range(rounds):
        before, centroids = centroids, moved(vectors, centroids)
        if np.array_equal(before, centroids):  # all later rounds would change nothing either
            break
    lists = spark.sparkContext.broadcast(SortedLists(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = lists.value.nearest(_points(batch, centroids.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found, _ = stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    drop_folder(spark, scratch)
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    checksums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, s, sum(sums.values()), checksums[c]) for c, s in sums.items()]
    known = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
