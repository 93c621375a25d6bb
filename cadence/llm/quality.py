"""Document quality by hierarchical empirical Bayes.

Three levels of evidence add up as log-odds that a document is good. The text: a
classifier over a few measures of its form. The path it comes from (a section of a host)
and the host: how many of their labelled documents were good. A path with few labels is
shrunk towards its host, and a host towards the corpus, the more the less hosts and paths
differ in the labelled data. All of it is learned from grouped counts over every labelled
document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import split_words, stored, text_slices
from cadence.operators.joins import broadcast_if_small

# Each measure is a share of the text: marks, capitals, digits, white space, words equal
# to the one before, and distinct words; shares are cut into this many steps.
MEASURES = ("marks", "capitals", "digits", "spaces", "repeats", "distinct", "length")
STEPS = 24


def _steps(shares: np.ndarray) -> np.ndarray:
    """Numbers of steps that are narrow near 0, where clean texts lie."""
    return np.minimum(np.log2(1 + 1000 * shares) * 2.4, STEPS - 1).astype(np.int8)


def _measure(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()) + b" ", np.uint8)
    code = np.arange(256)
    upper, digit, space = (code > 64) & (code < 91), (code > 47) & (code < 58), (code == 32) | (code > 8) & (code < 14)
    mark = (code > 32) & (code < 127) & ~upper & ~digit & ~((code > 96) & (code < 123))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    columns = []
    for kind in (mark, upper, digit, space):
        before = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        columns.append((before[bounds[1:]] - before[bounds[:-1]]) / np.maximum(sizes, 1))
    numbers, starts, words = split_words(texts)
    n_words = np.diff(starts)
    same = np.concatenate([[0], np.cumsum(numbers[1:] == numbers[:-1]), [0]])[: len(numbers) + 1]
    # Words of one text lie in a row, so pairs inside it are those from its second word on.
    last = np.maximum(starts[1:] - 1, starts[:-1])
    pairs = np.where(n_words > 1, same[last] - same[np.minimum(starts[:-1], len(same) - 1)], 0)
    columns.append(pairs / np.maximum(n_words, 1))
    owner = np.repeat(np.arange(len(n_words), dtype=np.int64), n_words)
    distinct = np.bincount(np.unique(owner * (len(words) + 1) + numbers) // (len(words) + 1), minlength=len(n_words))
    columns.append(distinct / np.maximum(n_words, 1))
    steps = np.stack([_steps(c) for c in columns] + [np.minimum(np.log2(1 + sizes), STEPS - 1).astype(np.int8)], axis=1)
    offsets = np.arange(0, steps.size + 1, len(MEASURES), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(steps.ravel()))


def _form(texts: pa.Array) -> pa.Array:
    parts = [_measure(b.column("text")) for b in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])])]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int8()))


def form(text: str) -> Column:
    """The steps of a text's measures, in the order of ``MEASURES``; a null text is empty."""
    # Not deterministic as far as the planner goes, or it would measure once per use.
    return F.arrow_udf(_form, "array<tinyint>").asNondeterministic()(text)


@dataclass
class Model:
    """Log-odds by measure and step; and of the corpus, its labelled hosts and their paths."""

    weights: list[list[float]]
    prior: float
    hosts: DataFrame
    paths: DataFrame


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _spread(between: float, freedom: float, effective: float) -> float:
    """How many labels the level above is worth, from the variance that chance leaves over."""
    share = (between - freedom) / effective if effective > 0 else 0.0
    return 1 / min(max(share, 1e-4), 0.99) - 1


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``documents`` (doc_id, host, path, form) and ``labels`` (doc_id, quality).

    Labels that are neither 0 nor 1 are ignored; a document with several counts as its
    lowest. Without any labels every document is as likely good as bad.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("double").alias("good"))
    rows = documents.join(known, "doc_id").select("host", "path", "form", "good")
    by_form = rows.select("good", F.posexplode("form").alias("measure", "step")).groupBy("measure", "step")
    counts = by_form.agg(F.sum("good").alias("good"), F.count("*").alias("n")).collect()  # at most measures x steps
    table = np.full((2, len(MEASURES), STEPS), 0.5)
    for row in counts:
        table[:, row["measure"], row["step"]] += row["n"] - row["good"], row["good"]
    shares = table / table.sum(axis=2, keepdims=True)
    weights = np.log(shares[1] / shares[0])

    paths, _ = stored(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("good")), "paths")
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("n_paths"),
        (F.sum(F.col("good") * F.col("good") / F.col("n"))).alias("squares"), F.sum(F.col("n") * F.col("n")).alias("sizes"),
    )
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("n_paths").alias("paths"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("host_squares"), F.sum(F.col("n") * F.col("n")).alias("host_sizes"),
        F.sum("squares").alias("path_squares"), F.sum(F.col("sizes") / F.col("n")).alias("path_sizes"),
    ).first()
    n, good = float(total["n"] or 0), float(total["good"] or 0)
    mean = (good + 1) / (n + 2)
    chance = mean * (1 - mean)
    host_worth = path_worth = 1.0
    if n:
        free = total["hosts"] - 1
        host_worth = _spread((total["host_squares"] - good * good / n) / chance, free, n - total["host_sizes"] / n - free)
        free = total["paths"] - total["hosts"]
        path_worth = _spread((total["path_squares"] - total["host_squares"]) / chance, free, n - total["path_sizes"] - free)
    hosts = hosts.select("host", ((F.col("good") + host_worth * mean) / (F.col("n") + host_worth)).alias("host_share"))
    named = hosts.select(F.col("host").alias("_host"), "host_share")
    paths = paths.join(broadcast_if_small(named), F.col("host").eqNullSafe(F.col("_host")))
    path_share = (F.col("good") + path_worth * F.col("host_share")) / (F.col("n") + path_worth)
    return Model(
        weights.tolist(), float(np.log(mean / (1 - mean))),
        hosts.select(F.col("host").alias("_host"), _log_odds(F.col("host_share")).alias("_host_odds")),
        paths.select(F.col("host").alias("_path_host"), F.col("path").alias("_path"), _log_odds(path_share).alias("_path_odds")),
    )


def score(documents: DataFrame, model: Model, host: str = "host", path: str = "path", steps: str = "form") -> DataFrame:
    """``documents`` with ``text_odds``, ``site_odds`` and ``p_good`` from 0 to 1.

    A path without labels is judged as its host, a host without labels as the corpus.
    """
    table = F.array(*(F.array(*map(F.lit, row)) for row in model.weights))
    text_odds = F.aggregate(F.zip_with(table, steps, lambda w, s: w[s.cast("int")]), F.lit(0.0), lambda a, x: a + x)
    rows = documents.join(broadcast_if_small(model.paths), F.col(host).eqNullSafe(F.col("_path_host")) & F.col(path).eqNullSafe(F.col("_path")), "left")
    rows = rows.join(broadcast_if_small(model.hosts), F.col(host).eqNullSafe(F.col("_host")), "left")
    site_odds = F.coalesce("_path_odds", "_host_odds", F.lit(model.prior))
    rows = rows.withColumns({"text_odds": text_odds, "site_odds": site_odds})
    rows = rows.withColumn("p_good", 1 / (1 + F.exp(-(F.col("text_odds") + F.col("site_odds")))))
    return rows.drop("_path_host", "_path", "_path_odds", "_host", "_host_odds")
