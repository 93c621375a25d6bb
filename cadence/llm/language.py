"""Language identification by a convolutional network over bytes.

A text is cut into windows of fixed length. Every byte has a small learned vector; filters
of several widths slide over a window, the strongest response of each filter is kept, and
a softmax over these gives the probabilities of the languages. A text's prediction is the
mean over its windows, weighted by their bytes. The network is trained in numpy on
labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.frames import ragged, text_slices
from cadence.operators.joins import broadcast_if_small

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 6
# Windows held at once while predicting.
CHUNK = 512
UNKNOWN = "und"


@dataclass
class Network:
    """``languages`` in order of the outputs; ``bytes`` (256 x EMBEDDING), ``filters`` (widest
    filter's inputs x all filters, zero where a filter is narrower), and the output layer."""

    languages: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def stacked(self, windows: np.ndarray) -> np.ndarray:
        """Vectors of every run of bytes that the widest filter sees."""
        inputs = self.bytes[windows].reshape(len(windows), -1)
        runs = np.lib.stride_tricks.sliding_window_view(inputs, max(WIDTHS) * EMBEDDING, axis=1)
        return runs[:, ::EMBEDDING]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = []
        for start in range(0, len(windows), CHUNK):
            runs = self.stacked(windows[start : start + CHUNK])
            held = (runs.reshape(-1, runs.shape[2]) @ self.filters).reshape(*runs.shape[:2], -1).max(axis=1)
            scores = np.maximum(held + self.bias, 0) @ self.out + self.out_bias
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            parts.append(scores / scores.sum(axis=1, keepdims=True))
        return np.concatenate(parts)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased texts as rows of ``WINDOW`` bytes, filled up with zeros; the number of the
    text that each row is from, and the bytes in it."""
    raw = pc.cast(pc.utf8_lower(pc.fill_null(texts, "")), pa.binary())
    sizes = pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(raw.to_pylist()) + bytes(WINDOW), np.uint8)
    rows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), rows)
    within = ragged(np.zeros(len(rows), np.int64), rows) * WINDOW
    used = np.minimum(sizes[owner] - within, WINDOW)
    first = (np.cumsum(sizes) - sizes)[owner] + within
    table = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[first]
    return np.where(np.arange(WINDOW) < used[:, None], table, 0), owner, used


def train(windows: np.ndarray, targets: np.ndarray, languages: list[str], steps: int = 500, seed: int = 0) -> Network:
    """Fit a network by Adam on batches of 64 windows; the same input gives the same network."""
    rng = np.random.default_rng(seed)
    span, count = max(WIDTHS), len(WIDTHS) * FILTERS
    mask = np.concatenate([np.repeat(np.arange(span) < w, EMBEDDING)[:, None].repeat(FILTERS, 1) for w in WIDTHS], axis=1)
    values = [rng.normal(0, 0.5, (256, EMBEDDING)), rng.normal(0, 0.3, mask.shape) * mask, np.zeros(count), rng.normal(0, 0.3, (count, len(languages))), np.zeros(len(languages))]
    values = [v.astype(np.float32) for v in values]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        net = Network(languages, *values)
        chosen = rng.integers(0, len(windows), 64)
        batch = windows[chosen]
        runs = net.stacked(batch)
        responses = (runs.reshape(-1, runs.shape[2]) @ net.filters).reshape(len(batch), -1, count)
        place = responses.argmax(axis=1)
        held = np.take_along_axis(responses, place[:, None], axis=1)[:, 0] + net.bias
        scores = np.maximum(held, 0) @ net.out + net.out_bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(batch)), targets[chosen]] -= 1
        error /= len(batch)
        back = (error @ net.out.T) * (held > 0)
        # Only the run with the strongest response passes a filter's error on.
        inputs = runs[np.arange(len(batch))[:, None], place]
        d_filters = np.einsum("bfi,bf->if", inputs, back) * mask
        d_inputs = (back[:, :, None] * net.filters.T).reshape(len(batch), count, span, EMBEDDING)
        d_bytes = np.zeros_like(net.bytes)
        np.add.at(d_bytes, batch[np.arange(len(batch))[:, None, None], place[:, :, None] + np.arange(span)], d_inputs)
        gradients = [d_bytes, d_filters, back.sum(axis=0), np.maximum(held, 0).T @ error, error.sum(axis=0)]
        for value, gradient, (mean, square) in zip(values, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Network(languages, *values)


def fit(documents: DataFrame, per_language: int = 300, max_windows: int = 20, seed: int = 0) -> Network | None:
    """Train on (doc_id, text, lang): of each language the ``per_language`` documents with the
    smallest hash, and up to ``max_windows`` windows spread over each of them.

    Rows without text or lang teach nothing; without any other rows there is no network.
    """
    known = documents.where("text is not null and lang is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    chosen = broadcast_if_small(chosen.select("doc_id", "lang").distinct())
    size = F.length("text")
    gap = F.greatest(F.lit(WINDOW), F.floor(size / max_windows)).cast("int")
    places = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), gap)
    pieces = known.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"])
    pieces = pieces.select("lang", "doc_id", F.explode(F.slice(F.transform(places, lambda p: F.substring("text", p, F.lit(WINDOW))), 1, max_windows)).alias("text"))
    rows = pieces.toPandas().sort_values(["lang", "doc_id", "text"])  # at most per_language * max_windows a language
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    windows, owner, used = windows_of(pa.array(rows["text"], pa.string()))
    full = used >= min(32, used.max())
    targets = np.searchsorted(languages, rows["lang"])
    return train(windows[full], targets[owner[full]], languages, seed=seed)


def predict(text: str, network: Network | None) -> Column:
    """(lang, score): the most likely language of a whole text and its mean probability.

    ``und`` with score 0 if the text is null or has no letter, or there is no network.
    """

    def run(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for batch in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            part = batch.column("text")
            known = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if network is None or not known.any():
                langs += [UNKNOWN] * len(part)
                scores += [0.0] * len(part)
                continue
            windows, owner, used = windows_of(part)
            sums = np.zeros((len(part), len(network.languages)))
            np.add.at(sums, owner, network.probabilities(windows) * used[:, None])
            shares = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
            best = shares.argmax(axis=1)
            langs += [network.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += np.where(known, shares.max(axis=1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Not deterministic as far as the planner goes, or it would predict once per use.
    return F.arrow_udf(run, "lang string, score double").asNondeterministic()(text)
