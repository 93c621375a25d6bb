"""Counts against plain loops, decoding against all label sequences, slopes against finite
differences, and held-out accuracy. Texts are made up unless read from the tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import jobs, line_labels
from cadence.llm.line_labels import FITTED_LINES, MEASURES, STEPS, Field


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_loops(spark):
    rng = random.Random(8)
    texts = ["", None, "\n\n", " ", "one", "a b ü\n\nü\n \nü", "x " * 5000, "# a\r\n# a\r\n# a", "\v\x1cé\f日本"]
    texts += ["".join(rng.choice(["a", "b ", "é", "\n", " ", "|", "\t", "cc dd "]) for _ in range(rng.randrange(400))) for _ in range(200)]
    field = line_labels.fit(*(spark.createDataFrame([], f"doc_id long, {c}") for c in ("text string", "quality int")))
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, content int")
    for row in rows.select("text", line_labels.judge("text", field).alias("f")).collect():
        assert tuple(row["f"])[:-1] == plain_counts(row["text"] or "")
        assert row["f"]["content"] == (1.0 if row["f"]["n_words"] else 0.0)  # nothing learned: all is content


def test_decoding_finds_the_best_sequence():
    rng = np.random.default_rng(5)
    lengths = np.array([3, 0, 1, 6, 2, 6])
    scores, following = rng.normal(size=(lengths.sum(), 2)), rng.normal(size=(2, 2))
    found, start = line_labels.decode(scores, lengths, following), 0
    for length in lengths.tolist():
        own = scores[start : start + length]
        every = [(sum(own[i, y] for i, y in enumerate(s)) + sum(following[a, b] for a, b in zip(s, s[1:])), s) for s in product((0, 1), repeat=length)]
        assert tuple(found[start : start + length]) == max(every)[1]
        start += length


def test_slopes_equal_finite_differences():
    rng = np.random.default_rng(6)
    steps = rng.integers(0, 3, (2, 4, len(MEASURES)))
    present, labels = np.array([[1, 1, 1, 0], [1, 1, 1, 1]], bool), rng.integers(0, 2, (2, 4))
    field = Field(rng.normal(size=(len(MEASURES), STEPS, 2)), rng.normal(size=(2, 2)))

    def likelihood() -> float:
        total = 0.0
        for document, length in enumerate(present.sum(axis=1)):
            scores = field.steps[np.arange(len(MEASURES)), steps[document, :length]].sum(axis=1)
            values = {s: scores[range(length), s].sum() + sum(field.following[a, b] for a, b in zip(s, s[1:])) for s in product((0, 1), repeat=int(length))}
            total += values[tuple(labels[document, :length])] - np.logaddexp.reduce(list(values.values()))
        return total

    slope = line_labels._slope(field, steps, present, labels)
    for scores, change, place in [(field.steps, slope.steps, (0, 1, 0)), (field.steps, slope.steps, (3, 2, 1)), (field.following, slope.following, (0, 1)), (field.following, slope.following, (1, 1))]:
        before = likelihood()
        scores[place] += 1e-5
        assert (likelihood() - before) / 1e-5 == pytest.approx(change[place], abs=1e-3)


def test_documents_not_fitted_on(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    documents, labels = (jobs.table(spark, tables, name) for name in ("documents", "labels"))
    field = line_labels.fit(documents, labels.where("doc_id % 2 = 0"))
    judged = documents.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", line_labels.judge("text", field).alias("f"))
    shares = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg((F.col("f.content") >= 0.5).cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.05


def test_lines_of_mixed_pages(spark, data_dir):
    # Pages made of a good and a bad document that the field wasn't fitted on.
    tables = os.path.join(data_dir, "sf0.1")
    documents, labels = (jobs.table(spark, tables, name) for name in ("documents", "labels"))
    field = line_labels.fit(documents, labels.where("doc_id % 2 = 0"))
    rows = documents.join(labels.where("doc_id % 2 = 1"), "doc_id").where("length(text) > 500").orderBy("doc_id")
    good, bad = ([r["text"] for r in rows.where(f"quality = {q}").limit(100).collect()] for q in (1, 0))
    pages = [(f"{g}\n{b}", len(g.split()) / len(g.split() + b.split())) for g, b in zip(good, bad)]
    frame = spark.createDataFrame(pages, "text string, share double").select("share", line_labels.judge("text", field).alias("f"))
    assert frame.agg(F.avg(F.abs(F.col("share") - F.col("f.content")))).first()[0] < 0.1
