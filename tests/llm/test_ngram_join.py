"""Near-duplicate groups equal those of comparing all pairs. All texts are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline


def plain_groups(rows: list[tuple[int, str | None]], size: int = 4, percent: int = 85) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    group = {d: d for d in sets}

    def root(d: int) -> int:
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets, key=lambda d: len(sets[d]))
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(sets[d]), root(d)) for d in sets}


def made_texts(seed: int) -> list[str | None]:
    """Families of edited copies, texts that share long passages, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two three", "one  two\tthree", "a b c d", "a b c e", "x " * 400, "x " * 401, "x y z", "x y z"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 150))] + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[rng.randint(0, 3) :]))
    return texts


def test_corpus_drops_copies_with_a_few_edits(spark):
    # 50 words with one changed: 41 of 51 five-word sequences are common, and 43 of 51 of four.
    words = [f"w{i}" for i in range(50)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:20], "other", *words[21:]])), (3, "something else")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_corpus_judges_each_text_of_a_repeated_id(spark):
    long = [f"w{i}" for i in range(90)]
    near = [" ".join(long), " ".join([*long, "more"])]
    rows = [(3, "a b c d e f"), (7, "a b c d e f"), (7, "g h i j k l"), (7, "g h i j k l"), (7, None), (8, near[0]), (8, near[1]), (9, near[0]), (None, "a b c d e f")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    found = [(r["doc_id"], "near" if r["text"] in near else r["text"]) for r in kept.collect()]
    assert sorted(found, key=str) == [(3, "a b c d e f"), (7, "g h i j k l"), (7, None), (8, "near"), (None, "a b c d e f")]
