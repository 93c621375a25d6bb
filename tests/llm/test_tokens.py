"""Token stores and flat token files: exact round trips. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadence.llm import token_counts, token_store
from cadence.llm.jobs import tokenizer_file

TEXTS = [None, "", "  \n", "One word. One WORD!", "don't <|endoftext|> stop", "é ́x İΣ 日本語", "x" * 5000, "a\x1cb\x0bc # ## #a", "same", "same"]


def test_packing_returns_every_value():
    rng = np.random.default_rng(0)
    for n in (0, 1, 3, 4, 5, 1000):
        values = (rng.integers(0, 1 << 32, n, dtype=np.uint64) >> rng.integers(0, 32, n, dtype=np.uint64)).astype(np.uint32)
        assert np.array_equal(token_store.unpack(*token_store.pack(values), n), values)


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_store_holds_the_ids_of_whole_texts(spark, scratch_dir, monkeypatch, block):
    monkeypatch.setattr(token_store, "BLOCK_IDS", block)
    rng = random.Random(1)
    texts = TEXTS + [" ".join("".join(rng.choices("abcdeéİIß.!,1", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 300))) for _ in range(40)]
    ids = [7, 7, None, *range(100, 97 + len(texts))]
    rows = list(zip(ids, texts, ["x"] * len(texts)))
    rng.shuffle(rows)
    path = os.path.join(scratch_dir, "store")
    token_store.write(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path, tokenizer_file())
    plain = Tokenizer.from_file(tokenizer_file())
    found = token_store.read(spark, path, with_ids=True).orderBy("start").collect()
    expected = sorted((-1 if d is None else d, plain.encode(t or "", add_special_tokens=False).ids + [2]) for d, t, _ in rows)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["ids"]) for r in found) == expected
    assert [r["doc_id"] for r in found] == [None, 7, 7, *range(100, 97 + len(texts))]
    start = 0
    for row in found:
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]))
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        start += len(row["ids"])


def test_empty_store(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    token_store.write(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file())
    assert token_store.read(spark, path).collect() == []


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_in_flat_files(spark, scratch_dir, block):
    end = 9
    files = {"a b": [1, 2, end, end, 3, 4, 5, 6, 7, end], "b": [end], "c": [1, 2, 3, 4], "d": [], "e%41": [1, end, 2]}
    for name, ids in files.items():
        with open(os.path.join(scratch_dir, name), "wb") as file:
            file.write(np.array(ids, "<u2").tobytes())
    ranges = token_counts.flat_ranges(spark, scratch_dir, block_ids=block)
    assert ranges.count() == sum(-(-len(ids) // block) for ids in files.values())  # each is a task's work
    found = token_counts.document_sizes(ranges, end).collect()
    assert sorted((os.path.basename(r["path"]), *r[1:]) for r in found) == [
        ("a b", 0, 0, 3), ("a b", 1, 3, 1), ("a b", 2, 4, 6), ("b", 0, 0, 1), ("c", 0, 0, 4), ("e%41", 0, 0, 2), ("e%41", 1, 2, 1),
    ]


def test_flat_file_with_half_an_id(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "half"), "wb") as file:
        file.write(b"123")
    with pytest.raises(Exception, match="incomplete last id"):
        token_counts.flat_ranges(spark, scratch_dir).collect()
