"""Every stage of the corpus pipeline on documents that it must drop or keep. All texts are
made up unless read from the tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from cadence.llm.jobs import table

rng = random.Random(12)
WORDS = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(20) + " " + prose(6)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(i, prose(80), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, "BUY!! NOW!! " * 40 + prose(3).upper(), "en", "spam", 0) for i in range(60)]
    rows += [(200, rows[3][1], "en", "s1", 0), (201, f"{prose(30)} {item} {prose(30)}", "en", "s2", 0), (202, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(100 + i, 0, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(documents) -> list[int]:
    return sorted(r["doc_id"] for r in documents.select("doc_id").collect())


def test_each_stage_drops_what_it_should(spark, tables):
    documents = table(spark, tables, "documents")
    everything = ids(documents)
    good = corpus_pipeline.good_documents(spark, documents, tables)
    assert good.columns == documents.columns
    assert set(range(60)) <= set(ids(good)) and not set(range(100, 160)) & set(ids(good))
    once = corpus_pipeline.one_of_each_group(spark, documents.where("doc_id < 100 or doc_id >= 200"), tables)
    assert once.columns == documents.columns and ids(once) == [*range(60), 201, 202]
    clean = corpus_pipeline.without_test_items(spark, documents, tables)
    assert clean.columns == documents.columns and ids(clean) == [i for i in everything if i != 201]
    mixed = corpus_pipeline.mixed_sources(spark, documents, tables)
    assert mixed.columns == documents.columns and set(ids(mixed)) <= set(everything)


def test_whole_run(spark, tables, data_dir):
    found = corpus_pipeline.run(spark, tables)
    kept = {r["doc_id"] for r in found.collect()}
    assert kept and not kept & {*range(100, 160), 200, 201}
    real = os.path.join(data_dir, "sf0.001")
    rows = corpus_pipeline.run(spark, real).orderBy("start").collect()
    start = 0
    for row in rows:
        assert row["start"] == start
        start += row["n_tokens"]
    assert rows
