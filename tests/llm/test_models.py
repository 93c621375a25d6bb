"""Vector search against brute force, mixing against its targets, and the held-out
accuracy of the trained models. All rows are made up unless read from the tables."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from cadence.llm import jobs, language, mixing, quality, vector_search


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)  # several passes
    rng = random.Random(4)
    rows = [(i, [rng.choice([0.0, 0.0, rng.uniform(-1, 1)]) for _ in range(6)], i) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, [0.5], 0), (203, [], 0)]
    bad = [(210, None, 0), (211, [None, 1.0], 0), (212, [float("nan")], 0), (213, [float("inf")], 0), (None, [1.0], 0)]
    vectors = vector_search.scaled(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, score int"))
    found = vector_search.top_k(vectors.where("vec_id % 10 = 0"), vectors, 5).collect()
    weights = {r["vec_id"]: r["weights"] for r in vectors.collect()}
    assert set(weights) == {r[0] for r in rows}
    expected = set()
    for query in (v for v in weights if v % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(weights[query], w)), v) for v, w in weights.items() if v != query)
        expected |= {(query, n + 1, v, -s) for n, (s, v) in enumerate(scores[:5])}
    assert {tuple(r) for r in found} == expected
    assert vector_search.top_k(vectors.limit(0), vectors).collect() == []
    assert vector_search.top_k(vectors, vectors.limit(0)).collect() == []


def test_sources_approach_their_weights(spark):
    rows = [(i, "text", "big" if i % 4 else None, i) for i in range(8000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix(documents, weights, mixing.source_sizes(documents), seed=3)
    assert mixed.columns == ["doc_id", "text", "source", "copy", "copy_"]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 4000) < 300 and abs(counts[None] - 4000) < 300
    # Copies per document follow the Poisson distribution with mean 2.
    copies = mixed.where("source is null").groupBy("doc_id").count().groupBy("count").count().toDF("k", "n").collect()
    for k, n in copies:
        expected = 2000 * math.exp(-2) * 2**k / math.factorial(k)
        assert abs(n - expected) < 5 * math.sqrt(expected) + 3
    again = mixing.mix(documents.repartition(5), weights, mixing.source_sizes(documents), seed=3)
    assert again.exceptAll(mixed).isEmpty() and mixed.exceptAll(again).isEmpty()
    assert mixing.mix(documents.limit(0), weights, mixing.source_sizes(documents.limit(0))).isEmpty()


def test_large_means_keep_their_distribution(spark):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(900.0)).alias("s")).first()["s"]
    assert abs(sum(1 - p for p in steps) - 900) < 1e-6  # the mean


def test_language_of_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    truth = jobs.table(spark, tables, "documents").select("doc_id", "lang")
    held_out = jobs.text_language(spark, tables).where("held_out").join(truth, "doc_id").where("lang is not null")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(spark):
    rows = [(1, "aaa bbb", "x", 0), (2, "ccc ddd", "y", 0), (3, None, "x", 0), (4, "123 !", None, 0), (5, "", "x", 0), (6, "bbb aaa", None, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = documents.select("doc_id", language.predict("text", language.fit(documents)).alias("p")).collect()
    assert {r["doc_id"]: r["p"]["lang"] for r in found} == {1: "x", 2: "y", 3: "und", 4: "und", 5: "und", 6: "x"}
    nothing = documents.select(language.predict("text", language.fit(documents.limit(0))).alias("p")).collect()
    assert {tuple(r["p"]) for r in nothing} == {("und", 0.0)}


def test_quality_of_labelled_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = jobs.document_quality(spark, tables).join(jobs.table(spark, tables, "labels"), "doc_id").where("quality is not null")
    shares = {r["quality"]: r["keep"] for r in rows.groupBy("quality").agg(F.avg(F.col("keep").cast("int")).alias("keep")).collect()}
    assert shares[1] > 0.97 and shares[0] < 0.1


def test_sparse_sites_shrink_towards_their_level_above(spark):
    # One host is bad throughout; a path of it with a single good label stays suspect.
    rows = [(i, "good" if i < 300 else "bad", "p" if i % 300 else "rare", "text") for i in range(600)]
    documents = spark.createDataFrame([*rows, (900, "bad", "rare", None), (901, None, None, "")], "doc_id long, host string, path string, text string")
    documents = documents.select("doc_id", "host", "path", quality.form("text").alias("form"))
    labels = spark.createDataFrame([(i, int(i < 300 or i == 300), 0) for i in range(600)] + [(900, None, 0), (5, 7, 0)], "doc_id long, quality int, host int")
    found = {r["doc_id"]: r["site_odds"] for r in quality.score(documents, quality.fit(documents, labels)).collect()}
    assert len(found) == 602
    assert found[5] > 2 and found[305] < -2 and found[305] < found[900] < found[5]
    assert abs(found[901]) < 1
    flat = quality.score(documents, quality.fit(documents, labels.limit(0))).select("p_good").distinct().collect()
    assert [round(r[0], 6) for r in flat] == [0.5]
