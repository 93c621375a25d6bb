"""One function per corpus operator, taking ``(spark, tables_dir)``.

``tables_dir`` holds ``documents``, ``embeddings``, ``labels`` and ``benchmark`` as
``<name>.parquet``. Each function applies an operator with its production settings to the
whole table and returns the full result. The tokenizer files lie in the folder named by
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import centroids, credentials, decontaminate, language, line_labels, mixing, ngram_join, personal_data, quality, token_store, vector_search
from cadence.llm.frames import new_folder, stored
from cadence.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth vector, among all others."""
    vectors = vector_search.scaled(table(spark, tables_dir, "embeddings"))
    return vector_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components."""
    vectors = vector_search.scaled(table(spark, tables_dir, "embeddings").where(F.size("embedding") == 64), 1024)
    return centroids.clusters(vectors, k=8, rounds=10)


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as a token store; per document, where its ids start, how many they
    are and their checksum, as read back from the store."""
    path = new_folder(spark, "tokens")
    token_store.write(table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_store.read(spark, path)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with small sources raised and large ones lowered (weights as size to the
    power 0.7), shuffled."""
    documents = table(spark, tables_dir, "documents")
    sizes = mixing.source_sizes(documents)
    return mixing.mix(documents, mixing.tempered_weights(sizes), sizes)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good, from its text, its source and the source's section
    in its language; those under one half are rejected."""
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), quality.form("text").alias("form")
    )
    rows, _ = stored(rows, "form")
    scored = quality.score(rows, quality.fit(rows, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", "host", "path", "text_odds", "site_odds", "p_good", (F.col("p_good") >= 0.5).alias("keep"))


def content_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule figures of every document, and whether it is kept: it breaks no rule, and most of
    its words stand in lines of content."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = line_labels.fit(documents, table(spark, tables_dir, "labels"))
    rows = documents.select("doc_id", line_labels.judge("text", model).alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content") >= 0.5))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the evidence."""
    found = decontaminate.with_leaks(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"), "leaks")
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def text_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out quarter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    network = language.fit(documents.where(~F.col("held_out")))
    rows = documents.select("doc_id", "held_out", language.predict("text", network).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans, and a digest of those that
    the patterns found."""
    rows = credentials.find(table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    counts = [credentials.count_kind("spans", k).alias(f"n_{name}") for k, name in enumerate(credentials.KINDS)]
    digest = F.sha2(credentials.listed(base, credentials.KINDS), 256)
    return rows.select("doc_id", *counts[:3], digest.alias("base_sha256"), credentials.listed(F.col("spans"), credentials.KINDS).alias("spans"), counts[3])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by pattern, all spans, and a digest of those
    that the patterns found."""
    rows = personal_data.find(table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [personal_data.count_kind("spans", k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    digest = F.sha2(personal_data.listed(base), 256)
    return rows.select("doc_id", *counts[:4], digest.alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"), counts[4])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_join.near_duplicates(table(spark, tables_dir, "documents"))
