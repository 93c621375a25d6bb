"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written to shared
storage and read again as the next one's ``docs``. All stages but the last return the
columns of the documents; ``sf_dir`` holds the other tables they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import decontaminate, mixing, ngram_join, quality, token_store
from cadence.llm.frames import free_name, new_folder, stored
from cadence.llm.jobs import table, tokenizer_file
from cadence.operators.joins import broadcast_if_small


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than bad by their text and where they come from."""
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("source").alias("host"), F.col("lang").alias("path"), quality.form("text").alias("form")
    )
    measured, _ = stored(rows.select("row.doc_id", "host", "path", "form"), "form")
    scored = quality.score(rows, quality.fit(measured, table(spark, sf_dir, "labels")))
    return scored.where("p_good >= 0.5").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, the document with the smallest doc_id.

    Texts are near duplicates if they have 80% of their five-word sequences in common.
    Documents without doc_id stay. Where a doc_id repeats, each of its texts is judged by
    itself; of those that are equal or near duplicates, one stays.
    """
    groups, _ = stored(ngram_join.grouped(docs, words=5, percent=80), "groups")
    dropped = groups.where("component_id != doc_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(docs.columns)
    repeated, _ = stored(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    firsts = groups.where("component_id = doc_id").join(repeated, "doc_id", "left_semi")
    firsts = firsts.groupBy("doc_id", F.coalesce("group", "text_hash")).agg(F.min("text_hash").alias("text_hash"))
    several = docs.join(repeated, "doc_id", "left_semi")
    same = (several["doc_id"] == firsts["doc_id"]) & (F.xxhash64(several["text"]) == firsts["text_hash"])
    once = several.join(broadcast_if_small(firsts), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    leaks = free_name(docs, "leaks")
    found = decontaminate.with_leaks(docs, table(spark, sf_dir, "benchmark"), leaks)
    return found.where(F.size(leaks) == 0).drop(leaks)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in random order, repeated so that small sources gain share."""
    sizes = mixing.source_sizes(docs)
    return mixing.mix(docs, mixing.tempered_weights(sizes), sizes).select(docs.columns)


def token_index(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in a token store; where each document's ids lie in it."""
    path = new_folder(spark, "tokens")
    token_store.write(docs, path, tokenizer_file())
    return token_store.read(spark, path)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_test_items),
    ("mixing", mixed_sources),
    ("tokens", token_index),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = stored(stage(spark, docs, sf_dir), name)
    return docs
