"""Benchmark items are found where they stand, and only there. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from cadence.llm import decontaminate
from cadence.llm.decontaminate import Benchmark, Index, leaks_in, with_leaks, words_of

rng = random.Random(2)
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(900)]


def sentence(n: int) -> str:
    return " ".join(rng.choices(WORDS[:60] + WORDS, k=n)).capitalize()


def test_planted_items_are_found_and_clean_texts_left_alone(spark):
    items = [(i, f"{sentence(rng.randint(8, 40))}. {sentence(rng.randint(5, 9))}.") for i in range(150)]
    rows, planted = [], set()
    for doc_id in range(300):
        text = sentence(rng.choice([5, 80, 900]))
        if doc_id % 3 == 0:
            item, body = items[rng.randrange(len(items))]
            words = text.split()
            at = rng.randint(0, len(words))
            body = body.upper() if doc_id % 2 else body.replace(" ", "\n ", 3)
            text = " ".join([*words[:at], body, *words[at:]])
            planted.add((doc_id, item))
        elif doc_id % 3 == 1:  # a question without its answer is no leak
            text += " " + items[rng.randrange(len(items))][1].split(". ")[0]
        rows.append((doc_id, text, "x"))
    rows += [(300, None, None), (301, "", None), (302, " !? \n", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*items, (900, None), (901, "?!"), (None, rows[0][1])], "item_id long, text string")
    found = with_leaks(documents, benchmark, "found")
    assert found.count() == len(rows)
    assert {tuple(r) for r in found.select("doc_id", F.explode("found.item_id")).collect()} == planted
    empty = with_leaks(documents, benchmark.limit(0), "found")
    assert empty.where(F.size("found") > 0).count() == 0
    assert with_leaks(documents.limit(0), benchmark, "found").collect() == []


def indexed(items: list[tuple[int, str]], share: float) -> Index:
    words = [words_of(text) for _, text in items]
    holders = Counter(w for own in words for w in set(own))
    return Index(items, Benchmark(len(items), sum(map(len, words)) / len(items), max(map(len, words)), holders), share)


def plain_weights(items: list[tuple[int, str]], share: float, word: str) -> dict[int, float]:
    """What a word adds to each item's score, as a share of the score that the item must reach."""
    words = [words_of(text) for _, text in items]
    mean = sum(map(len, words)) / len(words)

    def weight(own: list[str], term: str) -> float:
        n, holders = own.count(term), sum(term in w for w in words)
        return math.log(1 + (len(words) - holders + 0.5) / (holders + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(own) / mean))

    return {i: weight(own, word) / share / sum(weight(own, t) for t in set(own)) for i, own in enumerate(words) if word in own}


def test_search_equals_scoring_every_item():
    items = [(i, f"{sentence(rng.randint(3, 30))}. {sentence(3)}.") for i in range(200)]
    index = indexed(items, 0.4)
    weights = {number: plain_weights(items, 0.4, word) for word, number in index.numbers.items()}
    some = 0
    for count in [3, 30, 300] * 60:
        terms = rng.sample(range(len(index.numbers)), count)
        scores = Counter()
        for term in terms:
            scores.update(weights[term])
        expected = {i for i, s in scores.items() if s >= 1}
        assert {i for i, _ in index.search(terms)} == expected
        some += len(expected)
    assert some > 100


def test_no_passage_with_a_match_is_dropped():
    items = [(i, f"{sentence(20)}. {sentence(4)}.") for i in range(80)]
    index = indexed(items, 0.6)
    texts = [f"{sentence(n)} {text} {sentence(n)}" for n in range(0, 90, 7) for _, text in items[:20]]
    found = leaks_in(pa.array(texts), index, 0.6)
    assert all(i % 20 in leaks for i, leaks in enumerate(found))
    assert len(words_of("It's 5 o'clock!")) == 3


def test_words_are_cut_alike_in_items_and_texts(spark):
    # Made-up items with no-break spaces, in a script without spaces, and with marks that stand alone.
    spaced = f"{sentence(9)}. {sentence(5)}.".split(" ")
    dashed = " - ".join(sentence(30).split()) + ". " + " – ".join(sentence(6).split())
    japanese = "日本の首都はどこですか。東京です。"
    items = [(1, "\u00a0".join(spaced)), (2, japanese), (3, dashed)]
    texts = [" ".join(spaced), items[0][1], f"これは長い文章です{japanese}そして続きます", *(f"{sentence(n)} {dashed} {sentence(n)}" for n in range(40))]
    documents = spark.createDataFrame(list(enumerate([*texts, "東京の日本は首都です"])), "doc_id long, text string")
    found = with_leaks(documents, spark.createDataFrame(items, "item_id long, text string"), "found")
    assert [r[0] for r in found.orderBy("doc_id").select("found.item_id").collect()] == [[1], [1], [2], *([[3]] * 40), []]


def test_groups_of_items_change_nothing(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"{sentence(rng.randint(3, 30))}. {sentence(3)}.") for i in range(60)], "item_id long, text string")
    texts = [r["text"] + " " + sentence(20) for r in items.collect()] + [sentence(400) for _ in range(20)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def found() -> list:
        rows = with_leaks(documents, items, "found", share=0.3, overlap=0.1).select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
        return sorted((*r[:2], *(round(x, 9) for x in r[2:])) for r in rows.collect())

    whole = found()
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 7)
    assert found() == whole and len(whole) >= 60
