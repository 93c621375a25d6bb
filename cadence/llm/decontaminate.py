"""Benchmark decontamination: find test items in training documents.

The items are indexed by word. Every passage of every document is a query to that index:
items are scored by BM25, and those that reach a share of the score that their own text
would get are candidates. Each item's weights are divided by the score that it must reach, so
that every item's threshold is 1.

Two bounds keep the work small. Of each item, the words with the least weight can't lift a
passage over one half; passages that don't get the other half from the item's remaining words
are dropped by one pass of array arithmetic. For the others, the words' postings are read side
by side in item order: the pivot is the first item at which the words' highest weights can add
up to 1, earlier items are skipped, and so are blocks whose own highest weights can't reach it.
Candidates are then verified: both the question and the answer of an item (its last sentence)
must appear in the passage as sequences of words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import ragged, split_words, stored, text_slices

BLOCK_ITEMS = 64
# Items indexed at once; a larger benchmark takes several passes over the documents.
INDEX_ITEMS = 50_000
# Pieces of text whose words a worker remembers.
KNOWN_PIECES = 300_000
MARKS = re.compile(r"[\W_]+")
SENTENCE = re.compile(r"(?<=[.?!])\s+|(?<=[。？！])\s*")
# Scripts written without spaces (Thai, Lao, Burmese, Khmer, kana, Han): each letter is a word.
SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(f"[{SPACELESS}]|[^{SPACELESS}]+")
ROUNDING = 1e-9
LEAKS = "array<struct<item_id:long,score:double,question:double,answer:double>>"


def words_of(text: str) -> list[str]:
    """Words in one case and without marks, which white space of any kind separates."""
    if text.isascii() and text.isalnum():
        return [text.lower()]
    return [w for piece in text.casefold().split() for w in WORD.findall(MARKS.sub("", piece))]


def runs(words: list, length: int = 3) -> set[tuple]:
    """All sequences of ``length`` words, or the whole if it is shorter."""
    length = min(length, len(words))
    return set(zip(*(words[i:] for i in range(length)))) if length else set()


@dataclass
class Benchmark:
    """What weights depend on: the number of all items, their mean and greatest length in
    words, and of each word the number of items that have it."""

    items: int
    mean: float
    longest: int
    holders: dict[str, int]


class Index:
    """Postings of items in item order, with the highest weight of each word and block."""

    def __init__(self, items: list[tuple[int, str]], benchmark: Benchmark, share: float, k1: float = 1.2, b: float = 0.75):
        texts = [(i, t, words) for i, t in items if (words := words_of(t or ""))]
        self.items, self.share, self.longest = [i for i, _, _ in texts], share, benchmark.longest
        self.numbers = {word: n for n, word in enumerate(dict.fromkeys(w for _, _, words in texts for w in words))}
        self.known: dict[str, list[int]] = {}
        self.parts = []
        # Of each word: items, and weights on them.
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in self.numbers]
        essential, least_essential = [], []
        for number, (_, text, words) in enumerate(texts):
            *question, answer = [s for s in SENTENCE.split(text.strip()) if words_of(s)] or [text]
            parts = self.terms_of(" ".join(question)), self.terms_of(answer)
            self.parts.append(tuple(runs(p or self.terms_of(text)) for p in parts))
            weights = {}
            for word, n in Counter(words).items():
                rarity = np.log(1 + (benchmark.items - benchmark.holders[word] + 0.5) / (benchmark.holders[word] + 0.5))
                weights[self.numbers[word]] = rarity * n * (k1 + 1) / (n + k1 * (1 - b + b * len(words) / benchmark.mean))
            least = share * sum(weights.values())
            light = 0.0  # what the lightest words add, as long as that is no more than one half
            for weight, term in sorted((w / least, t) for t, w in weights.items()):
                self.postings[term][0].append(number)
                self.postings[term][1].append(weight)
                if light + weight <= 0.5:
                    light += weight
                else:
                    essential.append((term, number, weight))
            least_essential.append(1 - light)
        self.highest = [max(weights) for _, weights in self.postings]
        self.block_highest: list[dict[int, float]] = []
        for holders, weights in self.postings:
            highest: dict[int, float] = defaultdict(float)
            for item, weight in zip(holders, weights):
                highest[item // BLOCK_ITEMS] = max(highest[item // BLOCK_ITEMS], weight)
            self.block_highest.append(dict(highest))
        essential.sort()
        self.essential_item = np.array([i for _, i, _ in essential], np.int64)
        self.essential_weight = np.array([x for _, _, x in essential])
        self.essential_count = np.bincount([t for t, _, _ in essential], minlength=len(self.postings) + 1)
        self.essential_first = np.cumsum(self.essential_count) - self.essential_count
        self.least_essential = np.array(least_essential)

    def terms_of(self, text: str) -> list[int]:
        """The numbers of a text's words; -1 for words that no item has."""
        return [self.numbers.get(w, -1) for w in words_of(text)]

    def terms_of_pieces(self, pieces: list[str]) -> list[list[int]]:
        """:meth:`terms_of` for texts that are likely to come again."""
        if len(self.known) > KNOWN_PIECES:
            self.known = {}
        for piece in pieces:
            if piece not in self.known:
                self.known[piece] = self.terms_of(piece)
        return [self.known[piece] for piece in pieces]

    def promising(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Of half passages numbered by ``places``, those that start a passage (two halves in a
        row) in which some item's essential words may add up to enough."""
        counts = self.essential_count[terms]
        rows = ragged(self.essential_first[terms], counts)
        width = max(len(self.items), 1)
        keys, inverse = np.unique(np.repeat(places, counts) * width + self.essential_item[rows], return_inverse=True)
        sums = np.bincount(inverse, self.essential_weight[rows], minlength=len(keys))
        found = []
        for step in (width, -width):  # with the half after it, and with the one before it
            other = np.minimum(np.searchsorted(keys, keys + step), max(len(keys) - 1, 0))
            both = sums + np.where(keys[other] == keys + step, sums[other], 0.0)
            enough = both >= self.least_essential[keys % width] - ROUNDING
            found.append(keys[enough] // width - (step < 0))
        return np.unique(np.concatenate(found))

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """(item number, weight) of the items whose weights for these distinct words add up to 1."""
        found = []
        # Of each word: the item that its postings have come to, its place there, the word.
        cursors = [(self.postings[t][0][0], 0, t) for t in terms]
        while cursors:
            cursors.sort()
            bound, last = 0.0, 0
            while last < len(cursors) and (bound := bound + self.highest[cursors[last][2]]) < 1 - ROUNDING:
                last += 1
            if last == len(cursors):
                break
            pivot = cursors[last][0]
            while last + 1 < len(cursors) and cursors[last + 1][0] == pivot:
                last += 1
            block = pivot // BLOCK_ITEMS
            if sum(self.block_highest[t].get(block, 0.0) for _, _, t in cursors[: last + 1]) < 1 - ROUNDING:
                # No item can reach it before the next block, or before another word joins in.
                target = min([(block + 1) * BLOCK_ITEMS, *(item for item, _, _ in cursors[last + 1 : last + 2])])
            elif cursors[0][0] < pivot:
                target = pivot
            else:
                weight = sum(self.postings[t][1][at] for _, at, t in cursors[: last + 1])
                if weight >= 1 - ROUNDING:
                    found.append((pivot, weight))
                target = pivot + 1
            moved = []
            for item, at, term in cursors[: last + 1]:
                if item < target:
                    holders = self.postings[term][0]
                    at = bisect_left(holders, target, at)
                    if at == len(holders):
                        continue
                    item = holders[at]
                moved.append((item, at, term))
            cursors = moved + cursors[last + 1 :]
        return found


def leaks_in(texts: pa.Array, index: Index, overlap: float) -> list[dict[int, tuple[float, float, float]]]:
    """For each text, the items found in it: score as a share of the item's own, and the
    shares of the question's and the answer's word sequences."""
    numbers, starts, pieces = split_words(texts)
    words = index.terms_of_pieces(pieces)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    pool = np.fromiter(chain.from_iterable(words), np.int64, int(sizes.sum()))
    terms = pool[ragged((np.cumsum(sizes) - sizes)[numbers], sizes[numbers])]
    starts = np.concatenate([[0], np.cumsum(sizes[numbers])])[starts]
    half = index.longest
    # Passages of two halves overlap by one, so an item lies whole in one of them. Between
    # texts, one number is left free.
    sizes = np.diff(starts)
    halves = -(-sizes // half) + 1
    first_half = np.cumsum(halves) - halves
    places = np.repeat(first_half, sizes) + ragged(np.zeros(len(sizes), np.int64), sizes) // half
    found: list[dict[int, tuple[float, float, float]]] = [{} for _ in sizes]
    for place in index.promising(terms, places).tolist():
        text = int(np.searchsorted(first_half, max(place, 0), "right")) - 1
        first = max(starts[text] + (place - first_half[text]) * half, starts[text])
        passage = terms[first : min(first + 2 * half, starts[text + 1])].tolist()
        for item, weight in index.search([t for t in dict.fromkeys(passage) if t >= 0]):
            shares = [len(part & runs(passage, len(next(iter(part))))) / len(part) for part in index.parts[item]]
            if min(shares) >= overlap:
                found[text][item] = max(found[text].get(item, (0.0, 0.0, 0.0)), (weight * index.share, *shares))
    return found


def searcher(shared: Broadcast, overlap: float) -> Callable[[pa.Array], pa.Array]:
    """The function that finds a shared index' items in arrays of texts."""
    kind = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())])

    def search(texts: pa.Array) -> pa.Array:
        index, out = shared.value, []
        for batch in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            for leaks in leaks_in(batch.column("text"), index, overlap):
                out.append([dict(zip(kind.names, (index.items[i], *shares))) for i, shares in sorted(leaks.items())])
        return pa.array(out, pa.list_(kind))

    return search


def with_leaks(documents: DataFrame, benchmark: DataFrame, name: str, share: float = 0.6, overlap: float = 0.6) -> DataFrame:
    """``documents`` with a column ``name``: the test items found in the text, as an array
    of (item_id, score, question, answer), all three from 0 to 1.

    ``share``: of its own BM25 score that an item must reach in a passage. ``overlap``: of
    the word sequences of both its question and its answer that must be in the passage.
    Items without words, or without id, are never found.
    """
    spark = documents.sparkSession
    words = F.arrow_udf(lambda texts: pa.array([words_of(t or "") for t in texts.to_pylist()], pa.list_(pa.string())), "array<string>")
    items, _ = stored(benchmark.where("item_id is not null").select("item_id", "text", words("text").alias("words")).where(F.size("words") > 0), "items")
    size = F.size("words")
    count, mean, longest = items.agg(F.count("*"), F.avg(size), F.max(size)).first()
    groups = max(1, -(-count // INDEX_ITEMS))
    items = items.withColumn("group", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)))
    held = items.select("group", F.explode(F.array_distinct("words")).alias("word"))
    holders, _ = stored(held.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("group").alias("groups")), "holders")
    parts = []
    for group in range(groups):
        chosen = items.where(F.col("group") == group).select("item_id", "text").orderBy("item_id", "text").collect()
        known = {r["word"]: r["n"] for r in holders.where(F.array_contains("groups", F.lit(group).cast("long"))).collect()}
        index = Index([tuple(r) for r in chosen], Benchmark(count, mean or 1.0, longest or 1, known), share)
        shared = spark.sparkContext.broadcast(index)

        # Not deterministic as far as the planner goes, or it would search once per use.
        parts.append(F.arrow_udf(searcher(shared, overlap), LEAKS).asNondeterministic()("text"))
    return documents.withColumn(name, F.concat(*parts) if len(parts) > 1 else parts[0])
