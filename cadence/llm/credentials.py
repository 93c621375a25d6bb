"""Secrets in texts: fixed patterns, and formats learned by grammar inference.

Three patterns find credentials that announce themselves: an assignment to a telling name,
an access key with its known prefix, and a long hexadecimal value. What they find serves
as labelled examples: their values, as sequences of character classes, form a prefix tree
whose statistically compatible states are merged into a probabilistic automaton. Every
other long token is then scored by how much likelier it is as a credential of
that format than as ordinary text of the corpus.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import stored

# Kinds in the order that settles equal starts.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "format")
# Character classes of the automaton: digits, hexadecimal letters, other letters, marks.
CLASSES = str.maketrans({c: k for k, cs in {"0": "0123456789", "f": "abcdef", "z": "ghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}.items() for c in cs} | dict.fromkeys("+/_.=-", "-"))
END = "$"


def spans_in(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of the three patterns and of other long tokens."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    found.sort()
    starts, ends = [s for s, *_ in found], list(accumulate((e for _, _, e, _ in found), max))
    for m in TOKEN.finditer(text):
        before = bisect_left(starts, m.end())
        if not before or ends[before - 1] <= m.start():  # no pattern's span overlaps the token
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): all pattern spans and long tokens of every whole text, by start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        for batch in batches:
            spans = [[dict(zip(("start", "kind", "end", "value"), s)) for s in spans_in(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<start:int,kind:int,end:int,value:string>>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


class Automaton:
    """A probabilistic automaton inferred from examples by merging prefix-tree states."""

    def __init__(self, examples: Counter[str], alpha: float = 0.05):
        """``examples``: how often each string occurs; ``alpha``: chance of keeping two states
        apart although they are alike."""
        self.counts: list[Counter[str]] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for text, n in sorted(examples.items()):
            state = 0
            for char in text:
                self.counts[state][char] += n
                if char not in self.next[state]:
                    self.next[state][char] = len(self.counts)
                    self.counts.append(Counter())
                    self.next.append({})
                state = self.next[state][char]
            self.counts[state][END] += n
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        # Kept states are compared with the states that they lead to, nearest first.
        kept, waiting = [0], deque((0, c) for c in sorted(self.next[0]))
        while waiting:
            source, char = waiting.popleft()
            state = self.next[source][char]
            if state in kept:
                continue
            for other in kept:
                if self._alike(other, state):
                    self.next[source][char] = other
                    self._fold(other, state)
                    waiting.extend((k, c) for k in kept for c in sorted(self.next[k]) if self.next[k][c] not in kept and (k, c) not in waiting)
                    break
            else:
                kept.append(state)
                waiting.extend((state, c) for c in sorted(self.next[state]))
        self.states = len(kept)

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them differ by no more than chance."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for char in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a][char] / n - self.counts[b][char] / m) > most:
                    return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys() if self.next[a][c] != self.next[b][c]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add state ``b``, the root of a tree, and all that follows it to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a].update(self.counts[b])
            for char, state in self.next[b].items():
                if char in self.next[a]:
                    pairs.append((self.next[a][char], state))
                else:
                    self.next[a][char] = state

    def log_likelihood(self, text: str) -> float:
        """Mean over characters and the end; unseen steps get a small share."""
        state, total = 0, 0.0
        for char in text + END:
            counts = self.counts[state] if state is not None else Counter()
            total += math.log((counts[char] + 0.01) / (counts.total() + 0.06))
            state = self.next[state].get(char) if state is not None else None
        return total / (len(text) + 1)


def infer(rows: DataFrame, examples: int = 5000) -> tuple[Automaton, Automaton]:
    """Automata of credentials and of ordinary tokens, from the result of :func:`candidates`.

    Each learns from at most ``examples`` distinct values, those with the smallest hashes.
    """
    values = rows.select(F.explode("spans").alias("s")).select((F.col("s.kind") < 3).alias("secret"), F.col("s.value").alias("value")).distinct()
    learned = []
    for secret in (True, False):
        chosen = values.where(F.col("secret") == secret).orderBy(F.xxhash64("value"), "value").limit(examples).collect()
        learned.append(Automaton(Counter(row["value"].translate(CLASSES) for row in chosen)))
    return learned[0], learned[1]


def find(documents: DataFrame, margin: float = 0.5) -> DataFrame:
    """(doc_id, spans): the secrets of every document as (start, kind, end, value) by start.

    Kinds are numbers in ``KINDS``. A token is a secret by its format if its likelihood per
    character is ``exp(margin)`` times that of an ordinary token. Positions count code
    points; ends are exclusive. A null text is empty.
    """
    rows, _ = stored(candidates(documents), "credentials")
    secrets, ordinary = infer(rows)

    def likely(values: pa.Array) -> pa.Array:
        forms = [[v.translate(CLASSES) for v in row or []] for row in values.to_pylist()]
        return pa.array([[secrets.log_likelihood(f) - ordinary.log_likelihood(f) >= margin for f in row] for row in forms], pa.list_(pa.bool_()))

    tokens = F.filter("spans", lambda s: s["kind"] == 3)
    judged = F.arrow_udf(likely, "array<boolean>")(F.transform(tokens, lambda s: s["value"]))
    rows = rows.withColumn("_tokens", tokens).withColumn("_likely", judged)
    learned = F.filter(F.zip_with("_tokens", "_likely", lambda s, ok: F.when(ok, s)), lambda s: s.isNotNull())
    return rows.select("doc_id", F.array_sort(F.concat(F.filter("spans", lambda s: s["kind"] < 3), learned)).alias("spans"))


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: int) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
