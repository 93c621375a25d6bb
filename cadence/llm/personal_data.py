"""Personal data in texts: fixed patterns, and identifiers found by their context.

Four patterns find mail addresses, IP addresses, card numbers and phone numbers. They are
the seeds of a bootstrap over the corpus: the word before an instance is a lexical
pattern, and patterns and instances form a graph. A pattern is trusted by the share of its
occurrences that introduce trusted instances, and an instance by the patterns that
introduce it. After a few rounds, numbers and codes that follow a trusted pattern are
identifiers too, whatever their format.

Everything is made of column functions. A regular expression's matches are placed by the
lengths of the matches and of the pieces between them, added up block by block, so that the
work grows with the text's length however many matches it has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import stored
from cadence.operators.joins import broadcast_if_small

KINDS = ("email", "ip", "card", "phone", "identifier")
# Each finds what the plain pattern in the comment finds, leftmost and non-overlapping, if it
# has the stated number of digits. Quantifiers that never give back, and a start that isn't
# inside a run already tried, keep the search linear in the text's length.
PATTERNS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+, 14 to 19 digits
    r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    # \+[0-9][\x20().0-9-]+[0-9], 10 to 15 digits
    r"\+[0-9](?:[\x20().-]*+[0-9]){9,14}+(?![\x20().-]*+[0-9])",
    # Codes of 6 to 40 letters, digits and hyphens with four digits, standing alone.
    r"(?<![\p{L}\p{N}._@+/=-])(?=(?:[A-Za-z-]*+[0-9]){4})[A-Za-z0-9-]{6,40}+(?![\p{L}\p{N}_@+/=-])",
)
# A text without this has no match.
HINTS = ("@", ".", None, "+", None)
# The last word before an instance, without marks, in text that is read backwards.
BEFORE = r"^[^\p{L}\p{N}]*+([\p{L}\p{N}]++)"
# Values that are added up in one go. More make longer blocks, fewer make more of them.
BLOCK = 128
LAST = (1 << 31) - 1


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _scanned(array: Column, kind: str, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    none = F.array().cast(f"array<{kind}>")

    def step(state: Column, value: Column) -> Column:
        return F.struct(add(state["sum"], value).alias("sum"), F.concat(state["all"], F.array(state["sum"])).alias("all"))

    return F.aggregate(array, F.struct(start.alias("sum"), none.alias("all")), step, lambda s: s["all"])


def running(values: Column, first: Column, add: Callable[[Column, Column], Column], kind: str = "int") -> Column:
    """For each value of an array, what ``add`` makes of all values before it, from ``first`` on.

    Every block starts from what the blocks before it add up to, as ``add`` is associative.
    """

    def cut(array: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(array) - 1) / BLOCK).cast("int"))
        return F.when(F.size(array) > 0, F.transform(places, lambda b: F.slice(array, b * BLOCK + 1, BLOCK))).otherwise(F.array().cast(f"array<array<{kind}>>"))

    def joined(blocks: Column) -> Column:
        starts = _scanned(F.transform(blocks, lambda block: F.aggregate(block, first, add)), kind, first, add)
        return F.flatten(F.zip_with(blocks, starts, lambda block, start: _scanned(block, kind, start, add)))

    return bound(bound(values, cut), joined)


def matches(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, end, value, before); positions count code points,
    and ``before`` is the lower-case word in front, empty if there is none since the last match."""

    def span(at: Column, of: Column) -> Column:
        start = at + F.length(of["piece"])
        before = F.lower(F.reverse(F.regexp_extract(F.reverse(of["piece"]), BEFORE, 1)))
        return F.struct(start.alias("start"), (start + F.length(of["value"])).alias("end"), of["value"].alias("value"), before.alias("before"))

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["piece"]) + F.length(p["value"]))
        return F.zip_with(running(lengths, F.lit(0), lambda a, b: a + b), pairs, span)

    def paired(values: Column) -> Column:
        pieces = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        pairs = F.zip_with(pieces, values, lambda p, v: F.struct(p.alias("piece"), v.alias("value")))
        none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
        return F.when(F.size(values) > 0, bound(pairs, placed)).otherwise(none)

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), paired)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the weighted sum of digits, every second from the right doubled, ends in 0."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    weighed = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def valid(kind: int, value: Column) -> Column:
    """The condition on a match of a pattern: parts up to 255; 14 to 19 digits and a check
    digit; 10 to 15 digits; or, for codes, four digits."""
    n = F.length(_digits(value))
    if kind == 1:
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == 2:
        return F.when(n.between(14, 19), _luhn(_digits(value))).otherwise(False)
    return {0: F.lit(True), 3: n.between(10, 15), 4: n >= 4}[kind]


def instances(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): all valid matches of ``PATTERNS`` in every whole text as (start, kind,
    end, value, before), by start. Codes that overlap another match are left out."""
    text = F.coalesce("text", F.lit(""))
    found = []
    for kind, (pattern, hint) in enumerate(zip(PATTERNS, HINTS)):
        hinted = F.when(text.contains(hint), text) if hint else text
        spans = F.filter(matches(F.coalesce(hinted, F.lit("")), pattern), _valid_span(kind))
        found.append(F.transform(spans, _of_kind(kind)))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(*found[:4]).alias("known"), found[4].alias("codes"))
    spans = F.when((F.size("known") > 0) & (F.size("codes") > 0), bound(F.array_sort(F.concat("known", "codes")), _without_overlaps))
    return rows.select("doc_id", F.coalesce(spans, F.array_sort(F.concat("known", "codes"))).alias("spans"))


def _without_overlaps(spans: Column) -> Column:
    """Sorted spans without the codes that overlap a span of another kind."""
    ends = F.transform(spans, lambda s: F.when(s["kind"] < 4, s["end"]).otherwise(0))
    starts = F.reverse(F.transform(spans, lambda s: F.when(s["kind"] < 4, s["start"]).otherwise(LAST)))
    reached = running(ends, F.lit(0), lambda a, b: F.greatest(a, b))
    following = F.reverse(running(starts, F.lit(LAST), lambda a, b: F.least(a, b)))
    # At equal starts a code comes last, so what overlaps it starts before it, or inside it.
    around = F.zip_with(F.zip_with(spans, reached, lambda s, r: F.struct(s.alias("span"), r.alias("reached"))), following, lambda a, f: F.struct(a["span"].alias("span"), a["reached"].alias("reached"), f.alias("following")))
    alone = F.filter(around, lambda a: (a["span"]["kind"] < 4) | (a["reached"] <= a["span"]["start"]) & (a["following"] >= a["span"]["end"]))
    return F.transform(alone, lambda a: a["span"])


def _valid_span(kind: int):
    return lambda s: valid(kind, s["value"])


def _of_kind(kind: int):
    return lambda s: F.struct(s["start"], F.lit(kind).alias("kind"), s["end"], s["value"], s["before"])


def trusted_patterns(documents: DataFrame, rows: DataFrame, rounds: int = 3, trust: float = 0.5, support: int = 3) -> DataFrame:
    """(before): words that introduce identifiers, learned from the corpus.

    A word takes part if it stands before at least ``support`` different instances. One that
    stands before no seed gains trust by instances that trusted words introduce elsewhere. In each round a word's trust is the sum of its instances' trust, by
    occurrence, over all its occurrences in the corpus; an instance's is that of the most
    trusted word before it, or 1 for a seed. Words of at least ``trust`` are returned.
    """
    links = rows.select(F.explode("spans").alias("s")).where("s.before != ''").groupBy("s.before", "s.value")
    links, _ = stored(links.agg(F.count("*").alias("n"), F.max((F.col("s.kind") < 4).cast("double")).alias("seed")), "links")
    words = links.groupBy("before").agg(F.count("*").alias("values")).where(F.col("values") >= support).select("before")
    words, _ = stored(words, "words")
    spoken = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]++"), F.lit(0)))
    totals = documents.select(spoken.alias("before")).join(broadcast_if_small(words), "before").groupBy("before")
    totals, _ = stored(totals.agg(F.count("*").alias("total")), "totals")
    graph = links.join(broadcast_if_small(totals), "before")
    belief = None
    for _ in range(rounds):
        known = graph.withColumn("belief", F.col("seed"))
        if belief is not None:
            known = graph.join(belief, "value").withColumn("belief", F.greatest("seed", "found"))
        scores, _ = stored(known.groupBy("before").agg((F.sum(F.col("n") * F.col("belief")) / F.max("total")).alias("score")), "scores")
        belief = graph.join(broadcast_if_small(scores), "before").groupBy("value").agg(F.max("score").alias("found"))
    return scores.where(F.col("score") >= trust).select("before")


def find(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): personal data of every document, by start.

    ``kind`` is a number in ``KINDS``; ends are exclusive. A null text is empty. The time taken
    grows with a text's length, also where it is full of numbers.
    """
    # Numbered as they are stored, so that a row keeps its number whatever its doc_id.
    rows, _ = stored(instances(documents).withColumn("row", F.monotonically_increasing_id()), "instances")
    codes = rows.select("row", F.explode(F.filter("spans", lambda s: s["kind"] == 4)).alias("span"))
    words = trusted_patterns(documents, rows).withColumnRenamed("before", "word")
    trusted = codes.join(broadcast_if_small(words), F.col("span.before") == F.col("word"), "left_semi")
    found, _ = stored(trusted.groupBy("row").agg(F.collect_list("span").alias("codes")), "identifiers")
    known = F.filter("spans", lambda s: s["kind"] < 4)
    merged = F.when(F.col("codes").isNull(), known).otherwise(F.array_sort(F.concat(known, "codes")))
    return rows.join(broadcast_if_small(found), "row", "left").select("doc_id", merged.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: int) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
