"""Lines of content and lines of boilerplate, by a linear-chain conditional random field.

Every line of a text that has a word is described by a few measures of its form. The field
scores the labels of all lines of a text together: how well each line's measures fit its label,
and how well labels fit those before them. Viterbi decoding finds the best sequence. It is
trained on lines of labelled documents. The same pass over the text counts what simple rules
need: words, symbols, repeated lines and repeated word sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import count_bytes, ragged, split_words, text_slices

CONTENT, BOILERPLATE = 0, 1
# Measures of a line: shares of marks that sentences rarely need, of capitals, digits and
# words equal to the one before; its length, that of its words, and whether an earlier line of
# the text is the same.
MEASURES = ("marks", "capitals", "digits", "echoes", "length", "word_length", "repeated")
STEPS = 16
# The field is fitted on so many labelled documents, chosen by a hash, and on so many lines
# of each.
FITTED_DOCUMENTS = 2000
FITTED_LINES = 32
ROUNDS = 150
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_code = np.arange(256)
SPACE = (_code == 32) | (_code > 8) & (_code < 14)
CAPITAL, DIGIT = (_code > 64) & (_code < 91), (_code > 47) & (_code < 58)
MARK = np.isin(_code, list(b"!#$%&*+/<=>@[\\]^_`{|}~"))
SYMBOL = np.isin(_code, list(b"#*$%&|<>"))
# Bytes that begin a character of a word.
CHARACTER = ~SPACE & ((_code < 128) | (_code > 191))


@dataclass
class Field:
    """Scores of each measure's steps by label, and of each label after another."""

    steps: np.ndarray
    following: np.ndarray


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines that have a word: their text, measures, words, and whether each repeats an earlier one."""
    lists = pc.split_pattern(texts, "\n")
    lines, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    sizes, (marks, capitals, digits, spaces) = count_bytes(lines, [MARK, CAPITAL, DIGIT, SPACE])
    numbers, starts, _ = split_words(lines)
    words = np.diff(starts)
    full = words > 0
    same = np.concatenate([[False], numbers[1:] == numbers[:-1]])[: len(numbers)]
    same[starts[:-1][full]] = False
    echoes = np.diff(np.concatenate([[0], np.cumsum(same)])[starts])
    number = lines.dictionary_encode().indices.to_numpy()[full].astype(np.int64)
    owner, words, sizes = owner[full], words[full], sizes[full]
    _, first = np.unique(owner * (len(lines) + 1) + number, return_index=True)
    repeated = np.ones(len(number), bool)
    repeated[first] = False
    shares = [marks[full] / sizes, capitals[full] / sizes, digits[full] / sizes, echoes[full] / words]
    shares = [np.log2(1 + 1000 * share) * 1.6 for share in shares]
    columns = [*shares, np.log2(1 + sizes), 2 * np.log2(1 + (sizes - spaces[full]) / words), repeated]
    return owner, np.minimum(np.stack(columns, axis=1), STEPS - 1).astype(np.int8), words, repeated


def _repeated_words(numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, its words that lie in a sequence of ``WINDOW`` words found twice or more there."""
    sizes = np.diff(starts)
    windows = np.maximum(sizes - WINDOW + 1, 0)
    first = ragged(starts[:-1], windows)
    # Two texts never share a hash, since it begins with the text's number.
    hashes = np.repeat(np.arange(len(sizes), dtype=np.uint64) + np.uint64(1), windows)
    for k in range(WINDOW):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + numbers[first + k].astype(np.uint64)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    twice = first[counts[inverse] > 1]
    edges = np.bincount(twice, minlength=len(numbers) + 1) - np.bincount(twice + WINDOW, minlength=len(numbers) + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return np.diff(covered[starts])


def decode(scores: np.ndarray, lengths: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The best labels of sequences that lie one after another, ties to content.

    ``scores``: of each place and label; ``following``: of each label (column) after another (row).
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    longer = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    total, origin = np.zeros((len(lengths), 2)), np.zeros(scores.shape, np.int8)
    for place, count in enumerate(longer.tolist()):
        here = order[:count]
        at = starts[here] + place
        if place:
            options = total[here][:, :, None] + following
            origin[at] = options.argmax(axis=1)
            total[here] = options.max(axis=1) + scores[at]
        else:
            total[here] = scores[at]
    label, labels = total.argmax(axis=1), np.zeros(len(scores), np.int8)
    for place in range(len(longer) - 1, -1, -1):
        here = order[: longer[place]]
        at = starts[here] + place
        labels[at] = label[here]
        label[here] = origin[at, label[here]]
    return labels


def _slope(field: Field, steps: np.ndarray, present: np.ndarray, labels: np.ndarray) -> Field:
    """How the likelihood of ``labels`` changes with each score, by the forward-backward method.

    ``steps`` has documents, lines and measures; lines that aren't ``present`` come last.
    """
    measure = np.arange(len(MEASURES))
    scores = field.steps[measure, steps].sum(axis=2)
    documents, lines = present.shape
    forward, backward = np.zeros((lines, documents, 2)), np.zeros((lines, documents, 2))
    forward[0] = scores[:, 0]
    for at in range(1, lines):
        reached = np.logaddexp.reduce(forward[at - 1][:, :, None] + field.following, axis=1) + scores[:, at]
        forward[at] = np.where(present[:, at, None], reached, forward[at - 1])
    whole = np.logaddexp.reduce(forward[-1], axis=1)
    following = np.zeros((2, 2))
    for at in range(lines - 1, 0, -1):
        onward = scores[:, at] + backward[at]
        reached = np.logaddexp.reduce(field.following + onward[:, None], axis=2)
        backward[at - 1] = np.where(present[:, at, None], reached, backward[at])
        pairs = np.exp(forward[at - 1][:, :, None] + field.following + onward[:, None] - whole[:, None, None])
        following -= pairs[present[:, at]].sum(axis=0)
        np.add.at(following, (labels[:, at - 1][present[:, at]], labels[:, at][present[:, at]]), 1)
    missing = -np.exp(forward + backward - whole[:, None]).transpose(1, 0, 2)
    missing[np.arange(documents)[:, None], np.arange(lines), labels] += 1
    found = np.zeros_like(field.steps)
    for number in measure:
        for label in (CONTENT, BOILERPLATE):
            found[number, :, label] = np.bincount(steps[present][:, number], missing[present][:, label], STEPS)
    return Field(found, following)


def learn(steps: np.ndarray, present: np.ndarray, labels: np.ndarray) -> Field:
    """The field under which ``labels`` are likeliest, with scores held near 0 where little is known."""
    field = Field(np.zeros((len(MEASURES), STEPS, 2)), np.zeros((2, 2)))
    if not present.any():
        return field
    pull = 1e-3 * present.sum() / len(MEASURES)
    speed = [np.zeros_like(field.steps), np.zeros_like(field.following)]
    scale = [np.zeros_like(field.steps), np.zeros_like(field.following)]
    for turn in range(1, ROUNDS + 1):
        slope = _slope(field, steps, present, labels)
        for number, (scores, change) in enumerate(((field.steps, slope.steps), (field.following, slope.following))):
            change = (change - pull * scores) / present.sum()
            speed[number] = 0.9 * speed[number] + 0.1 * change
            scale[number] = 0.99 * scale[number] + 0.01 * change**2
            scores += 0.1 * speed[number] / (1 - 0.9**turn) / (np.sqrt(scale[number] / (1 - 0.99**turn)) + 1e-8)
    return field


def fit(documents: DataFrame, labels: DataFrame) -> Field:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality).

    Lines of documents of quality 1 count as content, those of quality 0 as boilerplate;
    other labels are ignored, and a document with several counts as its lowest. Uses
    ``FITTED_DOCUMENTS`` documents, as many of each quality, and the first ``FITTED_LINES``
    lines of each. They are joined in pairs, good after bad and bad after good, since pages
    have both kinds of lines. Without labels all lines are content.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    half = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_DOCUMENTS // 2) for q in (0, 1)]

    def described(texts: pa.Array) -> pa.Array:
        out = []
        for batch in text_slices([pa.RecordBatch.from_arrays([pc.fill_null(texts, "")], ["text"])]):
            owner, steps, _, _ = _lines(batch.column("text"))
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            out += [steps[a : min(b, a + FITTED_LINES)].ravel() for a, b in zip(cuts, cuts[1:])]
        return pa.array(out, pa.list_(pa.int8()))

    chosen = F.broadcast(half[0].union(half[1]))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id")
    rows = rows.select("doc_id", "quality", F.arrow_udf(described, "array<tinyint>")("text").alias("steps"))
    found = [r for r in sorted(rows.collect(), key=lambda r: (r["doc_id"], r["steps"])) if r["steps"]]
    sides = [[np.array(r["steps"]).reshape(-1, len(MEASURES)) for r in found if r["quality"] == q] for q in (1, 0)]
    count = max(map(len, sides))
    steps = np.zeros((count, 2 * FITTED_LINES, len(MEASURES)), np.int64)
    present = np.zeros((count, 2 * FITTED_LINES), bool)
    labels_of = np.zeros((count, 2 * FITTED_LINES), np.int64)
    for number in range(count):
        pair = [(side[number % len(side)], label) for side, label in zip(sides, (CONTENT, BOILERPLATE)) if side]
        end = 0
        for lines, label in pair[:: -1 if number % 2 else 1]:
            place = slice(end, end := end + len(lines))
            steps[number, place], present[number, place], labels_of[number, place] = lines, True, label
    return learn(steps, present, labels_of)


def judge(text: str, field: Field) -> Column:
    """A struct of the counts and ``content``, the share of words in lines of content.

    n_words: what ASCII white space separates; word_chars: their characters; n_symbols:
    characters of ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier one;
    n_repeat_words: words in sequences of eight words that the text has twice or more. A null
    text is empty; a text without words has all counts 0 and content 0.
    """

    def run(texts: pa.Array) -> pa.Array:
        columns = [[np.zeros(0, np.int64)] for _ in COUNTS] + [[np.zeros(0)]]
        for batch in text_slices([pa.RecordBatch.from_arrays([pc.fill_null(texts, "")], ["text"])]):
            part, rows = batch.column("text"), batch.num_rows
            numbers, starts, _ = split_words(part)
            _, (characters, symbols) = count_bytes(part, [CHARACTER, SYMBOL])
            owner, steps, words, repeated = _lines(part)
            labels = decode(field.steps[np.arange(len(MEASURES)), steps].sum(axis=1), np.bincount(owner, minlength=rows), field.following)
            content = np.bincount(owner, words * (labels == CONTENT), rows) / np.maximum(np.diff(starts), 1)
            found = [np.diff(starts), characters, symbols, np.bincount(owner, repeated, rows).astype(np.int64), _repeated_words(numbers, starts), content]
            for column, values in zip(columns, found):
                column.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], [*COUNTS, "content"])

    # Not deterministic as far as the planner goes, or it would judge once per use.
    return F.arrow_udf(run, ", ".join(f"{c} long" for c in COUNTS) + ", content double").asNondeterministic()(text)
