"""Token ids of whole texts with a public tokenizer, one encoding per distinct word.

The tokenizer must treat white space as a boundary that leaves no ids (as word-level BPE
with end-of-word marks does). A text's ids are then those of its words in a row, so each
distinct word is encoded once per worker instead of once per occurrence.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cadence.llm.frames import ragged, split_words

# Distinct words whose ids a worker remembers between batches.
KNOWN_WORDS = 1_000_000
# Words encoded in one call.
JOINED_WORDS = 500
# Marks at the end of a word, which are a piece of their own after a letter and so are split off.
# The dotted capital I is left out: its lower case ends in a combining dot, which marks join.
MARKS = r"([^\PL\x{130}])([.,;:!?*#$%&|]+)([\t-\r ]|$)"

_encoders: dict[str, "WordEncoder"] = {}


def encoder(tokenizer_file: str) -> "WordEncoder":
    """The worker's encoder for this file; it keeps its known words from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


class WordEncoder:
    """Encodes Arrow arrays of texts."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._forget()
        probe = self._each(["Once upon", "Once", "upon"])
        if probe[0] != probe[1] + probe[2]:
            raise ValueError("the tokenizer gives ids to white space, so texts can't be encoded word by word")
        self.lower = len({tuple(i) for i in self._each(["UPPER Case", "upper case"])}) == 1

    @property
    def id_bytes(self) -> int:
        """Bytes that hold any id of the vocabulary: 2 or 4."""
        return 2 if len(self.ends_word) <= 1 << 16 else 4

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)

    def _each(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: list[str], ids: np.ndarray, size: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.size), len(self.size) + len(words))))
        self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(size) - size])
        self.pool = np.concatenate([self.pool, ids])
        self.size = np.concatenate([self.size, size])

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words to the pool."""
        plain = [w for w in words if w.isalpha()]
        pools, sizes, order = [], [], []
        groups = [plain[i : i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        other = [w for w in words if not w.isalpha()]
        for group, ids in zip(groups, self._each([" ".join(g) for g in groups])):
            ids = np.array(ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids])
            if len(ends) == len(group):  # a word of letters is one piece, and each piece has one end
                pools.append(ids)
                sizes.append(np.diff(ends, prepend=-1))
                order += group
            else:
                other += group
        rest = self._each(other)
        pools.append(np.fromiter(chain.from_iterable(rest), np.uint32))
        sizes.append(np.fromiter(map(len, rest), np.int64, len(rest)))
        order += other
        self._add(order, np.concatenate(pools), np.concatenate(sizes))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; ``end_id`` is appended to each."""
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # else a special token could appear or be cut
            texts = pc.ascii_lower(texts) if self.lower else texts
            texts = pc.replace_substring_regex(texts, MARKS, r"\1 \2\3")
        numbers, starts, words = split_words(texts)
        number = self.number
        new = [w for w in words if w not in number]
        if new:
            if len(number) + len(new) > KNOWN_WORDS:
                self._forget()
                number, new = self.number, words
            self._learn(new)
        rows = np.fromiter(map(number.__getitem__, words), np.int64, len(words))[numbers]
        lengths = self.size[rows]
        ids = self.pool[ragged(self.first[rows], lengths)]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[starts]
        per_text = np.diff(bounds)
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], end_id)
            per_text = per_text + 1
        return ids, per_text
