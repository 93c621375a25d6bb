"""Seeded, partition-independent pseudo-random keys.

``rand(seed)`` depends on how rows are split into partitions, so the same seed can
give different answers on a different cluster. These keys hash the row's own values
instead, so a draw is reproducible anywhere (and by any SQL engine with ``md5``).
"""

from __future__ import annotations

import math
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Md5's constants and rotations by step.
SINES = [np.uint32(int(abs(math.sin(i + 1)) * 2**32)) for i in range(64)]
TURNS = [turn for part in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for turn in part * 4]


def md5_text_key(seed: int | str, *parts: Column) -> Column:
    """md5 hex of the text ``seed|part1|part2|...``: a uniform, seeded sort key."""
    pieces: list[Column] = [F.lit(str(seed))]
    for p in parts:
        pieces.append(F.lit("|"))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(*pieces))


def md5_draw(seed: int | str, *parts: Column) -> Column:
    """Non-negative 60-bit integer from the first 15 hex digits of :func:`md5_text_key`."""
    return F.conv(F.substring(md5_text_key(seed, *parts), 1, 15), 16, 10).cast("bigint")


class Md5Ends:
    """Texts whose md5 is wanted behind one beginning after another.

    Only the first 32 bits are computed, for all texts at once: enough to tell which few of
    many keys are small.
    """

    def __init__(self, texts: pa.Array):
        self.texts = [text.encode() for text in texts.to_pylist()]
        self.lengths = np.array([len(text) for text in self.texts], np.int64)
        self.longest = int(self.lengths.max(initial=0))
        self.words: dict[int, np.ndarray] = {}
        self.scratch = np.empty((6, len(self.texts)), np.uint32)

    def _words(self, offset: int) -> np.ndarray:
        """The texts, each with its closing bit, as rows of 32-bit words after ``offset`` empty bytes."""
        if offset not in self.words:
            size = -(-(offset + self.longest + 1) // 4) * 4
            padded = b"".join((b"\0" * offset + text + b"\x80").ljust(size, b"\0") for text in self.texts)
            self.words[offset] = np.ascontiguousarray(np.frombuffer(padded, "<u4").reshape(len(self.texts), size // 4).T)
        return self.words[offset]

    def first_bits(self, beginning: bytes) -> np.ndarray:
        """The first 32 bits of the md5 of ``beginning`` and each text, as a number."""
        if len(beginning) + self.longest > 55:  # more than one block of md5
            return np.array([int.from_bytes(md5(beginning + text).digest()[:4], "big") for text in self.texts], np.uint32)
        whole, offset = divmod(len(beginning), 4)
        known = np.frombuffer(beginning.ljust(4 * whole + 4, b"\0"), "<u4")
        words: list[np.ndarray | np.uint32] = [*known[:whole], *self._words(offset)]
        words[whole] = words[whole] | known[whole]
        words += [np.uint32(0)] * (16 - len(words))
        words[14] = (8 * (len(beginning) + self.lengths)).astype(np.uint32)
        a, b, c, d, f, g = self.scratch
        for state, value in zip((a, b, c, d), (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)):
            state.fill(value)
        # The last three steps don't change the first word.
        for step in range(61):
            if step < 16:
                np.bitwise_xor(c, d, out=f)
                f &= b
                f ^= d
                word = words[step]
            elif step < 32:
                np.bitwise_xor(b, c, out=f)
                f &= d
                f ^= c
                word = words[(5 * step + 1) % 16]
            elif step < 48:
                np.bitwise_xor(b, c, out=f)
                f ^= d
                word = words[(3 * step + 5) % 16]
            else:
                np.invert(d, out=f)
                f |= b
                f ^= c
                word = words[7 * step % 16]
            f += a
            if isinstance(word, np.ndarray):
                f += word
                f += SINES[step]
            else:
                f += np.uint32((int(word) + int(SINES[step])) % 2**32)
            np.right_shift(f, np.uint32(32 - TURNS[step]), out=g)
            f <<= np.uint32(TURNS[step])
            f |= g
            f += b
            a, b, c, d, f = d, f, b, c, a
        return (b + np.uint32(0x67452301)).byteswap()
