"""Texts of an Arrow column as flat numpy arrays: words, lines and their hashes.

Words are runs of bytes other than the six ASCII white-space characters, which
is the same as splitting the text itself, since UTF-8 never uses those bytes
inside another character.  Work goes over a bounded number of bytes at a time;
only a single text longer than that needs more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NEWLINE = 10
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE_BASE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the whole result (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``; kept for texts up to a few pieces long."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        out = np.full(max(count, 2 * PIECE_BYTES), base, dtype=np.uint64)
        out[0] = 1
        have = np.multiply.accumulate(out)
        if len(have) <= 4 * PIECE_BYTES:
            _powers[base] = have
    return have[:count]


def running_sum(values: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sums of the first i values, for i from 0 to the length."""
    out = np.zeros(len(values) + 1, dtype=dtype)
    np.cumsum(values, dtype=dtype, out=out[1:])
    return out


@dataclass
class Texts:
    """Consecutive texts: their bytes end to end, and where each one begins and the last ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    separators: np.ndarray = field(default_factory=lambda: SPACE)  # which bytes end a word

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def is_word(self) -> np.ndarray:
        return ~self.separators[self.data]

    @cached_property
    def _edges(self) -> np.ndarray:
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        return edge

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word, and the byte after its last."""
        inside, edge = self.is_word, self._edges
        starts, ends = inside & edge[:-1], inside & edge[1:]
        starts[1:] |= inside[1:] & ~inside[:-1]
        ends[:-1] |= inside[:-1] & ~inside[1:]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Number of the first word of each text, and the number of all words."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end of each line, and its text; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == NEWLINE)
        text = np.searchsorted(self.offsets, breaks, side="right") - 1
        owners = np.concatenate([np.arange(len(self)), text])
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        order = np.lexsort((starts, owners))
        ends = np.concatenate([self.offsets[1:], breaks])
        return starts[order], ends[np.lexsort((ends, owners))], owners[order]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; ``lower`` treats A-Z as a-z."""
        sums = self._lower_sums if lower else self._sums
        value = (sums[ends] - sums[starts]) * powers(INVERSE_BASE, len(self.data) + 1)[starts]
        return mixed(value + (ends - starts).astype(np.uint64))

    @cached_property
    def _sums(self) -> np.ndarray:
        return running_sum(BYTE_VALUES[self.data] * powers(BASE, len(self.data)), np.uint64)

    @cached_property
    def _lower_sums(self) -> np.ndarray:
        return running_sum(LOWER_BYTE_VALUES[self.data] * powers(BASE, len(self.data)), np.uint64)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the per-byte ``flags`` are set in each text."""
        return np.diff(running_sum(flags)[self.offsets])


def texts_of(column: pa.Array, piece_bytes: int = PIECE_BYTES, separators: np.ndarray = SPACE) -> Iterator[Texts]:
    """The texts of a string column (null: empty), some at a time in row order."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, side="right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], separators)
        row = end


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each word with its ``n - 1`` successors, from the hashes of ``n`` words or more."""
    starts = len(hashes) - n + 1
    out = mixed(hashes[n - 1:])
    for i in range(n - 2, -1, -1):
        out = mixed(hashes[i:i + starts] * np.uint64(3) + out)
    return out


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts ``keys``, and for each sorted key whether it equals the one before."""
    order = np.argsort(keys)
    values = keys[order]
    again = np.zeros(len(keys), dtype=bool)
    again[1:] = values[1:] == values[:-1]
    return order, again


def in_repeated_windows(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words (by hash and text) are in a three-word window that their text has more than once."""
    out = np.zeros(len(words), dtype=bool)
    if len(words) > 2:
        start = np.flatnonzero(owner[:-2] == owner[2:])
        order, again = repeated(ngrams(words, 3)[start] ^ mixed(owner[start]))
        twice = again.copy()
        twice[:-1] |= again[1:]
        found = start[order[twice]]
        for step in range(3):
            out[found + step] = True
    return out
