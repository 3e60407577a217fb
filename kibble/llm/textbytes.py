"""Vectorised work on the UTF-8 bytes of many texts at once.

Operators that look at every word of every text run inside ``mapInArrow``. The texts of an
Arrow batch already lie in one buffer, so words, word hashes and shingles of thousands of
documents are found with a few numpy passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once. A longer text is handled alone. Operators make a dozen arrays of eight bytes
# for each byte of a chunk, and worker processes that are used again keep some of that memory.
CHUNK_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_STEP = np.uint64(0xD1B54A32D192ED03)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes between words: ASCII white space, or everything in ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NON_ALNUM = np.zeros(256, bool)
NON_ALNUM[:128] = [not chr(i).isalnum() for i in range(128)]


def unused_name(columns: Iterable[str]) -> str:
    """A column name that none of ``columns`` has."""
    return max(columns, key=len, default="") + "_"


class Texts:
    """Some texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, first_row: int, data: np.ndarray, offsets: np.ndarray):
        self.first_row, self.data, self.offsets = first_row, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> slice:
        return slice(self.first_row, self.first_row + len(self))


def texts_of(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string column in row order (NULL as empty), cut into chunks of whole
    texts so that the arrays made from a chunk stay small whatever the batch holds."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + chunk_bytes, side="right")) - 1)
        yield Texts(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Kept(dict):
    """Values that every process works out for itself: functions sent to tasks take none along."""

    def __reduce__(self) -> tuple:
        return type(self), ()


_powers: dict[int, np.ndarray] = _Kept()


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, CHUNK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:count]


class SpanHasher:
    """Hashes of any spans of one byte array, from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_MULTIPLIER, len(data)), out=self._sums[1:])
        self._inverse = _powers_of(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


class Words:
    """Words of some texts: byte spans, and ``first[i]:first[i + 1]`` for text ``i``."""

    def __init__(self, texts: Texts, separators: np.ndarray = SPACE):
        self.texts = texts
        inside = ~separators[texts.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = texts.offsets[:-1] < texts.offsets[1:]
        heads, tails = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
        begins[heads] = inside[heads]
        ends[tails] = inside[tails]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, texts.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word with A-Z in lower case."""
        return SpanHasher(LOWER[self.texts.data])(self.starts, self.ends)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and the index where each text's
    begin. A text with fewer words has one shingle, its whole sequence; one without words
    has none."""
    hashes, counts = words.hashes(), words.counts
    made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    stop = np.repeat(words.first[1:], made)
    total = np.zeros(len(at), np.uint64)
    for _ in range(size):
        total = mix(total * _STEP + np.where(at < stop, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0)))
        at = at + 1
    return total, first


def distinct_within(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, and where each text's begin."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[keep], owner[keep]
    return values, np.searchsorted(owner, np.arange(len(first)))


def sums_within(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each text's values (0 for none)."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def list_column(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One Arrow list per text from its part of ``values``."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def binary_column(data: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value per text from its part of the bytes ``data``."""
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(data)])
