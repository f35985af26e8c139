"""Whole columns of text as numpy arrays: words, lines and their hashes.

An Arrow string column is one buffer of UTF-8 bytes and a list of offsets, so
words can be found and hashed for thousands of documents at once, without a
Python object for each word. Two words are taken as equal when their 64-bit
hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text that is worked on at once; a longer document is a piece of its own.
PIECE_BYTES = 2_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random value for each byte, as it is and with A-Z as a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def powers(of: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64, kept for reuse."""
    have = _powers.get(of)
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), of, np.uint64)
        steps[0] = 1
        have = _powers[of] = np.multiply.accumulate(steps)
    return have[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and where each row begins; null is an empty text."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               letters: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span lies."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def per_row(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many of the flagged bytes (or the sum of values) each row has."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[at[1:]] - sums[at[:-1]]


@dataclass
class Words:
    """The words of many texts; those of row ``i`` are ``at[i]`` to ``at[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.at)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.at) - 1), self.counts)


def find_words(data: np.ndarray, at: np.ndarray) -> Words:
    """Runs of bytes other than space, tab, line feed, VT, FF and CR."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[at] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return Words(starts, ends, np.searchsorted(starts, at))


def windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and each run's first word.

    A row with fewer words has one run of all its words.
    """
    counts = words.counts
    n = len(hashes)
    place = np.arange(n) - np.repeat(words.at[:-1], counts)
    left = np.repeat(counts, counts) - place
    first = np.flatnonzero((left >= size) | (place == 0))
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        use = left[first] > k
        total += np.where(use, hashes[np.minimum(first + k, n - 1)], np.uint64(0)) * np.uint64(pow(_MULTIPLIER, k + 1, 2**64))
    return mix(total), first
