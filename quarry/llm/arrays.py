"""Whole batches of texts as numpy arrays: word boundaries, word hashes and word n-grams.

Tasks receive texts as Arrow string columns, whose UTF-8 bytes already lie side by side in
one buffer. The functions here work on that buffer, so a batch costs a fixed number of
numpy passes whatever the number of texts. Words are runs of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return; null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM_CODES = _rng.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any subset of bits can be used as a key."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to at least n - 1."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


@dataclass
class Texts:
    """A slice of a batch: the bytes of its texts, one after the other."""

    first: int            # row of the first text within the batch
    data: np.ndarray      # uint8
    offsets: np.ndarray   # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_spans(self, part: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and where each text's words begin (one extra).

        ``part`` tells for every byte value whether it is part of a word.
        """
        word = part[self.data]
        before = np.empty(len(word) + 1, dtype=bool)   # before[i]: byte i - 1 continues into i
        before[0] = before[-1] = False
        before[1:-1] = word[:-1] & word[1:]
        before[self.offsets] = False
        starts = np.flatnonzero(word & ~before[:-1])
        ends = np.flatnonzero(word & ~before[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte span, from one running polynomial over the bytes."""
        data = LOWER[self.data] if lower else self.data
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=total[1:])
        return mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts])


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive word hashes, regardless of text boundaries."""
    m = len(words) - n + 1
    if m <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:m] * _GRAM_CODES[0]
    for k in range(1, n):
        total += words[k:k + m] * _GRAM_CODES[k % 64]
    return mix(total)


def slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of about ``chunk_bytes``; a longer text is a slice of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, side="right")) - 1)
        to = min(to, len(column))
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to
