"""Words and word windows of whole Arrow batches, as numpy arrays.

Splitting and hashing run on the UTF-8 bytes of many texts at once. Words are
maximal runs of word bytes; a table of 256 flags says which bytes those are.
Hashes are 64-bit polynomials, so any window's hash comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; a longer text is handled alone, whole.
SLICE_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def byte_table(separators: bytes) -> np.ndarray:
    """Flags of the 256 byte values: True for every byte that is part of a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Words parted by ASCII white space only.
SPACED = byte_table(b" \t\n\v\f\r")
# Lower-case letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122)))
# Byte values with A-Z turned into a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
# One random 64-bit value for each byte value.
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 1 << 63, size=256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = self._table(self.base, size), self._table(self.inverse, size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, n: int) -> np.ndarray:
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers = _WORD_POWERS) -> np.ndarray:
    """64-bit hash of each run ``values[start:end]``; equal runs hash alike wherever they stand."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of bytes."""
    return run_hashes(_BYTE_VALUES[data], starts, ends, _BYTE_POWERS)


def distinct_in_runs(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts each run ``values[first[i]:first[i+1]]`` and drops its repeats."""
    values = values.copy()
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        values[start:end].sort()
    new = np.ones(len(values) + 1, dtype=bool)
    new[1:-1] = values[1:] != values[:-1]
    new[first] = True
    kept = np.concatenate(([0], np.cumsum(new[:-1])))
    return values[new[:-1]], kept[first]


@dataclass
class Words:
    """All words of a run of texts. Offsets of words are in bytes of ``data``."""

    data: np.ndarray  # bytes of the texts, one after another
    bounds: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, first): hashes of all windows of ``size`` words inside one text, in
        order, and the index of each text's first window, then their number."""
        counts = np.maximum(self.counts - size + 1, 0)
        first = np.concatenate(([0], np.cumsum(counts)))
        starts = np.repeat(self.first[:-1] - first[:-1], counts) + np.arange(first[-1])
        return run_hashes(self.hashes, starts, starts + size), first

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`windows`, but a text of fewer words gives all of them as one shingle."""
        counts = np.where(self.counts >= size, self.counts - size + 1, np.minimum(self.counts, 1))
        first = np.concatenate(([0], np.cumsum(counts)))
        starts = np.repeat(self.first[:-1] - first[:-1], counts) + np.arange(first[-1])
        ends = np.minimum(starts + size, np.repeat(self.first[1:], counts))
        return run_hashes(self.hashes, starts, ends), first


def split_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray = SPACED) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i+1]]``."""
    inside = table[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    inner = bounds[bounds < len(data)]
    before[inner] = False
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[inner[inner > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = byte_hashes(data, starts, ends)
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), hashes)


def text_slices(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of successive runs of rows of about SLICE_BYTES; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        part = data[offsets[row] : offsets[end]]
        yield row, LOWER[part] if lower else part, offsets[row : end + 1] - offsets[row]
        row = end


def word_slices(
    texts: pa.Array | pa.ChunkedArray, table: np.ndarray = SPACED, lower: bool = False
) -> Iterator[tuple[int, Words]]:
    """(first row, words) of successive runs of rows; every text is whole in one of them."""
    for row, data, bounds in text_slices(texts, lower):
        yield row, split_words(data, bounds, table)
