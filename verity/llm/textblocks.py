"""Array views of text columns: words and word shingles as 64-bit hashes.

Arrow keeps a text column as one run of UTF-8 bytes with offsets. The functions
here read those bytes directly, so a whole block of documents is split into
words and hashed by a few array operations and no Python string is made.
Words are runs of bytes other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together; a longer document forms a block of its own.
BLOCK_BYTES = 500_000
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_codes = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64)
_folded = _codes.copy()
_folded[65:91] = _codes[97:123]
#: Which bytes separate words.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_table(base: int, length: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if length <= BLOCK_BYTES + 1:
            _powers[base] = known
    return known[:length]


@dataclass
class Words:
    """The words of a block of documents.

    ``starts`` and ``ends`` are byte positions in ``data``, where document ``i``
    lies at ``bounds[i]:bounds[i + 1]``; its words are ``first[i]:first[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, width: int | None = None) -> np.ndarray:
        """A hash per word, or of its first ``width`` bytes."""
        ends = self.ends if width is None else np.minimum(self.ends, self.starts + width)
        inverse = _power_table(_INVERSE, len(self.data) + 1)
        return mix((self.sums[ends] - self.sums[self.starts]) * inverse[self.starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows into runs whose texts hold at most ``size`` bytes together, one row at least."""
    low, rows = 0, len(bounds) - 1
    while low < rows:
        high = int(np.searchsorted(bounds, bounds[low] + size, side="right")) - 1
        high = min(max(high, low + 1), rows)
        yield low, high
        low = high


def split_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True) -> Words:
    """Find the words of the documents that lie in ``data`` between ``bounds``."""
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACES[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    begins[edges[edges < len(data)]] = inside[1:-1][edges[edges < len(data)]]
    before = edges[edges > 0] - 1
    finishes[before] = inside[1:-1][before]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(finishes) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_folded if fold_case else _codes)[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), sums)


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``width`` words, and where each document's begin.

    A document with fewer words has one shingle, its whole sequence; one
    without words has none. Repeated shingles are kept.
    """
    hashed = words.hashes()
    counts = np.diff(words.first)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(bounds[-1], dtype=np.uint64)
    total = len(hashed) - width + 1
    if total > 0:
        rolled = np.zeros(total, dtype=np.uint64)
        for k in range(width):
            rolled = rolled * np.uint64(_BASE) + hashed[k : k + total]
        owner = np.repeat(np.arange(len(counts)), counts)[:total]
        whole = np.arange(total) + width <= words.first[1:][owner]
        long = np.repeat(counts >= width, sizes)
        out[long] = rolled[whole]
    for doc in np.flatnonzero((counts > 0) & (counts < width)):
        value = int(counts[doc])
        for word in hashed[words.first[doc] : words.first[doc + 1]].tolist():
            value = (value * _INVERSE + word) % (1 << 64)
        out[bounds[doc]] = value
    return mix(out), bounds


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    if len(ordered) < 2:
        return ordered
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
