"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of characters other than the blank and the control characters 9 to
13. All of these are single bytes in UTF-8, so words are found and hashed on the bytes of an
Arrow string column without decoding it. Blocks of about a megabyte bound the memory that a
very long text takes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_RADIX = np.uint64(0x9E3779B97F4A7C13)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_GAPS = np.zeros(256, bool)
_GAPS[[32, *range(9, 14)]] = True
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[_GAPS] = 0
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 to base^(n-1), modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts in them (a null is empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    _, where, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if where is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(where, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """hashes, starts and ends by word; text i has the words first[i] to first[i + 1] - 1."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def of(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Every word of every text. ``lower`` hashes A to Z as a to z."""
    data, offsets = text_bytes(texts)
    codes = _LOWER_CODES if lower else _CODES
    inside = ~_GAPS[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = offsets[1:] - 1
    last = last[last >= 0]
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    size = min(len(data), BLOCK_BYTES)
    up, down = powers(_RADIX, size), powers(_RADIX_INVERSE, size)
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        lo, hi = int(starts[at]), int(ends[to - 1])
        if hi - lo > len(up):
            up, down = powers(_RADIX, hi - lo), powers(_RADIX_INVERSE, hi - lo)
        begin = starts[at:to] - lo
        hashes[at:to] = np.add.reduceat(codes[data[lo:hi]] * up[: hi - lo], begin) * down[begin]
        at = to
    return Words(mixed(hashes), starts, ends, np.searchsorted(starts, offsets), data)


def runs(hashes: np.ndarray, n: int, radix: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """The hash of each run of ``n`` consecutive words, in order; empty if there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    up, down = powers(np.uint64(radix), len(hashes)), powers(np.uint64(pow(radix, -1, 1 << 64)), len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=sums[1:])
    return mixed((sums[n:] - sums[:-n]) * down[: len(hashes) - n + 1])
