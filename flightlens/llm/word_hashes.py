"""Hashes of all words of an Arrow text column at once, with numpy.

Words are runs of bytes other than space and 0x09 to 0x0D. A word's hash is a polynomial over its
bytes modulo 2**64, taken from running sums, so the cost is a few array operations per byte. Equal
words have equal hashes in every process; different words share one with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 17
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_UP, _DOWN = _powers(_BASE, 1 << 12), _powers(_INVERSE, 1 << 12)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    global _UP, _DOWN
    if len(_UP) < n:
        size = 1 << (n - 1).bit_length()
        up, down = _powers(_BASE, size), _powers(_INVERSE, size)
        if size > 1 << 22:  # only for a very long text; not kept
            return up, down
        _UP, _DOWN = up, down
    return _UP, _DOWN


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def sequence_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive symbols, ``len(symbols) - length + 1`` in all."""
    n = len(symbols)
    if n < length:
        return np.zeros(0, np.uint64)
    up, down = _tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * up[:n], dtype=np.uint64, out=sums[1:])
    return mix((sums[length:] - sums[: n - length + 1]) * down[: n - length + 1])


class Words(NamedTuple):
    """The words of a batch: ``hashes``, and where each text's words begin (one more than texts).

    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one more than texts)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The hash of the bytes of each span; spans are in order and don't overlap."""
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK)))
        low, high = starts[at], ends[to - 1]
        up, down = _tables(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * up[: high - low], dtype=np.uint64, out=sums[1:])
        hashes[at:to] = mix((sums[ends[at:to] - low] - sums[starts[at:to] - low]) * down[starts[at:to] - low])
        at = to
    return hashes


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text of a string array, nulls as texts without words. ``lower`` folds A-Z."""
    data, bounds = _bytes_of(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & (data - np.uint8(9) > 4)
    begins, stops = inside.copy(), inside[:-1] & ~inside[1:]
    begins[1:] &= ~inside[:-1]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    edges = np.unique(edges[inside[edges] & inside[edges - 1]])  # two texts that meet without a space
    begins[edges] = True
    stops[edges - 1] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = _hash_spans(data, starts, ends, _LOWER if lower else _BYTE)
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data)


def hash_chunks(texts: pa.Array) -> Words:
    """The texts cut in front of each run of white space that follows a word.

    Every byte belongs to one chunk: white space and the word after it, or the white space at the
    end of a text.
    """
    data, bounds = _bytes_of(texts)
    space = (data == 32) | (data - np.uint8(9) <= 4)
    begins = np.zeros(len(data), bool)
    begins[1:] = space[1:] & ~space[:-1]
    filled = bounds[:-1][np.diff(bounds) > 0]
    begins[filled] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    return Words(_hash_spans(data, starts, ends, _BYTE), np.searchsorted(starts, bounds), starts, ends, data)


def text_blocks(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batch in slices with about ``most_bytes`` of text each; a longer text is a slice of its own."""
    if not len(batch):
        return
    sizes = batch.column(column).fill_null("").cast(pa.large_binary())
    lengths = np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1])
    at = 0
    upto = np.cumsum(lengths)
    while at < len(batch):
        before = upto[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(upto, before + most_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to
