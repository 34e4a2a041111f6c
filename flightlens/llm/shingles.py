"""Sets of word shingles and their minhash signatures, a batch of texts at a time."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from flightlens.llm.word_hashes import hash_words, sequence_hashes


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``words`` words, A-Z folded.

    A text with fewer words gives one shingle, its whole sequence; one without words an empty set.
    """
    found = hash_words(texts, lower=True)
    runs = sequence_hashes(found.hashes, words)
    sets = []
    for first, end in zip(found.firsts[:-1].tolist(), found.firsts[1:].tolist()):
        if end - first >= words:
            ordered = np.sort(runs[first : end - words + 1])
            sets.append(ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))])
        elif end > first:
            sets.append(sequence_hashes(found.hashes[first:end], end - first))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_digest(shingles: np.ndarray) -> bytes:
    """Equal for equal sets, and for no others."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def minhashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minhash values (16 bits kept of each) per set; sets must not be empty.

    Two sets agree in a value with a chance equal to their similarity, but for one in 65,536.
    """
    rng = np.random.default_rng(7)
    flips = rng.integers(0, 2**32, count, dtype=np.uint32)
    odds = rng.integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1)
    out = np.empty((len(sets), count), np.uint16)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    upto = np.concatenate(([0], np.cumsum(sizes)))
    at = 0
    while at < len(sets):
        to = max(at + 1, int(np.searchsorted(upto, upto[at] + (1 << 15), side="right")) - 1)
        values = (np.concatenate(sets[at:to]) >> np.uint64(32)).astype(np.uint32)
        begins = upto[at:to] - upto[at]
        for k in range(count):
            least = np.minimum.reduceat((values ^ flips[k]) * odds[k], begins)
            out[at:to, k] = (least * np.uint32(0x85EBCA6B)) >> np.uint32(16)
        at = to
    return out


def similarity_reached(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for two sorted sets."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)
