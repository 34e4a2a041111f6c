"""Hash subtrees with three children per node, stored in van Emde Boas order.

A subtree is cut at half its height; the upper part is stored first and then each lower part, all laid out
the same way. A walk from a leaf to the root then stays within few stretches of memory, whatever the size
of a cache line or page. Where a node lies follows from its level and number alone, so no pointers are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

FANOUT, WIDTH = 3, 32


def size(levels: int) -> int:
    """The number of nodes of a full subtree."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


@lru_cache(maxsize=None)
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Per level, the root's first, the places of all its nodes from left to right."""
    if levels < 2:
        return (np.zeros(1, np.int64),)[:levels]
    upper = levels // 2
    top, bottom = addresses(upper), addresses(levels - upper)
    starts = size(upper) + size(levels - upper) * np.arange(FANOUT**upper)
    return top + tuple((starts[:, None] + places).ravel() for places in bottom)


def levels_for(leaves: int) -> int:
    """The fewest levels that lead from so many leaves to one root."""
    levels = 1
    while FANOUT ** (levels - 1) < leaves:
        levels += 1
    return levels


def digest_of(children: bytes) -> bytes:
    """A node's digest from those of its children, which enter it as hexadecimal text."""
    return hashlib.sha256(children.hex().encode()).digest()


def build(leaves: Sequence[bytes], levels: int) -> bytes:
    """All nodes over the leaves, in storage order; the root comes first. The last of each level may have fewer children."""
    nodes = np.zeros((size(levels), WIDTH), np.uint8)
    row = b"".join(leaves)
    for places in reversed(addresses(levels)):
        count = len(row) // WIDTH
        nodes[places[:count]] = np.frombuffer(row, np.uint8).reshape(-1, WIDTH)
        row = b"".join(digest_of(row[i : i + FANOUT * WIDTH]) for i in range(0, len(row), FANOUT * WIDTH))
    return nodes.tobytes()


def path(nodes: bytes, levels: int, leaves: int, leaf: int) -> bytes:
    """What is needed to compute the root from a leaf: per level its place among its siblings, their number, and they themselves."""
    steps = []
    for places in addresses(levels)[:0:-1]:
        first = leaf - leaf % FANOUT
        others = [i for i in range(first, min(first + FANOUT, leaves)) if i != leaf]
        steps.append(bytes((leaf - first, len(others))) + b"".join(nodes[places[i] * WIDTH : (places[i] + 1) * WIDTH] for i in others))
        leaf, leaves = leaf // FANOUT, -(-leaves // FANOUT)
    return b"".join(steps)


def siblings(steps: bytes) -> bytes:
    """The digests of a path without their places."""
    found, at = [], 0
    while at < len(steps):
        end = at + 2 + steps[at + 1] * WIDTH
        found.append(steps[at + 2 : end])
        at = end
    return b"".join(found)


def fold(digest: bytes, steps: bytes) -> bytes:
    """The root that a leaf's digest leads to along a path."""
    at = 0
    while at < len(steps):
        own, end = at + 2 + steps[at] * WIDTH, at + 2 + steps[at + 1] * WIDTH
        digest = digest_of(steps[at + 2 : own] + digest + steps[own:end])
        at = end
    return digest
