"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

A node holds a vantage fingerprint and a radius.  Fingerprints nearer than the
radius belong inside, the others outside.  By the triangle inequality two
fingerprints within ``reach`` bits of each other differ by at most ``reach`` in
their distance to the vantage, so it is enough to copy the outside ones within
``reach`` of the boundary to the inside as well: every close pair then meets in
a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Fingerprints in a leaf that is compared pair by pair.
LEAF_SIZE = 512
#: Distances computed at once.
BLOCK = 1 << 20


@dataclass(frozen=True)
class Node:
    vantage: np.uint64
    radius: int
    inside: "Node | int"
    outside: "Node | int"


def _distances(prints: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ vantage)


def build(sample: np.ndarray, leaves: int) -> Node | int:
    """A tree of up to ``leaves`` leaves, numbered from 0, that splits the sample evenly."""
    numbers = iter(range(leaves))

    def grow(part: np.ndarray, share: int) -> Node | int:
        distinct = np.unique(part)
        if share < 2 or len(distinct) < 2:
            return next(numbers)
        vantage = distinct[len(distinct) // 2]
        distances = _distances(part, vantage)
        radius = max(1, int(np.median(distances)))
        near = distances < radius
        if near.all() or not near.any():
            return next(numbers)
        return Node(vantage, radius, grow(part[near], share // 2), grow(part[~near], share - share // 2))

    return grow(sample, leaves)


def route(tree: Node | int, prints: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, positions of the fingerprints that belong or reach there)."""
    waiting = [(tree, np.arange(len(prints)))]
    while waiting:
        node, rows = waiting.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        distances = _distances(prints[rows], node.vantage)
        waiting.append((node.inside, rows[distances < node.radius + reach]))
        waiting.append((node.outside, rows[distances >= node.radius]))


def _groups(prints: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Positions of each set of two or more distinct fingerprints that close pairs connect."""
    step = max(1, BLOCK // len(prints))
    close = [
        (np.bitwise_count(prints[i : i + step, None] ^ prints[None, :]) <= reach).sum(axis=1) > 1
        for i in range(0, len(prints), step)
    ]
    left = np.flatnonzero(np.concatenate(close))
    while len(left):
        group, edge, left = [left[:1]], left[:1], left[1:]
        while len(edge) and len(left):
            near = np.zeros(len(left), dtype=bool)
            step = max(1, BLOCK // len(left))
            for i in range(0, len(edge), step):
                near |= (np.bitwise_count(prints[edge[i : i + step], None] ^ prints[left][None, :]) <= reach).any(axis=0)
            edge, left = left[near], left[~near]
            group.append(edge)
        yield np.concatenate(group)


def close_links(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``reach`` bits of each other: one per member, not one per pair."""
    members, roots = [], []
    waiting = [np.unique(prints)]
    while waiting:
        part = waiting.pop()
        if len(part) > LEAF_SIZE:
            vantage = part[len(part) // 2]
            distances = _distances(part, vantage)
            radius = max(1, int(np.median(distances)))
            inside, outside = part[distances < radius + reach], part[distances >= radius]
            if max(len(inside), len(outside)) < 0.9 * len(part):
                waiting += [inside, outside]
                continue
        for group in _groups(part, reach) if len(part) else ():
            found = np.sort(part[group])
            members.append(found[1:])
            roots.append(np.full(len(found) - 1, found[0]))
    if not members:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(members), np.concatenate(roots)
