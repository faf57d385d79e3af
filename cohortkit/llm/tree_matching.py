"""Simple tree matching: pair the elements of two pages, keeping order and nesting."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


class Outline:
    """The blocks of a page as a tree, read from rows of depth, kind and text hash in page order.

    ``shape`` tells subtrees apart by their kinds alone, ``whole`` by kinds and texts.
    The first row is the root, at depth 0.
    """

    def __init__(self, depth: list[int], kind: list[int], mark: list[int]) -> None:
        n = len(depth)
        self.kind, self.mark = kind, mark
        self.parent, self.size = [0] * n, [1] * n
        self.below: list[list[int]] = [[] for _ in range(n)]
        line = [0]
        for i in range(1, n):
            del line[depth[i]:]
            self.parent[i] = line[-1]
            self.below[line[-1]].append(i)
            line.append(i)
        self.shape, self.whole = [0] * n, [0] * n
        for i in range(n - 1, -1, -1):
            below = self.below[i]
            self.size[i] += sum(self.size[x] for x in below)
            self.shape[i] = hash((kind[i], *[self.shape[x] for x in below]))
            self.whole[i] = hash((kind[i], mark[i], *[self.whole[x] for x in below]))


def _weight(a: Outline, i: int, b: Outline, j: int, known: dict) -> int:
    """How many pairs matching finds in the subtrees of two elements, themselves included."""
    if a.kind[i] != b.kind[j]:
        return 0
    if a.shape[i] == b.shape[j]:
        return a.size[i]
    key = a.shape[i], b.shape[j]
    if key not in known:
        known[key] = 1 + sum(_weight(a, x, b, y, known) for x, y in _pair_children(a, i, b, j, known))
    return known[key]


def _pair_children(a: Outline, i: int, b: Outline, j: int, known: dict) -> list[tuple[int, int]]:
    """Pairs of children, in order, of the greatest total weight; equal texts decide ties.

    Only two bits are kept for each cell of the table, and subtrees of one shape are weighed once.
    """
    left, right = a.below[i], b.below[j]
    if not left or not right:
        return []
    if len(left) == len(right) == 1:
        return [(left[0], right[0])] if a.kind[left[0]] == b.kind[right[0]] else []
    # One child of every shape, and each child's place among the shapes.
    some_a, some_b = {a.shape[x]: x for x in left}, {b.shape[y]: y for y in right}
    order = {shape: place for place, shape in enumerate(some_b)}
    shape_b = np.array([order[b.shape[y]] for y in right])
    # More than all ties together, so that texts never outweigh a pair.
    scale = min(len(left), len(right)) + 1
    gains = {shape: np.array([scale * _weight(a, x, b, y, known) for y in some_b.values()], np.int64)
             for shape, x in some_a.items()}
    whole = np.array([b.whole[y] for y in right])
    best, skips = np.zeros(len(right) + 1, np.int64), []
    for x in left:
        gain = gains[a.shape[x]][shape_b]
        # Without a pair, the cell to the upper left is no better than the one above.
        gain = gain + ((whole == a.whole[x]) & (gain > 0))
        here = np.zeros(len(best), np.int64)
        np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gain), out=here[1:])
        skips.append((np.packbits(here[1:] == best[1:]), np.packbits(here[1:] == here[:-1])))
        best = here
    pairs, x, y = [], len(left) - 1, len(right) - 1
    while x >= 0 and y >= 0:
        skip_a, skip_b = (int(bits[y >> 3]) >> (7 - (y & 7)) & 1 for bits in skips[x])
        if not skip_a and not skip_b:
            pairs.append((left[x], right[y]))
        x, y = x - (skip_a or not skip_b), y - (not skip_a)
    return pairs[::-1]


def match_trees(a: Outline, b: Outline) -> list[int]:
    """For each element of ``b``, the element of ``a`` that it is matched with, or -1."""
    found, known = [-1] * len(b.kind), {}
    waiting = [(0, 0)] if a.kind[0] == b.kind[0] else []
    while waiting:
        i, j = waiting.pop()
        found[j] = i
        waiting += _pair_children(a, i, b, j, known)
    return found


def read_outline(data: bytes) -> Outline:
    """An outline from the bytes of its rows: depths, then kinds, then text hashes."""
    depth, kind, mark = np.frombuffer(data, np.int64).reshape(3, -1).tolist()
    return Outline(depth, kind, mark)


@lru_cache(maxsize=64)
def read_reference(data: bytes) -> Outline:
    """``read_outline`` for the few trees that many pages are matched with."""
    return read_outline(data)
