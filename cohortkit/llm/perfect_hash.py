"""Minimal perfect hashing of distinct integers, in NumPy."""

from __future__ import annotations

import numpy as np

from cohortkit.llm.text import mix


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1 without storing an order.

    Each level is a bit array with two places for every key that is left. Keys alone at
    their place stay there, the others go on to the next level; a key's number is the rank
    of its bit. ``keys`` in the order of their numbers tell a known key from a strange one.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = keys.astype(np.int64), 0
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            place = self._place(left, len(self._levels), size)
            alone = np.bincount(place, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self._levels.append((words, before + np.concatenate(([0], ones[:-1]))))
            before += int(ones[-1])
            left = left[~alone[place]]
        self.keys = np.zeros(before, dtype=np.int64)
        self.keys[self._number(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(keys.view(np.uint64) ^ salt) % np.uint64(size)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (words, ranks) in enumerate(self._levels):
            place = self._place(keys[left], level, 64 * len(words))
            word, bit = words[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (ranks[place >> 6] + np.bitwise_count(lower))[here]
            left = left[~here]
        return found

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; -1 for keys that weren't given."""
        keys = keys.astype(np.int64)
        if not len(self.keys):
            return np.full(len(keys), -1, dtype=np.int64)
        found = self._number(keys)
        return np.where(self.keys[found] == keys, found, -1)
