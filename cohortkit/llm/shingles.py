"""Word-shingle sets and their fast similarity sketches, in NumPy.

The sketch has a fixed number of coordinates. Round after round, every element
of a set is hashed to one coordinate with a value that grows with the round,
and each coordinate keeps its smallest value; the later rounds each serve one
fixed coordinate. So every coordinate fills after at most twice as many rounds
as there are coordinates, large sets need one or two rounds, and the share of
equal coordinates of two sketches estimates the Jaccard similarity with the
concentration of independent samples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cohortkit.llm.text import Words, mix, words

_U = np.uint64
_EMPTY = np.iinfo(np.uint64).max
_PLACE = mix(np.arange(1, 65, dtype=np.uint64) * _U(0x9E3779B97F4A7C15)) | _U(1)


def shingle_hashes(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and where each text's runs begin.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    n = np.diff(found.bounds)
    count = np.where(n >= size, n - size + 1, (n > 0).astype(n.dtype))
    at = np.concatenate(([0], np.cumsum(count)))
    value = np.concatenate((found.hash, np.zeros(size, dtype=np.uint64)))
    total = np.zeros(len(found.hash), dtype=np.uint64)
    for k in range(size):
        total += value[k:k + len(total)] * _PLACE[k]
    keep = np.ones(len(total), dtype=bool)
    for k in range(1, size):  # no run starts at a text's last words
        last = found.bounds[1:][n >= k] - k
        keep[last[n[n >= k] >= size]] = False
        keep[last[(n[n >= k] < size) & (n[n >= k] > k)]] = False
    short = np.flatnonzero((n > 0) & (n < size))
    for i in short:
        own = found.hash[found.bounds[i]:found.bounds[i + 1]]
        keep[found.bounds[i]:found.bounds[i + 1]] = False
        keep[found.bounds[i]] = True
        total[found.bounds[i]] = (own * _PLACE[:len(own)]).sum(dtype=np.uint64) + _U(len(own))
    return mix(total[keep]), at


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    value, at = shingle_hashes(words(column), size)
    return [np.unique(value[at[i]:at[i + 1]]) for i in range(len(at) - 1)]


class Sketcher:
    """Fast similarity sketches of ``bands`` x ``rows`` coordinates."""

    def __init__(self, bands: int, rows: int) -> None:
        self.bands, self.rows, self.size = bands, rows, bands * rows
        self._seed = mix(np.arange(1, 2 * self.size + 1, dtype=np.uint64))
        self._band = mix(np.arange(bands, dtype=np.uint64) + _U(77))
        self._work = self.size * (np.log(self.size) + 2)

    def sketch(self, elements: np.ndarray) -> np.ndarray:
        """Coordinates of one set of hashes; the set must not be empty."""
        out = np.full(self.size, _EMPTY, dtype=np.uint64)
        first = 0
        while first < 2 * self.size and (out == _EMPTY).any():
            last = min(2 * self.size, first + max(1, int(self._work / len(elements)) + 1))
            turn = np.arange(first, last, dtype=np.uint64)
            x = mix(elements[None, :] ^ self._seed[first:last, None])
            place = ((x >> _U(32)) * _U(self.size)) >> _U(32)
            fixed = turn >= self.size
            place[fixed] = (turn[fixed] - _U(self.size))[:, None]
            np.minimum.at(out, place.ravel().astype(np.int64),
                          ((x & _U(0xFFFFFFFF)) | (turn << _U(32))[:, None]).ravel())
            first = last
        return out

    def band_keys(self, sketch: np.ndarray) -> np.ndarray:
        """One key per band, equal if the band's coordinates are."""
        part = (mix(sketch).reshape(self.bands, self.rows) * _PLACE[:self.rows]).sum(
            axis=1, dtype=np.uint64)
        return mix(part ^ self._band).view(np.int64)
