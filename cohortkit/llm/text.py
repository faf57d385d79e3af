"""Words of whole texts as NumPy arrays, straight from Arrow string columns.

Texts stay UTF-8 bytes: ASCII letters are lower-cased, words are maximal runs
of bytes outside a separator set, and every word gets a 64-bit hash. A word's
hash is the difference of two prefix sums, so hashing costs the same for long
and short words and also gives hashes of word beginnings for free. Buffers are
worked through in pieces of a hundred kilobytes, cut between words, so memory
doesn't grow with the length of a text beyond its number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 17
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_powers: dict[str, np.ndarray] = {}


def in_parts(batches: Iterable[pa.RecordBatch], column: int = 1,
             most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a part's texts hold ``most`` bytes, or are one row.

    Spark cuts batches by rows alone; with this a task's memory follows its longest text.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(size.to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(low, high - low)
            low = high


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table of the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise a 64-bit hash (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, PIECE + (PIECE >> 2))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of a batch of texts, in order.

    ``row`` is each word's text, ``start`` and ``end`` its bytes in ``data``,
    ``hash`` its value; ``bounds[i]:bounds[i + 1]`` are the words of text i.
    ``prefixes`` holds a hash array for each asked number of leading bytes.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray
    prefixes: list[np.ndarray]

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def string_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]] if len(at) else raw[:0], at - at[0] if len(at) else np.zeros(1, int)


def _pieces(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
    """Cut the buffer into pieces of about PIECE bytes between texts or words."""
    low, n = 0, len(data)
    while low < n:
        high = min(n, low + PIECE)
        if high < n:
            k = np.searchsorted(offsets, high, side="right") - 1
            if offsets[k] > low:
                high = int(offsets[k])
            else:  # one text fills the piece: cut it at a separator
                gaps = np.flatnonzero(separators[data[low:high]])
                if len(gaps):
                    high = low + int(gaps[-1]) + 1
                else:
                    last = int(offsets[k + 1])
                    while high < last and not separators[data[high]]:
                        high += 1
        yield low, high
        low = high


def words(column: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE_SPACE,
          prefixes: tuple[int, ...] = (), lower: bool = True) -> Words:
    """Find and hash the words of every text of a string column.

    Nulls and texts without a word have no words; invalid UTF-8 is kept as
    the bytes it is.
    """
    data, offsets = string_buffers(column)
    is_word = ~separators
    found: list[tuple[np.ndarray, ...]] = []
    for low, high in _pieces(data, offsets, separators):
        part = data[low:high]
        if lower:
            part = _LOWER[part]
        inside = is_word[part]
        first = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        before[first] = False
        after = np.empty_like(inside)
        after[-1], after[:-1] = False, inside[1:]
        after[first[first > 0] - 1] = False
        start = np.flatnonzero(inside & ~before)
        end = np.flatnonzero(inside & ~after) + 1
        up, down = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        shift, base = down[start], sums[start]
        value = [mix((sums[np.minimum(start + k, end)] - base) * shift) for k in prefixes]
        found.append((start + low, end + low, mix((sums[end] - base) * shift), *value))
    if found:
        start, end, value, *rest = (np.concatenate(x) for x in zip(*found, strict=True))
    else:
        start = end = np.zeros(0, dtype=np.int64)
        value, rest = np.zeros(0, dtype=np.uint64), [np.zeros(0, dtype=np.uint64) for _ in prefixes]
    return Words(data, offsets, start, end, value, np.searchsorted(start, offsets), list(rest))
