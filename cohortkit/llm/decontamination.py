"""Documents that contain benchmark items, found by latent semantic retrieval.

Passages of all documents and the items share a latent space (a distributed
randomised SVD of TF-IDF). Passages near an item in that space are candidates;
a candidate is confirmed when the longest common subsequence of its
surroundings and the item covers most of the item, or somewhat less and also
the item's answer, so reworded copies count and shared phrases don't. Items that
stand in a text word for word are found by the hashes of their word sequences,
whatever their length and however common their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.latent import LatentSpace, fit_latent_space, unit
from cohortkit.llm.text import Words, byte_set, in_parts, mix, words
from cohortkit.llm.tokens import ragged

TERM_BITS, AXES = 13, 48
COMMON = 0.004  # words at least this frequent say nothing about a passage
PASSAGE, STRIDE = 16, 8
ITEMS_AT_ONCE = 5_000
LEAD = 4  # words by which a sequence is looked up
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_APART = ~(byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)))
SCHEMA = "doc_id long, item_id long, common double, first_word long, last_word long"


def _terms(found: Words) -> np.ndarray:
    return (found.hash >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = words(column, _APART)
    inner = np.arange(0, len(found.hash), PASSAGE)
    return np.union1d(found.bounds, inner), _terms(found)[:, None]


def _windows(bounds: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of overlapping passages; the last one ends with its text."""
    n = np.diff(bounds)
    count = np.where(n > 0, np.maximum(0, -(-(n - PASSAGE) // stride)) + 1, 0)
    text = np.repeat(np.arange(len(n)), count)
    start = bounds[text] + ragged(np.zeros(len(n), dtype=np.int64), count) * stride
    start = np.minimum(start, np.maximum(bounds[text], bounds[text + 1] - PASSAGE))
    return start, np.minimum(start + PASSAGE, bounds[text + 1])


def _vectors(space: LatentSpace, term: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros((len(start), space.axes.shape[1]), dtype=np.float32)
    for k in range(PASSAGE):
        inside = start + k < end
        total[inside] += space.axes[term[start[inside] + k]]
    return unit(total)


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a machine word of item words at a time."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if mask := masks.get(word):
            hit = row & mask
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


class _Sequences:
    """Sequences of words, found wherever a text repeats them whole."""

    def __init__(self, sequences: list[np.ndarray]) -> None:
        self.length = np.array([len(s) for s in sequences], dtype=np.int64)
        code = [self._sums(s)[-1] for s in sequences]
        lead = [self._sums(s[:LEAD])[-1] for s in sequences]
        self.order = np.lexsort((lead, np.minimum(self.length, LEAD)))
        self.code, self.lead = (np.array(x, dtype=np.uint64)[self.order] for x in (code, lead))
        self.short = np.minimum(self.length, LEAD)[self.order]

    @staticmethod
    def _sums(words: np.ndarray) -> np.ndarray:
        powers = np.full(len(words) + 1, _STEP, dtype=np.uint64)
        powers[0] = 1
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(powers)[:-1],
                                                                 dtype=np.uint64)))

    def find(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all places, and the sequence that stands there; ``ends`` is where each word's text ends."""
        sums, back = self._sums(words), np.full(len(words) + 1, _BACK, dtype=np.uint64)
        back[0] = 1
        back = np.multiply.accumulate(back)
        places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in range(1, LEAD + 1):
            low, high = np.searchsorted(self.short, (size, size + 1))
            n = len(words) - size + 1
            if low == high or n < 1:
                continue
            lead = (sums[size:] - sums[:n]) * back[:n]
            first = np.searchsorted(self.lead[low:high], lead, side="left")
            count = np.searchsorted(self.lead[low:high], lead, side="right") - first
            start = np.repeat(np.arange(n), count)
            item = low + ragged(first, count)
            end = start + self.length[self.order[item]]
            inside = end <= ends[start]
            start, item, end = start[inside], item[inside], end[inside]
            same = (sums[end] - sums[start]) * back[start] == self.code[item]
            places.append(start[same])
            found.append(self.order[item[same]])
        return np.concatenate(places), np.concatenate(found)


class _Items:
    """Benchmark items as words, latent vectors and a mark of their vocabulary."""

    def __init__(self, space: LatentSpace, ids: list, texts: pa.Array, answers: pa.Array) -> None:
        found, answer = words(texts, _APART), words(answers, _APART)
        start, end = _windows(found.bounds, 2)
        self.ids = ids
        of_window = np.searchsorted(found.bounds, start, side="right") - 1
        self.filled, self.first_window = np.unique(of_window, return_index=True)
        self.vectors = _vectors(space, _terms(found), start, end)
        self.words = np.split(found.hash, found.bounds[1:-1])
        self.length = np.diff(found.bounds)
        self.sequences = _Sequences([self.words[i] for i in self.filled])
        self.pairs = np.zeros(1 << 22, dtype=bool)  # marks of (item, word) pairs
        self.pairs[self.pair(found.row, found.hash)] = True
        self.answers = np.split(answer.hash, answer.bounds[1:-1])
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[found.hash >> np.uint64(44)] = True

    @staticmethod
    def pair(item: np.ndarray, word: np.ndarray) -> np.ndarray:
        return mix(word + item.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def near(self, vectors: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray,
             near: float, shared: float) -> tuple[np.ndarray, np.ndarray]:
        """Passages and items that are close in the space and share enough words."""
        likeness = np.maximum.reduceat(vectors @ self.vectors.T, self.first_window, axis=1)
        passage, item = np.nonzero(likeness >= near)
        item = self.filled[item]
        common = np.zeros(len(item), dtype=np.int64)
        for k in range(PASSAGE):
            at = start[passage] + k
            inside = at < end[passage]
            common[inside] += self.pairs[self.pair(item[inside], text[at[inside]])]
        enough = common >= shared * np.minimum(end - start, PASSAGE)[passage].clip(None, self.length[item])
        return passage[enough], item[enough]


def _search(space: LatentSpace, items: _Items, near: float, covered: float, reworded: float):
    def hits(doc_id: int | None, text: np.ndarray, best: dict[int, tuple], at: np.ndarray,
             close: list[np.ndarray]):
        for start, candidates in zip(at.tolist(), close, strict=True):
            for item in candidates.tolist():
                own = items.words[item]
                low, high = max(0, start - len(own)), start + PASSAGE + len(own)
                if item in best and best[item][0] == 1:
                    continue
                around = text[low:high]
                share = common_words(own, around) / len(own)
                answer = items.answers[item]
                if share >= covered or share >= reworded and len(answer) and common_words(
                        answer, around) >= 0.8 * len(answer):
                    best[item] = max(best.get(item, (0,)), (share, low, min(high, len(text)) - 1))
        return [(doc_id, items.ids[item], *found) for item, found in sorted(best.items())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for part in in_parts([batch], most=1 << 21) if len(items.filled) else ():
                found = words(part.column(1), _APART)
                term, ids = _terms(found), part.column(0).to_pylist()
                weight = space.idf[term] ** 2
                sums = np.concatenate(([0], np.cumsum(weight)))
                known = np.concatenate(([0], np.cumsum(
                    weight * items.known[found.hash >> np.uint64(44)])))
                start, end = _windows(found.bounds, STRIDE)
                # A passage of an item has most of its weight in words that items use.
                able = (known[end] - known[start] >= reworded * (sums[end] - sums[start])) & (
                    known[end] > known[start])
                start, end = start[able], end[able]
                close: dict[int, list] = {}
                for first in range(0, len(start), 4096):
                    own = slice(first, first + 4096)
                    vectors = _vectors(space, term, start[own], end[own])
                    row, item = items.near(vectors, found.hash, start[own], end[own], near, reworded)
                    for k, group in zip(*_groups(row, item), strict=True):
                        text = int(np.searchsorted(found.bounds, start[first + k], side="right")) - 1
                        close.setdefault(text, []).append((start[first + k], group))
                whole: dict[int, dict] = {}
                text_of = found.row
                for start, item in zip(*items.sequences.find(found.hash, found.bounds[1:][text_of]), strict=True):
                    text, item = int(text_of[start]), int(items.filled[item])
                    first = int(start - found.bounds[text])
                    whole.setdefault(text, {}).setdefault(item, (1.0, first, first + int(items.length[item]) - 1))
                for text in sorted(close.keys() | whole.keys()):
                    windows = close.get(text, [])
                    begin = found.bounds[text]
                    out += hits(ids[text], found.hash[begin:found.bounds[text + 1]], whole.get(text, {}),
                                np.array([w[0] for w in windows]) - begin, [w[1] for w in windows])
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "item_id", "common", "first_word", "last_word"), x, strict=True))
                 for x in out],
                schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()),
                                  ("common", pa.float64()), ("first_word", pa.int64()),
                                  ("last_word", pa.int64())]))
    return run


def _groups(row: np.ndarray, column: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    distinct, first = np.unique(row, return_index=True)
    return distinct.tolist(), np.split(column, first[1:]) if len(first) else []


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, answer: str | None = None,
                         near: float = 0.35, covered: float = 0.7, reworded: float = 0.5
                         ) -> DataFrame:
    """Benchmark items that occur in documents, exactly or reworded.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text, and optionally
    a column of answers; without one the last sentence of an item is its answer.
    Returns doc_id, item_id, common (share of the item's words in the longest
    common subsequence), first_word and last_word of the searched surroundings,
    one row per input row and item found. A candidate passage has a cosine of
    at least ``near`` with a part of the item; it counts if ``common`` reaches
    ``covered``, or ``reworded`` with the answer present.

    An item that a text repeats word for word is always found. Texts and items without
    words match nothing; rows with null ids are searched too and keep the null; repeated
    rows repeat their findings; empty tables give no rows. Items are sent to the
    tasks in blocks of about ITEMS_AT_ONCE, each with a pass of its own, so what is
    broadcast has a bound.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"))
    last = F.regexp_extract("text", r"([^.?!\n]*[.?!\s]*)$", 1)
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text"),
                             F.lower(F.col(answer) if answer else last).alias("answer"))
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    if not blocks:
        return docs.sparkSession.createDataFrame([], SCHEMA)
    space = fit_latent_space(rows.select("text"), _passages, 1 << TERM_BITS, AXES,
                             COMMON)
    found = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast((space, _Items(
            space, own["item_id"].to_pylist(), own["text"].combine_chunks(),
            own["answer"].combine_chunks())))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            return _search(*shared.value, near, covered, reworded)(batches)

        found.append(rows.mapInArrow(run, SCHEMA))
    return reduce(DataFrame.unionByName, found)
