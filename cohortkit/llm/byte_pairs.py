"""Byte-pair encoding of whole texts, and decoding.

A text is cut into pieces that merges never cross, and every distinct piece is merged
once per worker. Within a piece a segment tree holds the rank of each pair of neighbours;
its root names the leftmost pair of the lowest rank. A merge updates three leaves and the
nodes above them, so a piece of n bytes takes n log n steps, however long it is. Short
pieces, which are nearly all, go through their trees side by side in NumPy arrays.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cohortkit.llm.text import in_parts

KNOWN_PIECES = 400_000
SIDE_BY_SIDE = 64  # bytes of the longest pieces that are merged in arrays
_NEVER = 1 << 62
_SPACE = r"\p{White_Space}"
_PIECE = regex.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                       rf"|{_SPACE}+(?!\P{{White_Space}})|{_SPACE}+")
# Alphabets whose letters and digits are the same in all versions of Unicode since 3.2.
_UNSETTLED = regex.compile(r"[^\u0000-\u0513\u2010-\u2027\u2030-\u205e\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")
_loaded: dict[str, BytePairs] = {}


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_all(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbours, the lowest rank first and of equals the leftmost, until none can be.

    ``merges`` maps a pair of symbols to its rank and the symbol that it becomes.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    width = 1 << (n - 1).bit_length()
    tree = [_NEVER] * (2 * width)

    def key(i: int, j: int) -> int:
        found = merges.get((symbols[i], symbols[j]))
        return _NEVER if found is None else found[0] * width + i

    for i in range(n - 1):
        tree[width + i] = key(i, i + 1)
    for k in range(width - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def put(i: int, value: int) -> None:
        k = width + i
        tree[k] = value
        while k := k >> 1:
            lower = min(tree[2 * k], tree[2 * k + 1])
            if tree[k] == lower:
                break
            tree[k] = lower

    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while tree[1] < _NEVER:
        left = tree[1] % width
        right = after[left]
        symbols[left] = merges[symbols[left], symbols[right]][1]
        symbols[right] = -1
        put(right, _NEVER)
        after[left] = following = after[right]
        if following < n:
            before[following] = left
            put(left, key(left, following))
        else:
            put(left, _NEVER)
        if before[left] >= 0:
            put(before[left], key(before[left], left))
    return [s for s in symbols if s >= 0]


class Merges:
    """The merges of a vocabulary, for single pieces (``ranks``) and for many at once."""

    def __init__(self, ranks: dict[tuple[int, int], tuple[int, int]]) -> None:
        self.ranks = ranks
        pairs = np.array([(a << 32 | b, rank, made) for (a, b), (rank, made) in ranks.items()] or
                         np.zeros((0, 3)), dtype=np.int64)
        pairs = pairs[pairs[:, 0].argsort()]
        self._pairs = np.append(pairs[:, 0], _NEVER)
        self._rank = np.append(pairs[:, 1], -1)
        self._made = np.zeros(len(pairs) and pairs[:, 1].max() + 1, dtype=np.int64)
        self._made[pairs[:, 1]] = pairs[:, 2]

    def _keys(self, a: np.ndarray, b: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        pair = a << 32 | b  # negative where there is no neighbour
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._rank[at] * width + place, _NEVER)

    def side_by_side(self, pieces: np.ndarray, length: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """``merge_all`` for pieces of up to ``width`` symbols (a power of two), one tree per row.

        Takes and returns the symbols of all pieces, one after another, and their numbers.
        """
        n = len(length)
        symbols = np.full((n, width + 1), -1, dtype=np.int64)  # the last column stays empty
        symbols[np.arange(width + 1) < length[:, None]] = pieces
        tree = np.full((n, 2 * width), _NEVER, dtype=np.int64)
        place = np.arange(width)
        tree[:, width:] = self._keys(symbols[:, :-1], symbols[:, 1:], place, width)
        for k in range(width.bit_length() - 2, -1, -1):
            lower = tree[:, 2 << k:4 << k]
            tree[:, 1 << k:2 << k] = np.minimum(lower[:, ::2], lower[:, 1::2])
        after = np.minimum(np.arange(1, width + 2), width) + np.zeros((n, 1), dtype=np.int64)
        before = np.arange(-1, width) + np.zeros((n, 1), dtype=np.int64)
        row = np.arange(n)
        while len(row := row[tree[row, 1] < _NEVER]):
            left, rank = tree[row, 1] % width, tree[row, 1] // width
            right = after[row, left]
            following, earlier = after[row, right], before[row, left]
            symbols[row, left], symbols[row, right] = self._made[rank], -1
            after[row, left], before[row, following] = following, left
            tree[row, width + right] = _NEVER
            tree[row, width + left] = self._keys(symbols[row, left], symbols[row, following], left, width)
            has = earlier >= 0
            tree[row[has], width + earlier[has]] = self._keys(
                symbols[row[has], earlier[has]], symbols[row[has], left[has]], earlier[has], width)
            rows = np.concatenate((row, row, row[has]))
            node = width + np.concatenate((left, right, earlier[has]))
            while node[0] > 1:
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        kept = symbols >= 0
        return symbols[kept], kept.sum(axis=1)


class BytePairs:
    """A byte-level vocabulary, with the ids of the pieces seen so far.

    Without ``special``, the strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        byte_of = byte_symbols()
        merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            merges[vocabulary[a], vocabulary[b]] = rank, vocabulary[a + b]
        self.merges = Merges(merges)
        self.first = np.zeros(256, dtype=np.int64)
        for symbol, byte in byte_of.items():
            self.first[byte] = vocabulary[symbol]
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.token_bytes |= {x["id"]: x["content"].encode() for x in spec["added_tokens"]}
        self.special = {x["content"]: np.uint32(x["id"]).tobytes() for x in spec["added_tokens"] if special}
        self._special = regex.compile("|".join(
            map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._splitter = Tokenizer.from_str(definition).pre_tokenizer
        self._known = dict(self.special)

    @classmethod
    def shared(cls, definition: str) -> BytePairs:
        """The worker's vocabulary for a definition, with the pieces it knows."""
        if definition not in _loaded:
            _loaded[definition] = cls(definition)
        return _loaded[definition]

    def _pieces(self, text: str) -> list[str]:
        if self.special and self._special.search(text):
            pieces, at = [], 0
            for found in self._special.finditer(text):
                pieces += [*self._pieces(text[at:found.start()]), found[0]]
                at = found.end()
            return pieces + self._pieces(text[at:])
        if _UNSETTLED.search(text):  # letters of later Unicode versions: as the vocabulary's library has them
            return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]
        return _PIECE.findall(text)

    def _learn(self, pieces: list[str]) -> None:
        coded = [piece.encode() for piece in pieces]
        for piece, raw in zip(pieces, coded, strict=True):
            if len(raw) > SIDE_BY_SIDE:
                merged = merge_all(self.first[np.frombuffer(raw, np.uint8)].tolist(), self.merges.ranks)
                self._known[piece] = np.array(merged, "<u4").tobytes()
        length = np.fromiter(map(len, coded), np.int64, len(coded))
        width = 2
        while width <= SIDE_BY_SIDE:
            own = np.flatnonzero((length <= width) & (length > (width // 2 if width > 2 else 0))).tolist()
            data = np.frombuffer(b"".join([coded[i] for i in own]), np.uint8)
            merged, counts = self.merges.side_by_side(self.first[data], length[own], width)
            ids, ends = merged.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
            self._known |= {pieces[i]: ids[low:high]
                            for i, low, high in zip(own, [0, *ends], ends, strict=False)}
            width *= 2

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._known) > KNOWN_PIECES:
            self._known = dict(self.special)
        cut = [self._pieces(text) for text in texts]
        self._learn(sorted(set().union(*cut) - self._known.keys()))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; unknown ids are left out, broken characters become U+FFFD."""
        return b"".join([self.token_bytes.get(i, b"") for i in ids]).decode("utf-8", "replace")


def _definition(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, to every row (array of int).

    The strings of special tokens stand for these tokens, no others are added. A null or
    empty text has no ids; equal texts have equal ids; an empty table stays empty. Columns
    other than ``text`` pass unchanged, but for one named ids, which is replaced.
    ``tokenizer_file`` defines a byte-level vocabulary with its merges, by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))
    rest = [c for c in docs.columns if c not in ("text", "ids")]
    rows = docs.select(F.struct(F.lit(0), *(f"`{c}`" for c in rest)).alias("row"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = BytePairs.shared(shared.value)
        for part in in_parts(batches):
            coded = vocabulary.encode([text or "" for text in part.column(1).to_pylist()])
            ends = np.cumsum([0, *map(len, coded)]) // 4
            ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(coded), "<i4"))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], names=["row", "text", "ids"])

    coded = rows.mapInArrow(run, StructType([*rows.schema, StructField("ids", ArrayType(IntegerType()))]))
    return coded.select(*(F.col("row")[c].alias(c) for c in rest), "text", "ids")


def decode_ids(rows: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the token ids in ``ids``, to every row.

    Special tokens give their strings. Null or empty ids give an empty text and unknown ids
    nothing; other columns pass unchanged, but for one named decoded, which is replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))
    rest = [c for c in rows.columns if c not in ("ids", "decoded")]
    packed = rows.select(F.struct(F.lit(0), *(f"`{c}`" for c in rest)).alias("row"), F.col("ids").cast("array<int>").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = BytePairs.shared(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                length = pc.fill_null(pc.list_value_length(part.column(1)), 0).to_numpy(zero_copy_only=False)
                ends = np.cumsum(np.append(0, length)).tolist()
                ids = pc.fill_null(part.column(1).flatten(), -1).to_numpy().tolist()
                texts = [vocabulary.decode(ids[low:high]) for low, high in pairwise(ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=["row", "ids", "decoded"])

    decoded = packed.mapInArrow(run, StructType([*packed.schema, StructField("decoded", StringType())]))
    return decoded.select(*(F.col("row")[c].alias(c) for c in rest), "ids", "decoded")
