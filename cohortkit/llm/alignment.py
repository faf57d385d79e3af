"""Alignment of two tokenizers over a corpus, with corpus-wide counts of linked tokens.

Both tokenizers cut a text into byte ranges. Where tokens of both end, a group ends; all
tokens of a group that come from different tokenizers are linked. A first pass counts, for
every pair of token ids, the documents that link it. The distinct pairs get a minimal
perfect hash, so their counts are one dense vector, summed over the tasks in a tree. A
second pass aligns the documents again and looks the counts up.

No token of either kind reaches from a visible character over a following space, so texts
are aligned in stretches cut there, and every distinct stretch once per worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.byte_pairs import BytePairs
from cohortkit.llm.perfect_hash import PerfectHash
from cohortkit.llm.store import saved
from cohortkit.llm.text import in_parts
from cohortkit.llm.tokens import ragged

PAIRS_AT_ONCE = 1 << 22  # pairs whose counts a worker holds; more take further passes
KNOWN_STRETCHES = 500_000
_CUT = re.compile(r"(?<=\S)(?= )")
_NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_loaded: dict[int, Aligner] = {}


@dataclass
class Aligned:
    """Tokens of a list of stretches: ids of both kinds, and of each token and group where it belongs."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    stretch: np.ndarray  # of each group
    broken: list[int]  # stretches whose tokens' bytes aren't those of the text; they have no groups

    def links(self, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every linked pair of ids (a * b_size + b) within a group, how often, and its stretch."""
        a_size = int(self.a.max(initial=0)) + 1
        a, a_times = np.unique(self.a_group * a_size + self.a, return_counts=True)
        b, b_times = np.unique(self.b_group * b_size + self.b, return_counts=True)
        group, a = a // a_size, a % a_size
        width = np.bincount(b // b_size, minlength=len(self.stretch))
        partner = ragged((np.cumsum(width) - width)[group], width[group])
        own = np.repeat(np.arange(len(a)), width[group])
        return a[own] * b_size + b[partner] % b_size, a_times[own] * b_times[partner], self.stretch[group[own]]

    def shown(self, n: int) -> list[str]:
        """The groups of each of ``n`` stretches as text."""
        group = np.concatenate((self.a_group * 2, self.b_group * 2 + 1))
        order = np.argsort(group, kind="stable")
        group, ids = group[order], np.concatenate((self.a, self.b))[order]
        last = np.append(group[1:] != group[:-1], True)[:len(group)]
        marks = np.array([",", "|", ";"])[np.where(last, 1 + group % 2, 0)].tolist()
        tokens = [f"{i}{mark}" for i, mark in zip(ids.tolist(), marks, strict=True)]
        ends = np.searchsorted(self.stretch[group // 2], np.arange(n + 1)).tolist()
        return ["".join(tokens[low:high])[:-1] for low, high in pairwise(ends)]


class Aligner:
    """A byte-level tokenizer (a) and a word-piece model with a leading space (b)."""

    def __init__(self, a_definition: str, b_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a = BytePairs(a_definition, special=False)
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = [self.a.token_bytes.get(i, b"") for i in range(max(self.a.token_bytes) + 1)]
        self.b_size = self.b.get_piece_size()
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b_size)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in pieces]
        self._a_length, self._b_length = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self._lead = len(self.b.encode("x"))

    @classmethod
    def shared(cls, files: Broadcast) -> Aligner:
        key = hash(files.value)
        if key not in _loaded:
            _loaded[key] = cls(*files.value)
        return _loaded[key]

    def align(self, stretches: list[str]) -> Aligned:
        """Cut the tokens of every stretch into groups."""
        a = self.a.encode(stretches)
        # The x keeps b from adding a space of its own.
        b = [np.array(ids[self._lead:], "<u4").tobytes()
             for ids in self.b.encode(["x" + s for s in stretches], num_threads=1)]
        broken = []
        for ids, table in ((a, self.a_bytes), (b, self.b_bytes)):
            def text(own: bytes, table: list[bytes] = table) -> bytes:
                return b"".join([table[i] for i in np.frombuffer(own, "<u4").tolist()])
            if text(b"".join(ids)) != "".join(stretches).encode():
                broken += [k for k, own in enumerate(ids) if text(own) != stretches[k].encode()]
        for k in broken:
            a[k] = b[k] = b""
        count = np.fromiter(map(len, a), np.int64, len(a)) // 4
        a, b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in (a, b))
        a_end, b_end = np.cumsum(self._a_length[a]), np.cumsum(self._b_length[b])
        a_last, b_last = np.isin(a_end, b_end), np.isin(b_end, a_end)
        return Aligned(a, b, np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last,
                       np.repeat(np.arange(len(count)), count)[a_last], broken)


def _stretches(text: str | None) -> list[str]:
    return _CUT.split(" " + text) if text else []


def _linked_pairs(files: Broadcast):
    """Per task: the pairs that its documents link, and in how many of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.shared(files)
        known: dict[str, bytes | None] = {}
        pairs = counts = np.zeros(0, dtype=np.int64)

        def out() -> Iterator[pa.RecordBatch]:
            for low in range(0, len(pairs), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array([x[low:low + (1 << 16)]], pa.list_(pa.int64()))
                                                  for x in (pairs, counts)], names=["pairs", "documents"])

        for part in in_parts(batches, column=0):
            texts = [set(_stretches(text)) for text in part.column(0).to_pylist()]
            if len(known) > KNOWN_STRETCHES:
                known = {}
            new = sorted(set().union(*texts) - known.keys())
            aligned = aligner.align(new)
            linked, _, where = aligned.links(aligner.b_size)
            data, ends = linked.tobytes(), (8 * np.searchsorted(where, np.arange(len(new) + 1))).tolist()
            known |= {s: data[low:high] for s, (low, high) in zip(new, pairwise(ends), strict=True)}
            known |= {new[k]: None for k in aligned.broken}
            found = [pairs]
            for stretches in texts:
                own = [known[s] for s in stretches]
                if None not in own:
                    found.append(np.unique(np.frombuffer(b"".join(own), np.int64)))
            weight = np.concatenate((counts, np.ones(sum(map(len, found[1:])), dtype=np.int64)))
            pairs, where = np.unique(np.concatenate(found), return_inverse=True)
            counts = np.bincount(where, weight, len(pairs)).astype(np.int64)
            if len(pairs) > PAIRS_AT_ONCE:
                yield from out()
                pairs = counts = np.zeros(0, dtype=np.int64)
        yield from out()
    return run


def _dense(hashed: Broadcast):
    """The counts that a task reads, as a vector in the order of the hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(hashed.value.keys), dtype=np.int64)
        for batch in batches:
            at = hashed.value(batch.column(0).flatten().to_numpy())
            np.add.at(vector, at[at >= 0], batch.column(1).flatten().to_numpy()[at >= 0])
        yield pa.RecordBatch.from_arrays([pa.array([vector.tobytes()], pa.binary())], names=["vector"])
    return run


def _looked_up(files: Broadcast, table: Broadcast, best: Broadcast):
    """Align again and add the counts of the pairs that the table holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.shared(files)
        hashed, counts = table.value
        known: dict[str, int] = {}
        shown: list[str] = []
        numbers = np.zeros((0, len(_NUMBERS)), dtype=np.int64)

        def learn(new: list[str]) -> np.ndarray:
            aligned = aligner.align(new)
            shown.extend(aligned.shown(len(new)))
            rows = np.zeros((len(new), len(_NUMBERS)), dtype=np.int64)
            for i, group in enumerate((aligned.a_group, aligned.b_group, np.arange(len(aligned.stretch)))):
                rows[:, i] = np.bincount(aligned.stretch[group], minlength=len(new))
            rows[aligned.broken, 0] = -1
            pairs, times, where = aligned.links(aligner.b_size)
            np.add.at(rows[:, 3], where, times)
            at = hashed(pairs)
            pairs, times, where, at = (x[at >= 0] for x in (pairs, times, where, at))
            np.add.at(rows[:, 4], where, times * (counts[at] == best.value[pairs // aligner.b_size]))
            np.add.at(rows[:, 5], where, times * counts[at])
            return rows

        for part in in_parts(batches):
            texts = [_stretches(text) for text in part.column(1).to_pylist()]
            if len(known) > KNOWN_STRETCHES:
                known, shown, numbers = {}, [], numbers[:0]
            new = sorted(set().union(*texts) - known.keys())
            known |= zip(new, range(len(known), len(known) + len(new)))
            numbers = np.concatenate((numbers, learn(new)))
            sums, groups = np.zeros((len(texts), len(_NUMBERS)), dtype=np.int64), []
            for i, stretches in enumerate(texts):
                at = [known[s] for s in stretches]
                own = numbers[at]
                whole = bool(at) and own[:, 0].min() >= 0
                groups.append(";".join([shown[k] for k in at]) if whole else "")
                if whole:
                    sums[i] = own.sum(axis=0)
            before = np.stack([part.column(i).to_numpy() for i in (2, 3)], axis=1)
            sums[:, 4:] += before
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *(pa.array(sums[:, i]) for i in (4, 5, 0, 1, 2, 3)),
                 pa.array(groups, pa.string())],
                names=["row", "text", "n_best", "count_sum", "n_a", "n_b", "n_groups", "n_links", "groups"])
    return run


def align_tokenizers(docs: DataFrame, a_file: str | None = None, b_file: str | None = None,
                     pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align the tokens of tokenizer a and b in every text of ``docs`` and count their links.

    Replaces ``text`` by groups (``a1,a2|b1;a3|b2,b3``: ids of a and b in the order of the
    text), n_a and n_b (tokens), n_groups, n_links (linked pairs of tokens), n_best (links
    that, of all links of their a id, the most documents hold; ties count) and count_sum
    (documents that hold a link, summed over the links). Other columns pass unchanged.

    Tokenizer b puts a space before a text, so a reads it with one too. Null and empty texts,
    and texts that a tokenizer doesn't keep byte by byte, have no tokens: all numbers are 0
    and groups is empty. Repeated rows count as documents of their own. An empty table gives
    no rows. By default a is byte_bpe_50k.json and b piece_bpe_32k.model in the folder
    TOKENIZER_DIR. A worker holds the counts of ``pairs_at_once`` pairs; more distinct pairs
    take another pass over the documents each time. b must keep white space and have no piece with a space after another
    character.
    """
    spark = docs.sparkSession
    with open(a_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        a_definition = file.read()
    with open(b_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        b_model = file.read()
    send = spark.sparkContext.broadcast
    files = send((a_definition, b_model))
    aligner = Aligner(a_definition, b_model)

    text = F.col("text").cast("string").alias("text")
    counted = saved(docs.select(text).mapInArrow(_linked_pairs(files), "pairs array<long>, documents array<long>"),
                    "pair-counts")
    pairs = saved(counted.select(F.explode("pairs").alias("pair")).distinct(), "pairs")
    passes = max(1, -(-pairs.count() // pairs_at_once))
    tables, best = [], np.zeros(len(aligner.a_bytes), dtype=np.int64)
    for i in range(passes):
        own = pairs.filter(F.pmod(F.xxhash64("pair"), F.lit(passes)) == i).toArrow()
        hashed = PerfectHash(own.column(0).to_numpy())
        vectors = counted.mapInArrow(_dense(send(hashed)), "vector binary").rdd.map(
            lambda row: np.frombuffer(row.vector, np.int64))
        counts = vectors.treeReduce(np.add, depth=4) if len(hashed.keys) else np.zeros(0, dtype=np.int64)
        np.maximum.at(best, hashed.keys // aligner.b_size, counts)
        tables.append(send((hashed, counts)))

    names = [c for c in docs.columns if c not in ("text", "groups", *_NUMBERS)]
    row = F.struct(F.lit(0), *(f"`{c}`" for c in names)).alias("row")
    zero = F.lit(0).cast("long")
    rows = docs.select(row, text, zero.alias("n_best"), zero.alias("count_sum"))
    highest = send(best)
    schema = (f"row {rows.select('row').schema['row'].dataType.simpleString()}, text string, n_best long, "
              "count_sum long, n_a long, n_b long, n_groups long, n_links long, groups string")
    for i, table in enumerate(tables):
        if i:
            rows = saved(rows.select("row", "text", "n_best", "count_sum"), "aligned")
        rows = rows.mapInArrow(_looked_up(files, table, highest), schema)
    return rows.select(*(F.col("row")[c].alias(c) for c in names), *_NUMBERS, "groups")
