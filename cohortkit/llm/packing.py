"""Packing of tokenized examples into training sequences.

A sequence has room for a number of tokens, of segments and of loss-bearing
tokens at once, so this is vector bin packing. The dot-product heuristic fills
one sequence at a time: of all waiting pieces that fit, it takes the one whose
demands point most in the direction of the room that is left. Every task packs
the rows of its own partition as they stream by, with a bounded number of
pieces waiting, so nothing is shuffled and no source or group can outgrow a
task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tokens import WordTokenizer

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long")
WAITING = 1024


class Packer:
    """Fills sequences from waiting pieces (document, start, ids, prompt tokens left)."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int, shortest_cut: int,
                 first_sequence: int) -> None:
        self.room = np.array([tokens, segments, loss_tokens], dtype=float)
        self.tokens, self.loss_tokens, self.shortest_cut = tokens, loss_tokens, shortest_cut
        self.sequence = first_sequence
        self.pieces: list[tuple] = []
        self.need = np.zeros((0, 3))  # of the pieces: tokens, segments, loss-bearing tokens
        self.new: list[tuple] = []  # the same of those that came since
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, prompt: int) -> None:
        """Cut an example that fills sequences of its own; the rest waits."""
        at = 0
        while True:
            most = min(self.tokens, max(0, prompt - at) + self.loss_tokens)
            part = ids[at:at + most]
            piece = (doc_id, at, part, max(0, min(prompt - at, len(part))), len(ids))
            at += most
            if at >= len(ids):
                break
            if len(part) < self.tokens:
                self._wait([piece])
            else:
                self._place([piece])
        self._wait([piece])

    def _wait(self, pieces: list[tuple]) -> None:
        self.pieces += pieces
        self.new += [(len(p[2]), 1, len(p[2]) - p[3]) for p in pieces]

    def _place(self, chosen: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, _, total in chosen:
            self.done.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total,
                              self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    @staticmethod
    def _cut(piece: tuple, at: int) -> tuple[tuple, tuple]:
        doc_id, start, ids, prompt, total = piece
        return ((doc_id, start, ids[:at], min(prompt, at), total),
                (doc_id, start + at, ids[at:], max(0, prompt - at), total))

    def _fill(self, tokens: int, shortest_cut: int) -> None:
        """Fill one sequence of at most ``tokens`` tokens."""
        left = self.room.copy()
        left[0] = tokens
        need, chosen = self.need, []
        share = need / self.room
        fits = np.ones(len(need), dtype=bool)
        while left[0] and left[1]:
            fits &= (need[:, 0] <= left[0]) & (need[:, 2] <= left[2])
            pull = np.where(fits, share @ (left / self.room), -1.0)
            best = int(pull.argmax())
            if not fits[best]:
                break
            fits[best] = False
            left -= need[best]
            chosen.append(best)
        found = [self.pieces[i] for i in chosen]
        gap = int(min(left[0], left[2]))
        rest = None
        if gap >= shortest_cut and left[1]:
            need[chosen, 0] = 0
            longest = int(need[:, 0].argmax())
            if need[longest, 0] > gap:
                chosen.append(longest)
                head, rest = self._cut(self.pieces[longest], gap)
                found.append(head)
        self.need = np.delete(need, chosen, axis=0)
        for i in sorted(chosen, reverse=True):
            del self.pieces[i]
        if rest:
            self._wait([rest])
        self._place(found)

    def settle(self, last: bool = False) -> Iterator[tuple]:
        """Finished pieces; with ``last``, those of all that still waits too."""
        keep = 0 if last else WAITING // 2
        if last or len(self.pieces) > WAITING:
            while len(self.pieces) > keep:
                self.need = np.concatenate((self.need, np.reshape(self.new, (-1, 3))))
                self.new = []
                total = int(self.need[:, 0].sum())
                if total >= self.tokens:
                    self._fill(self.tokens, self.shortest_cut)
                else:  # what is left over makes full sequences of shorter standard lengths
                    self._fill(1 << (total.bit_length() - 1), 1)
        yield from self.done
        self.done = []


def pack(docs: DataFrame, tokenizer_file: str | None = None, tokens: int = 4096,
         segments: int = 256, loss_tokens: int | None = None, prompt: str | None = None,
         end_id: int = 2, shortest_cut: int = 32) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``tokens`` tokens.

    ``end_id`` closes every example. ``prompt`` names a column whose tokens come
    first and bear no loss, as in instruction data. Returns one row per piece:
    doc_id, start (its first token within the example), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset within
    the sequence. An example is cut when it exceeds a limit or when its head
    fills a gap of at least ``shortest_cut`` tokens. Each task closes with
    sequences whose lengths are powers of two, which need no padding.

    A null or empty text is its end token alone; repeated rows are packed each;
    a null id stays null; an empty table gives no pieces. Sequence ids are
    distinct, not consecutive. ``tokenizer_file`` is a word tokenizer that drops
    white space, by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    before = F.col(prompt).cast("string") if prompt else F.lit("")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), before.alias("p"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer.shared(definition.value)
        packer = Packer(tokens, segments, loss_tokens or tokens, shortest_cut,
                        TaskContext.get().partitionId() << 36)
        end = np.array([end_id], dtype=np.uint32)
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]

        def out(last: bool = False) -> Iterator[pa.RecordBatch]:
            if done := list(packer.settle(last)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*done, strict=True), kinds,
                                                          strict=True)], names=names)

        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                ids, at = encoder.encode(part.column(1))
                first, first_at = encoder.encode(part.column(2))
                for i, doc_id in enumerate(part.column(0).to_pylist()):
                    lead = first[first_at[i]:first_at[i + 1]]
                    packer.add(doc_id, np.concatenate((lead, ids[at[i]:at[i + 1]], end)), len(lead))
                yield from out()
        yield from out(last=True)

    return rows.mapInArrow(run, SCHEMA)
