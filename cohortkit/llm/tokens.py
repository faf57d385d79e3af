"""Token ids of whole texts, encoding every distinct word once per worker."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from cohortkit.llm.text import words

KNOWN_WORDS = 1_000_000
_loaded: dict[int, WordTokenizer] = {}


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions start[i] ... start[i] + length[i] - 1 for every i, in order."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - length), length)


class WordTokenizer:
    """Encodes texts word by word, for tokenizers that drop white space.

    Such a tokenizer's pieces never reach across white space, so a text's ids
    are those of its words one after another. Ids of words seen before come
    from a table of hashes; the table starts anew at KNOWN_WORDS entries, so
    its memory is bounded. ASCII case is folded, as the tokenizer itself does.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self._forget()

    @classmethod
    def shared(cls, definition: str) -> WordTokenizer:
        """The worker's tokenizer for a definition, with the words it knows."""
        key = hash(definition)
        if key not in _loaded:
            _loaded[key] = cls(definition)
        return _loaded[key]

    def _forget(self) -> None:
        self._hash = np.zeros(0, dtype=np.uint64)
        self._start = self._length = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        coded = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        length = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        start = len(self._ids) + np.cumsum(length) - length
        flat = np.fromiter((i for ids in coded for i in ids), dtype=np.uint32, count=length.sum())
        self._ids = np.concatenate((self._ids, flat))
        every = np.concatenate((self._hash, hashes))
        order = np.argsort(every, kind="stable")
        self._hash = every[order]
        self._start = np.concatenate((self._start, start))[order]
        self._length = np.concatenate((self._length, length))[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids begin."""
        found = words(column)
        distinct, first, where = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self._hash) + len(distinct) > KNOWN_WORDS:
            self._forget()
        new = ~np.isin(distinct, self._hash, assume_unique=True)
        if new.any():
            data = found.data.tobytes()
            at = first[new]
            self._learn(distinct[new], [
                data[a:b].decode("utf-8", "replace")
                for a, b in zip(found.start[at].tolist(), found.end[at].tolist(), strict=True)])
        place = np.searchsorted(self._hash, distinct)[where]
        length = self._length[place]
        ids = self._ids[ragged(self._start[place], length)]
        return ids, np.concatenate(([0], np.cumsum(length)))[found.bounds]
