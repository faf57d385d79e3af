"""License texts, notices and mentions in texts, matched by templates with markup.

A template is the whole published wording of a license or notice, or a short mention. ``[[...]]`` marks words that may be left
out, ``{{n}}`` stands for up to n words of any kind, such as a holder's name, and
everything else is mandatory and must match word for word. Templates compile
to automata over words; a text is run only from words that can start one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.license_texts import MENTIONS, TEXTS
from cohortkit.llm.text import in_parts

#: Short names of licenses: wherever these words stand, the license is named.
PHRASES = {
    "mit": ["mit license"],
    "apache": ["apache license"],
    "gpl": ["general public license"],
}
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_QUOTES = re.compile(rb"\xe2\x80[\x98-\x9f]")
_ANY = b""
SCHEMA = ("doc_id long, n_words long, matches array<struct<label:string,named:boolean,"
          "whole:boolean,first_word:long,n_words:long>>")


class Automaton:
    """Word automaton of one template: states, moves by word and skips."""

    def __init__(self, template: str) -> None:
        self.moves: list[dict[bytes, int]] = [{}]
        self.skips: dict[int, set[int]] = defaultdict(set)
        self.words = 0
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
            here = len(self.moves) - 1
            if part == "[[":
                opened.append(here)
            elif part == "]]":
                self.skips[opened.pop()].add(here)
            elif part.startswith("{{"):
                n = int(part[2:-2])
                for k in range(n):
                    self._step(_ANY)
                    self.skips[here + k].add(here + n)
            else:
                self._step(part.lower().encode())
                self.words += not opened
        self.starts = {word for state in self._reach({0}) for word in self.moves[state]}

    def _step(self, word: bytes) -> None:
        self.moves[-1][word] = len(self.moves)
        self.moves.append({})

    def _reach(self, states: set[int]) -> set[int]:
        waiting, reached = list(states), set(states)
        while waiting:
            for state in self.skips.get(waiting.pop(), ()):
                if state not in reached:
                    reached.add(state)
                    waiting.append(state)
        return reached

    def longest(self, words: list[bytes], start: int) -> int:
        """Words of the longest match from ``start``, or 0."""
        states, best, last = self._reach({0}), 0, len(self.moves) - 1
        for n, word in enumerate(words[start:start + last], 1):
            states = self._reach({self.moves[s][w] for s in states for w in (word, _ANY)
                                  if w in self.moves[s]})
            if not states:
                break
            if last in states:
                best = n
        return best


def compiled(phrases: dict[str, list[str]], mentions: dict[str, list[str]], texts: dict[str, list[str]]
             ) -> dict[bytes, list[tuple[dict, Automaton]]]:
    """Automata, with what a match of each says, by the words that can start them."""
    by_word = defaultdict(list)
    for named, whole, group in ((True, False, phrases), (False, False, mentions), (False, True, texts)):
        for label, wordings in group.items():
            for wording in wordings:
                automaton = Automaton(wording)
                for word in automaton.starts:
                    by_word[word].append(({"label": label, "named": named, "whole": whole}, automaton))
    return dict(by_word)


def scan(text: bytes, by_word: dict) -> tuple[int, list[dict]]:
    """Number of words of a text, and every place where an automaton accepts.

    Typographic quotes on words count for names, but not within notices and texts.
    """
    words = _WORD.findall(text.lower())
    bare = [_QUOTES.sub(b"", word) for word in words] if _QUOTES.search(text) else words
    found = []
    for start in [i for i, word in enumerate(bare) if word in by_word]:
        for says, automaton in by_word[bare[start]]:
            if n := automaton.longest(words if says["named"] else bare, start):
                found.append(says | {"first_word": start, "n_words": n})
    return len(words), found


def scan_licenses(docs: DataFrame, phrases: dict[str, list[str]] | None = None,
                  mentions: dict[str, list[str]] | None = None,
                  texts: dict[str, list[str]] | None = None) -> DataFrame:
    """Find license names, mentions and whole texts in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, n_words and matches, one entry per place: label, named (no
    more than a name), whole (a whole text or standard notice), first_word and n_words. Letters A-Z are
    lower-cased; words are runs of digits, letters and non-ASCII characters.
    Null and empty texts have no words and no matches; repeated rows repeat their
    result, null ids stay, an empty table gives an empty result.
    """
    by_word = compiled(PHRASES if phrases is None else phrases,
                       MENTIONS if mentions is None else mentions, TEXTS if texts is None else texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            results = [scan(text or b"", by_word)
                       for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in results], pa.int64()),
                 pa.array([r[1] for r in results], pa.list_(pa.struct(
                     [("label", pa.string()), ("named", pa.bool_()), ("whole", pa.bool_()),
                      ("first_word", pa.int64()), ("n_words", pa.int64())])))], names=["doc_id", "n_words", "matches"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, SCHEMA)
