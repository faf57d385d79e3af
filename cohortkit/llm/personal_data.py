"""Personal data in texts: fixed formats and a linear-chain conditional random field.

E-mail addresses, IP addresses, card numbers and international phone numbers in
their usual formats are found by pattern. A conditional random field over word
shapes, trained from a small labelled table, reads the words around digits, @ signs
and spellings such as (at), and adds what the formats miss, such as local phone numbers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.personal_examples import EXAMPLES
from cohortkit.llm.text import in_parts, words

KINDS = ("email", "ip", "card", "phone")
LABELS = ["", *(f"{part}{kind}" for kind in KINDS for part in "BI")]
FEATURES = 1 << 13
REACH, STRETCH, CELLS = 2, 4096, 64_000
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AT = re.compile(r"[(\[{<] ?(at|@) ?[)\]}>]", re.I)
_DOT = re.compile(r"[(\[{<] ?(dot|\.) ?[)\]}>]", re.I)
_SIGN = re.compile(rb"[(\[{<] ?(at|dot) ?[)\]}>]", re.I)
_SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def by_format(text: str) -> list[tuple[str, int, int]]:
    """Spans in the fixed formats, by kind and start; leftmost ones win within a kind."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _shape(word: str) -> str:
    word = _DOT.sub("(dot)", _AT.sub("(at)", word))
    if re.search(r"\w\(at\)\w[\w-]*(\.|\(dot\))\w", word):
        return "a(at)a.a"
    short = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[^\x00-\x7F]+", "u", word[:40])))
    return re.sub("[0-9]", "9", short).strip(".,;:!?%*#$&\"'")


def _features(sequence: list[str]) -> list[list[int]]:
    shapes = ["^", *map(_shape, sequence), "$"]
    lower = ["^", *(w.lower().strip(".,;:!?") for w in sequence), "$"]
    out = []
    for i, word in enumerate(sequence, 1):
        digits = sum(c.isdigit() for c in word)
        names = [f"s{shapes[i]}", f"p{shapes[i - 1]}", f"n{shapes[i + 1]}",
                 f"c{re.sub('9+', '9', shapes[i])}", f"d{min(digits, 17)}{'@' in word}",
                 f"t{re.sub('9+', '9', shapes[i - 1])} {re.sub('9+', '9', shapes[i])}",
                 f"l{lower[i - 1] if lower[i - 1].isalpha() else ''}",
                 f"w{lower[i] if lower[i].isalpha() else ''}"]
        out.append([zlib.crc32(x.encode()) % FEATURES for x in names])
    return out


class Tagger:
    """Linear-chain conditional random field with hashed features."""

    def __init__(self) -> None:
        self.weight = np.zeros((FEATURES, len(LABELS)))
        self.move = np.zeros((len(LABELS), len(LABELS)))
        for k, label in enumerate(LABELS):  # the inside of a kind follows only that kind
            if label.startswith("I"):
                self.move[:, k] = -1e4
                self.move[[k - 1, k], k] = 0
        self.begin = np.where([x.startswith("I") for x in LABELS], -1e4, 0.0)

    def _emissions(self, features: list[list[int]]) -> np.ndarray:
        return self.weight[np.array(features)].sum(axis=1)

    def fit(self, examples: list[tuple[list[str], list[int]]], rounds: int = 60) -> Tagger:
        """Maximise the conditional likelihood, sequence by sequence, with AdaGrad."""
        coded = [(_features(w), np.array(y)) for w, y in examples]
        seen, seen_move = np.full_like(self.weight, 1e-6), np.full_like(self.move, 1e-6)
        open_moves = self.move > -1e3
        for _ in range(rounds):
            for features, truth in coded:
                e, n = self._emissions(features), len(truth)
                ahead, back = np.zeros_like(e), np.zeros_like(e)
                ahead[0] = e[0] + self.begin
                for i in range(1, n):
                    ahead[i] = e[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.move, axis=0)
                for i in range(n - 2, -1, -1):
                    back[i] = np.logaddexp.reduce(self.move + e[i + 1] + back[i + 1], axis=1)
                whole = np.logaddexp.reduce(ahead[-1])
                slope = -np.exp(ahead + back - whole)
                slope[np.arange(n), truth] += 1
                slope_move = np.zeros_like(self.move)
                for i in range(1, n):
                    slope_move -= np.exp(ahead[i - 1][:, None] + self.move + e[i] + back[i] - whole)
                    slope_move[truth[i - 1], truth[i]] += 1
                total = np.zeros_like(self.weight)
                np.add.at(total, np.array(features), slope[:, None, :])
                used = np.unique(features)
                seen[used] += total[used] ** 2
                self.weight[used] += 0.2 * total[used] / np.sqrt(seen[used]) - 1e-3 * self.weight[used]
                seen_move += slope_move ** 2
                self.move += np.where(open_moves, 0.2 * slope_move / np.sqrt(seen_move), 0)
        return self

    def decode(self, sequences: list[list[str]]) -> list[list[int]]:
        """Most likely labels of all sequences at once, by the Viterbi algorithm.

        Every sequence is decoded whole; only the weights of its words are looked up
        by stretches, so that long ones take little memory.
        """
        n = np.array([len(s) for s in sequences])
        came = np.zeros((len(sequences), n.max(), len(LABELS)), dtype=np.int8)
        best = np.zeros((len(sequences), len(LABELS)))
        for low in range(0, n.max(), STRETCH):
            e = np.zeros((len(sequences), min(STRETCH, n.max() - low), len(LABELS)))
            for i, sequence in enumerate(sequences):
                if own := sequence[max(low - 1, 0):low + STRETCH + 1]:  # features see one word around
                    found = self._emissions(_features(own))[min(low, 1):][:STRETCH]
                    e[i, :len(found)] = found
            for t in range(low, low + e.shape[1]):
                if not t:
                    best = e[:, 0] + self.begin
                    continue
                step = best[:, :, None] + self.move
                came[:, t] = step.argmax(axis=1)
                best = np.where((t < n)[:, None], step.max(axis=1) + e[:, t - low], best)
        label = best.argmax(axis=1)
        out = np.zeros(came.shape[:2], dtype=np.int8)
        for t in range(came.shape[1] - 1, -1, -1):
            inside = t < n
            out[inside, t] = label[inside]
            label = np.where(inside, came[np.arange(len(n)), t, label], label)
        return [row[:k].tolist() for row, k in zip(out, n.tolist(), strict=True)]


def read_examples(table: str) -> list[tuple[list[str], list[int]]]:
    """Words and labels of a labelled table with ``{kind|words}`` marks."""
    out = []
    for line in table.splitlines():
        text, labels = [], []
        for part in re.split(r"(\{[^}]*\}\S*)", line):
            kind, _, rest = part.lstrip("{").partition("|") if part.startswith("{") else ("", "", part)
            own = rest.replace("}", "").split()
            text += own
            labels += [LABELS.index(("I" if i else "B") + kind) if kind else 0 for i in range(len(own))]
        if text:
            out.append((text, labels))
    return out


@cache
def trained_tagger(table: str = EXAMPLES) -> Tagger:
    """A tagger fitted on a labelled table; fitted once per process."""
    return Tagger().fit(read_examples(table))


def _plausible(kind: str, text: str) -> bool:
    """Whether a tagged span can be what it was tagged as."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits) and not re.search("[A-Za-z]", text)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    if kind == "ip":
        return len(digits) >= 3
    spelled = _DOT.sub(".", _AT.sub("(at)", text))
    return "@" in text or bool(re.search(r"\w\(at\)\w|\w ?\(at\) ?[\w-]+ ?\. ?\w", spelled))


def _by_context(column: pa.Array, tagger: Tagger) -> dict[int, list[tuple[str, int, int]]]:
    """What the tagger finds around digits and signs of an address, by text, in code points."""
    found = words(column)
    marks = np.zeros(256, dtype=np.int32)
    marks[0x30:0x3A] = marks[0x40] = 1
    marked = marks[found.data]
    marked[[m.start(1) for m in _SIGN.finditer(found.data)]] = 1
    count = np.concatenate(([0], np.cumsum(marked, dtype=np.int32)))
    near = np.flatnonzero(count[found.end] > count[found.start])
    if not len(near):
        return {}
    row = found.row
    around = np.unique((near[:, None] + np.arange(-REACH, REACH + 1)).clip(0, len(row) - 1))
    gap = (np.diff(around) > 1) | (np.diff(row[around]) > 0)
    runs = sorted(np.split(around, np.flatnonzero(gap) + 1), key=len)
    out: dict[int, list] = {}
    while runs:
        part = runs[-max(1, CELLS // len(runs[-1])):]  # runs of like length, the longest first
        del runs[-len(part):]
        texts = [[found.data[a:b].tobytes().decode("utf-8", "replace") for a, b in
                  zip(found.start[run].tolist(), found.end[run].tolist(), strict=True)] for run in part]
        for run, text, labels in zip(part, texts, tagger.decode(texts), strict=True):
            i = 0
            while i < len(run):
                kind, last = LABELS[labels[i]][1:], i
                while kind and last + 1 < len(run) and LABELS[labels[last + 1]] == f"I{kind}":
                    last += 1
                if kind and _plausible(kind, " ".join(text[i:last + 1])):
                    lead = len(text[i]) - len(text[i].lstrip("\"'<[{,;:"))
                    tail = len(text[last]) - len(re.sub(r"[^\w)]+$", "", text[last]))
                    own = int(row[run[i]])
                    first = found.data[found.offsets[own]:found.start[run[i]]]
                    body = found.data[found.start[run[i]]:found.end[run[last]]]
                    start = int((first & 0xC0 != 0x80).sum())
                    end = start + int((body & 0xC0 != 0x80).sum())
                    if end - tail > start + lead:
                        out.setdefault(own, []).append((kind, start + lead, end - tail))
                i = last + 1
    return out


def find_spans(column: pa.Array, tagger: Tagger) -> list[tuple[list, list]]:
    """For each text its spans by format, and all spans with those of the tagger."""
    more = _by_context(column, tagger)
    out = []
    for i, raw in enumerate(column.cast(pa.binary()).to_pylist()):
        base = by_format(raw.decode("utf-8", "replace")) if raw and re.search(rb"[0-9]|@", raw) else []
        free = [s for s in more.get(i, []) if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
        out.append((base, sorted(base + free, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def with_personal_data(docs: DataFrame, text: str = "text", mask: bool = False) -> DataFrame:
    """Add the personal data of every whole text as columns base_spans and spans.

    A span has a kind (email, ip, card, phone), a start and an end in code points,
    the end exclusive. base_spans are those in fixed formats, spans all of them.
    With ``mask``, ``text`` is replaced by the text with ``<KIND>`` in place of
    each span, and no column is added. Null texts stay null and, like empty ones,
    hold nothing; all rows and other columns come back as they are.
    """
    tagger = trained_tagger()

    def in_turn(column: pa.Array) -> Iterator[tuple]:
        for part in in_parts([pa.RecordBatch.from_arrays([column], ["text"])], column=0):
            yield from zip(part.column(0).to_pylist(), find_spans(part.column(0), tagger), strict=True)

    def masked(column: pa.Array) -> pa.Array:
        out = []
        for value, (_, spans) in in_turn(column):
            last = None
            for kind, start, end in sorted(spans, key=lambda s: (s[1], s[2]), reverse=True):
                if last is None or end <= last:
                    value = f"{value[:start]}<{kind.upper()}>{value[end:]}"
                    last = start
                elif start < last:  # overlapping kinds leave nothing behind
                    value = value[:start] + value[last:]
                    last = start
            out.append(value)
        return pa.array(out, pa.string())

    def spans(column: pa.Array) -> pa.Array:
        found = [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in group] for group in pair]
                 for _, pair in in_turn(column)]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], _SPAN_TYPE) for k in (0, 1)],
                                          names=["base", "every"])

    column = F.col(f"`{text}`").cast("string")
    if mask:
        return docs.withColumn(text, F.arrow_udf(masked, "string")(column))
    found = docs.withColumn("_spans", F.arrow_udf(spans, f"struct<base:{_SPANS},every:{_SPANS}>")(column))
    return found.withColumns({"base_spans": F.col("_spans.base"), "spans": F.col("_spans.every")}
                             ).drop("_spans")
