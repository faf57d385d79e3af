"""Packed sequences hold every token once, within all limits."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cohortkit.llm.packing import pack
from cohortkit.llm.tokens import WordTokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["It's 12 o'clock,\n don't  WAIT!", "", None, "é ÜBER straße 中文 \U0001f600", "word " * 9000,
         "<|endoftext|> is ordinary text", "x"]


def encoded(text):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_equal_those_of_whole_texts():
    import pyarrow as pa
    with open(FILE, encoding="utf-8") as file:
        coder = WordTokenizer(file.read())
    for _ in range(2):  # the second time every word is known
        ids, at = coder.encode(pa.array(TEXTS))
        assert [ids[at[i]:at[i + 1]].tolist() for i in range(len(TEXTS))] == list(map(encoded, TEXTS))


def check(pieces, want, tokens, segments):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length * 4 == len(p.ids)
    for doc_id, ids in want.items():
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert [i for p in own for i in np.frombuffer(p.ids, "<u4").tolist()] == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= tokens and len(own) <= segments
    return by_sequence


def test_every_token_lies_in_one_piece(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "s") for i in range(60)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string, ids string"), FILE).collect()
    want = {i: [*encoded(t), 2] for i, t, _ in rows}
    sequences = check(pieces, want, 4096, 256)
    lengths = [sum(p.length for p in own) for own in sequences.values()]
    padding = sum(4096 - n for n in lengths if n & (n - 1))
    assert padding <= 0.02 * sum(lengths)


def test_loss_and_segment_limits_hold_together(spark):
    # Invented instruction data: the prompt bears no loss.
    rows = [(i, "answer " * (i % 50 + 1), "question " * (i % 17)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(2)
    pieces = pack(docs, FILE, tokens=128, segments=5, loss_tokens=64, prompt="prompt").collect()
    want = {i: [*encoded(p), *encoded(t), 2] for i, t, p in rows}
    prompts = {i: len(encoded(p)) for i, _, p in rows}
    for own in check(pieces, want, 128, 5).values():
        loss = sum(max(0, p.start + p.length - max(p.start, prompts[p.doc_id])) for p in own)
        assert loss <= 64


def test_no_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert pack(spark.createDataFrame([], schema), FILE).count() == 0
    rows = pack(spark.createDataFrame([(None, None), (None, None)], schema), FILE).collect()
    assert [(r.doc_id, r.length, r.doc_tokens) for r in rows] == [(None, 1, 1)] * 2
