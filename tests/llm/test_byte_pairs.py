"""Encoding equals the tokenizer library's on all kinds of text, and decoding turns it back."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortkit.llm.byte_pairs import Merges, decode_ids, encode_texts, merge_all

# Made up for the test: scripts, control characters, special strings and broken contractions.
PARTS = ["a", "b", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "'ll", "'", "1", "½", "é", "中", "文", "ф", "ქ",
         "՘", "꟝", "’", "😀", "​", "<|endoftext|>", "<|endo", "-", "—"]


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def one_by_one(symbols, merges):
    symbols = list(symbols)
    while True:
        able = [(merges[pair][0], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        if not able:
            return symbols
        _, i = min(able)
        symbols[i:i + 2] = [merges[symbols[i], symbols[i + 1]][1]]


@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=32), min_size=1, max_size=5),
       st.permutations([(a, b) for a in range(6) for b in range(6)]))
def test_merges_in_the_order_of_rank_and_place(pieces, pairs):
    merges = {pair: (rank, 4 + rank % 4) for rank, pair in enumerate(pairs[:20])}
    want = [one_by_one(symbols, merges) for symbols in pieces]
    assert [merge_all(list(symbols), merges) for symbols in pieces] == want
    merged, length = Merges(merges).side_by_side(np.concatenate(pieces), np.array([len(x) for x in pieces]), 32)
    assert [x.tolist() for x in np.split(merged, np.cumsum(length)[:-1])] == want


def test_equals_the_library(spark, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 50))) for _ in range(1000)]
    texts += [None, "", "same", "same", "z" * 100_000, " " * 3000 + "x", *("ab" * k for k in range(60))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in decode_ids(encode_texts(rows)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == want and got[i].text == text
        assert got[i].decoded == library.decode(want, skip_special_tokens=False) == (text or "")


def test_ids_that_break_characters_or_are_unknown(spark, library):
    ids = [[random.Random(i).randrange(50_257) for _ in range(20)] for i in range(200)] + [[], [70_000, 64]]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "`row.id` long, ids array<int>")
    got = {r[0]: r.decoded for r in decode_ids(rows).collect()}
    assert got == {i: library.decode(x, skip_special_tokens=False) for i, x in enumerate(ids)}


def test_no_rows(spark):
    rows = spark.createDataFrame([], "ids string, text string, decoded int")
    assert decode_ids(encode_texts(rows)).collect() == []
