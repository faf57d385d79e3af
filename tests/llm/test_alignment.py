"""Groups, links and counts equal those of whole texts encoded at once by both libraries."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortkit.llm.alignment import align_tokenizers
from cohortkit.llm.perfect_hash import PerfectHash

# Made up for the test: scripts, white space of all kinds, special strings, a piece's own space sign.
PARTS = ["a", "the", "ing", "token", " ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\r\n", "'s", "1", "é", "中文", "😀",
         "<|endoftext|>", "<s>", "<0x41>", "--", "=", "aaaa", ","]


def sample():
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(300)]
    return [*texts, *texts[:3], None, "", " ", "a ", " a", "with ▁ sign", "=" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    aligned = []
    for text in sample():
        groups = []
        whole = " " + (text or "")
        a_ids, b_ids = a.encode(whole, add_special_tokens=False).ids, b.encode(text or "")
        pieces = [b.id_to_piece(i) for i in b_ids]
        b_parts = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b_ids, pieces, strict=True)]
        if text and b"".join(b_parts) == whole.encode():
            a_ends = np.cumsum([len(a.decode([i]).encode()) if "�" not in a.decode([i]) else
                                len(a.id_to_token(i)) for i in a_ids])
            assert a_ends[-1] == len(whole.encode())
            b_ends = np.cumsum([len(p) for p in b_parts])
            last = 0
            for end in np.intersect1d(a_ends, b_ends):
                groups.append(tuple([i for i, e in zip(ids, ends, strict=True) if last < e <= end]
                                    for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))))
                last = end
        aligned.append(groups)
    linked = [Counter((i, j) for ga, gb in groups for i in ga for j in gb) for groups in aligned]
    count = Counter(pair for links in linked for pair in links)
    best = Counter()
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return sorted((k, sum(len(x) for x, _ in groups), sum(len(x) for _, x in groups), len(groups), links.total(),
                   sum(n for pair, n in links.items() if count[pair] == best[pair[0]]),
                   sum(n * count[pair] for pair, n in links.items()),
                   ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups))
                  for k, (groups, links) in enumerate(zip(aligned, linked, strict=True)))


@pytest.mark.parametrize("pairs_at_once", [1 << 20, 300])
def test_equals_whole_texts_at_once(spark, expected, pairs_at_once):
    docs = spark.createDataFrame(list(enumerate(sample())), "id long, text string").repartition(5)
    got = align_tokenizers(docs, pairs_at_once=pairs_at_once)
    assert got.columns == ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted(map(tuple, got.collect())) == expected


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "text string, n_a int")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 63, 5000])
def test_perfect_hash(n):
    keys = np.random.default_rng(n).choice(10**9, n, replace=False).astype(np.int64)
    hashed = PerfectHash(keys)
    assert sorted(hashed(keys)) == list(range(n))
    assert (hashed(keys + 10**9) == -1).all()
