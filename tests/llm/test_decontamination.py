"""Benchmark items are found in documents exactly and reworded, and nowhere else."""

import random

import numpy as np
import pytest

from cohortkit.llm.decontamination import common_words, find_benchmark_items


def test_common_subsequence_matches_the_table_method():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = (rng.integers(0, 6, rng.integers(1, 80)) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert common_words(a, b) == best[-1, -1]


def test_planted_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)  # invented prose and invented benchmark items
    common = ["the", "of", "and", "to", "in"]
    def prose(n):
        return [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(20000)}" for _ in range(n)]
    items = [(i, " ".join(prose(rng.randint(15, 60))).capitalize() + ".") for i in range(20)]
    docs, want = [], set()
    for i in range(200):
        text = prose(rng.randint(5, 600))
        if i % 4 == 0:
            item = items[i // 4 % 20][1].split()
            if i % 8 == 0:  # one word in six is replaced
                item = [w if k % 6 else "changed" for k, w in enumerate(item)]
            at = rng.randint(0, len(text))
            text[at:at] = item
            want.add((i, i // 4 % 20))
        docs.append((i, " ".join(text).upper() if i % 3 == 0 else "\n".join(text), i))
    docs += [(900, "", 0), (901, None, 0), (902, "the of", 0), (None, items[0][1], 0), (903, "x " * 60000, 0)]
    want.add((None, 0))
    found = find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string, item_id long"),
        spark.createDataFrame([*items, (50, None), (51, " ")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


@pytest.mark.parametrize("n", [1, 40, 3000])
def test_every_verbatim_item_is_found_in_tables_of_any_size(spark, n):
    rng = random.Random(n)  # invented words, some of them in every text
    def prose(k):
        return [rng.choice(["the", "of", "is"]) if rng.random() < 0.5 else f"w{rng.randrange(3000)}" for _ in range(k)]
    items = [prose(k) for k in range(1, 61)]
    docs = [prose(rng.randint(0, 80)) for _ in range(n)]
    for i, text in enumerate(docs):
        at = rng.randint(0, len(text))
        text[at:at] = items[i % 60] if n > 1 else items[5]
    found = find_benchmark_items(
        spark.createDataFrame([(i, ", ".join(text)) for i, text in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")).collect()
    spaced = [f" {' '.join(x)} " for x in items]
    want = {(i, k) for i, text in enumerate(docs) for k, item in enumerate(spaced) if item in f" {' '.join(text)} "}
    exact = {(r.doc_id, r.item_id): r for r in found if r.common == 1}
    assert want <= exact.keys() and len(found) == len({(r.doc_id, r.item_id) for r in found})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert find_benchmark_items(docs, items.limit(0)).count() == 0
    assert find_benchmark_items(docs.limit(0), items).count() == 0
