"""Patterns of customers and the ranking of prospects."""

import itertools
import random
from datetime import datetime

import pytest

from cohortkit.operators import response
from cohortkit.operators.patterns import baskets_of, count_sets, frequent_sets
from cohortkit.plans.campaign import label_records


@pytest.mark.parametrize("share", [0.1, 0.3])
def test_sets_equal_all_combinations_tried_in_turn(spark, share):
    baskets = [[i for i in range(6) if (n * 7 + i * i * n) % (i + 2) == 0] for n in range(30)]
    others = [[i for i in range(6) if (n * 5 + i) % (i + 2) == 0] for n in range(200)]
    found = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<int>"), 30, share)
    counted = count_sets(spark.createDataFrame([(b,) for b in others], "items array<int>"), 200, found, block_rows=30)
    want = {}
    for size in range(1, 7):
        for items in itertools.combinations(range(6), size):
            n = sum(set(items) <= set(b) for b in baskets)
            if n >= round(share * 30):
                want[items] = n, sum(set(items) <= set(b) for b in others)
    assert {tuple(r["items"]): r["n"] for r in found.collect()} == {k: n for k, (n, _) in want.items()}
    assert {tuple(r["items"]): r["n"] for r in counted.collect()} == {k: n for k, (_, n) in want.items()}


def test_long_baskets_of_common_items_are_searched_in_blocks(spark):
    drawn = random.Random(5)
    baskets = [[i for i in range(60) if drawn.random() < 0.5] for _ in range(700)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<int>").repartition(4).cache()
    found = {tuple(r["items"]): r["n"] for r in frequent_sets(df, 700, 0.25, block_rows=200).collect()}
    sets = [set(b) for b in baskets]
    pairs = {p: sum(set(p) <= b for b in sets) for p in itertools.combinations(range(60), 2)}
    assert {k: n for k, n in found.items() if len(k) == 2} == {p: n for p, n in pairs.items() if n >= 175}
    assert all(n == sum(set(k) <= b for b in sets) for k, n in list(found.items())[::50])


def test_baskets_hold_the_numbers_of_values(spark):
    rows = spark.createDataFrame([("a", 1.0, "x", 7), ("a", -0.0, None, 8), ("b", 0.0, "1", None), ("b", 2.5, "y", 7)],
                                 "cohort string, f double, t string, w int")
    items = [("f", "0"), ("f", "2.5"), ("t", "1"), ("t", "x"), ("w", "7")]
    assert [list(r) for r in baskets_of(rows, "cohort", items).collect()] == [
        ["a", [3, 4]], ["a", [0]], ["b", [0, 2]], ["b", [1, 4]]]


def test_versions_as_of_the_first_reply(spark):
    day = [datetime(2024, 1, d) for d in range(1, 10)]
    records = spark.createDataFrame(
        [(1, day[1], 10), (1, day[3], 11), (1, day[3], 11), (1, day[6], 12),  # replied between versions
         (2, day[1], 20), (2, day[5], 21),                                    # never replied
         (3, day[5], 30), (3, day[7], 31),                                    # replied before any version
         (4, day[2], 40), (4, day[4], 41)],                                   # replied at a version's instant
        "person_id long, recorded_at timestamp, age int")
    replies = spark.createDataFrame(
        [(1, day[4]), (1, day[8]), (1, day[4]), (3, day[0]), (4, day[4]), (None, day[0]), (99, day[0])],
        "person_id long, replied_at timestamp")
    got = sorted(map(tuple, label_records(records, replies).collect()))
    assert got == [(1, 1, day[4], day[3], 11), (2, 0, None, day[5], 21), (3, 1, day[0], day[5], 30),
                   (4, 1, day[4], day[4], 41)]
