"""Near-duplicate classes against a comparison of all pairs."""

import itertools
import random
import re

from cohortkit.llm.neardup import near_duplicates

SCHEMA = "doc_id long, text string, source string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = {r[0]: shingles(r[1], size) for r in rows}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def made_up_texts():
    """Invented families of edited copies, with odd rows among them."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 120, 300]))]
        for edits in (0, 0, 1, 2, 4, 8, 16):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) * 3 + 1, " \t".join(text) + "\n" * (edits % 2), f"s{family}"))
    rows += [(1000 + i, t, None) for i, t in enumerate(
        ["", None, " \n", "one", "ONE", "one two", "x " * 50_000, "x " * 49_000, "Ü", "ü"])]
    return rows


def test_classes_match_all_pairs(spark):
    rows = made_up_texts()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 80).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute_force(rows, 4, 80)


def test_a_large_family_is_compared_across_blocks(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:30] + [f"own{i}"] + base[30:]), "s") for i in range(700)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 80).collect()
    assert len(got) == 700 and {r.component_id for r in got} == {0}
    assert sum(r.kept for r in got) == 1


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(7, "a b c d e f", None), (7, "a b c d e f", None), (None, "a b c d e f", None),
            (None, "something else", None), (None, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [
        (7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False), (None, 1, None, True),
        (None, 0, None, True)]))
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
