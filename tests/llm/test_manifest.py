"""Digests and proofs equal a tree that is built row by row."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.manifest import fold, leaf_digest, prove

SCHEMA = "doc_id long, source string, text string, path int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes, fanout):
    """Root of a list of digests, and each one's siblings on the way, left and right."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            first = i - i % fanout
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + fanout])))
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], paths


def expected(rows, fanout):
    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for doc_id, source, text, _ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, h(part(doc_id), part(text)), doc_id))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    made = {s: grow([x[2] for x in sorted(groups[s], key=lambda x: x[:3])], fanout) for s in order}
    root, above = grow([made[s][0] for s in order], fanout)
    return sorted(((x[3], s, x[2], made[s][0], root, path + up) for s, up in zip(order, above, strict=True)
                   for x, path in zip(sorted(groups[s], key=lambda x: x[:3]), made[s][1], strict=True)), key=repr)


def some_rows():
    rng = random.Random(8)
    rows = [(i, "big", f"t{i}", 1) for i in range(1700)]
    rows += [(rng.randrange(-2**63, 2**63), rng.choice(["é", "z", "", None]), "x", None) for _ in range(300)]
    rows += [(7, "few", "a", 1), (7, "few", "a", 1), (7, "few", "b", 1), (8, "few", "", 1), (None, "few", None, 1),
             (None, "few", "n", 1), (3, "alone", "l" * 100_000, 1), (-1, "z", "x", 1), (70, "few", "x", 1)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_a_tree_built_row_by_row(spark, fanout):
    rows = some_rows()
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text")))
    proved = prove(leaves, fanout)
    assert proved.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "path"]
    got = proved.withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()
    assert all(r.folded == r.root for r in got)
    found = sorted(((r.doc_id, r.source, r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in got),
                   key=repr)
    assert found == expected(rows, fanout)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None)], SCHEMA).withColumn("leaf", leaf_digest(F.col("text")))
    got = prove(one).first()
    assert got.leaf == got.subroot == got.root == h("-") and got.path == []
    assert prove(one.limit(0)).collect() == []
