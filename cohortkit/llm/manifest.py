"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves, in the order of their ids within a source; runs of neighbouring nodes are
hashed together until one node per source is left, and so are the sources' nodes. Nothing
sorts the rows. The ids of a source form a compressed bitmap, stored as its non-empty 64-bit
words, which tasks merge by OR. A directory of popcounts says how many rows come before a
word, so the rank of an id, and with it the place of its leaf, takes one lookup and one
popcount. Leaves then gather in arrays of a fixed number of slots, keyed by place. An array
holds whole runs of several levels, so a billion leaves take a few passes, each over
hundreds of times fewer nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.store import saved

SLOTS = 1024  # at most so many nodes in an array
_FAN = 10  # bits by which a level of the directory is coarser than the one below
_STEP = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (hex) of a row: each value as ``length:value`` in UTF-8, or ``-`` if null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def _directory(totals: DataFrame, levels: int) -> DataFrame:
    """For every stretch of ids: the rows before it in its source, and all rows of the source."""
    if not levels:
        return totals.select("group", "at", F.lit(0).cast("long").alias("before"), F.col("rows").alias("total"))
    up = F.shiftright("at", _FAN)
    above = _directory(totals.groupBy("group", up.alias("at")).agg(F.sum("rows").alias("rows")), levels - 1)
    earlier = Window.partitionBy("group", up).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = totals.select("group", "at", up.alias("up"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("inside"))
    return inside.join(above.withColumnRenamed("at", "up"), ["group", "up"]).select(
        "group", "at", (F.col("before") + F.col("inside")).alias("before"), "total")


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place within its source (pos) and the number of its leaves (total)."""
    span = leaves.agg(F.min(F.shiftright("id", 6)).alias("low"), F.max(F.shiftright("id", 6)).alias("high")).first()
    low, high = span.low or 0, span.high or 0
    # Word 0 is left for rows without an id, which come first.
    nodes = leaves.withColumn("at", F.coalesce(F.shiftright("id", 6) - F.lit(low) + 1, F.lit(0))).withColumn(
        "bit", F.expr("coalesce(shiftleft(1L, cast(id & 63 AS int)), 0L)"))
    words = saved(nodes.groupBy("group", "at").agg(F.bit_or("bit").alias("bits"), F.count("*").alias("rows")),
                  "id-bitmaps")
    levels = -(-(high - low + 1).bit_length() // _FAN)
    places = saved(words.join(_directory(words.select("group", "at", "rows"), levels), ["group", "at"]), "directory")
    once = F.col("rows") == F.bit_count("bits")
    plain = nodes.join(places.filter(once), ["group", "at"]).withColumn(
        "pos", F.col("before") + F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 AS int)))"))
    order = Window.partitionBy("group", "at").orderBy("id", "digest")
    repeated = nodes.join(places.filter(~once), ["group", "at"]).withColumn(
        "pos", F.col("before") + F.row_number().over(order) - 1)
    return plain.unionByName(repeated).select("group", "pos", "total", "digest", "row")


class Runs:
    """How runs of ``fanout`` nodes are hashed within arrays of ``size`` slots."""

    def __init__(self, fanout: int) -> None:
        self.fanout, self.size = fanout, fanout
        while self.size * fanout <= SLOTS:
            self.size *= fanout

    def levels(self, slots: list[int], digests: list[str], total: int) -> list[list[str]]:
        """Nodes of every level of an array; of a tree of several arrays, as many as a full one has."""
        nodes, width = [""] * len(slots), 1
        for slot, digest in zip(slots, digests, strict=True):
            nodes[slot] = digest
        levels = [nodes]
        while len(nodes) > 1 if total <= self.size else width < self.size:
            nodes = [hashlib.sha256("".join(nodes[i:i + self.fanout]).encode()).hexdigest()
                     for i in range(0, len(nodes), self.fanout)]
            levels.append(nodes)
            width *= self.fanout
        return levels

    def tops(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The node that each array (group, array, total, slot, digest) ends in."""
        for batch in batches:
            total = batch.column(2).to_pylist()
            tops = [self.levels(*x)[-1][0] for x in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(),
                                                        total, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([-(-n // self.size) for n in total], pa.int64()),
                 pa.array(tops, pa.string())], names=["group", "pos", "total", "digest"])

    def siblings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The path of every node of each array (total, subroot, path above it, nodes)."""
        for batch in batches:
            for at in range(batch.num_rows):
                total, subroot, above = (batch.column(i)[at].as_py() for i in range(3))
                nodes = batch.column(3).slice(at, 1).flatten()
                slots, digests = nodes.field("slot").to_pylist(), nodes.field("digest")
                levels = self.levels(slots, digests.to_pylist(), total)[:-1]
                left, right = [], []
                for place in slots:
                    for level in levels:
                        first = place - place % self.fanout
                        left.append("".join(level[first:place]))
                        right.append("".join(level[place + 1:first + self.fanout]))
                        place //= self.fanout
                    left += [run["left"] for run in above]
                    right += [run["right"] for run in above]
                steps = np.arange(len(slots) + 1, dtype=np.int32) * (len(levels) + len(above))
                path = pa.ListArray.from_arrays(steps, pa.StructArray.from_arrays(
                    [pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"]))
                yield pa.RecordBatch.from_arrays(
                    [nodes.field("row"), digests, pa.array([subroot] * len(slots), pa.string()), path],
                    names=["row", "digest", "subroot", "path"])


class Tree:
    """Nodes of one level (group, pos, total, digest, row), reduced until each group has one."""

    def __init__(self, nodes: DataFrame, fanout: int) -> None:
        self.runs = Runs(fanout)
        self.arrays: list[DataFrame] = []
        size, total = self.runs.size, None
        while total is None or total > 1:
            slot = F.struct((F.col("pos") % size).cast("int").alias("slot"), "digest", "row")
            arrays = saved(nodes.groupBy("group", F.floor(F.col("pos") / size).alias("array"), "total")
                           .agg(F.collect_list(slot).alias("nodes")), "slot-arrays")
            self.arrays.append(arrays)
            tops = arrays.select("group", "array", "total", "nodes.slot", "nodes.digest").mapInArrow(
                self.runs.tops, "group string, pos long, total long, digest string")
            nodes = saved(tops.withColumn("row", F.struct("group", F.col("pos").alias("array"))), "nodes")
            total = nodes.agg(F.max("total")).first()[0] or 0
        self.roots = nodes

    def paths(self, above: DataFrame) -> DataFrame:
        """Every lowest node's row, digest, subroot and path (siblings, level by level, up to the root).

        ``above`` has the subroot and path of each group's root (group, array, subroot, path).
        """
        found = None
        for arrays in reversed(self.arrays):
            above = found.select("row.*", "subroot", "path") if found else above
            row = arrays.select("nodes.row").schema["row"].dataType.elementType.simpleString()
            found = arrays.join(above, ["group", "array"]).select("total", "subroot", "path", "nodes").mapInArrow(
                self.runs.siblings, f"row {row}, digest string, subroot string, path {_STEP}")
        return found


def _numbered(groups: DataFrame) -> DataFrame:
    """Add pos, the rank of ``group`` (all different), and total, without gathering all groups in a task."""
    place = F.monotonically_increasing_id()
    ordered = saved(groups.orderBy("group").select("*", F.shiftright(place, 33).alias("part"),
                                                   place.bitwiseAND((1 << 33) - 1).alias("i")), "groups")
    parts = ordered.groupBy("part").agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n"))  # one row per partition
    return ordered.join(parts, "part").select("*", (F.col("before") + F.col("i")).alias("pos"),
                                              F.lit(ordered.count()).alias("total"))


def prove(leaves: DataFrame, fanout: int = 3) -> DataFrame:
    """Build the tree over ``leaves`` (doc_id, source, leaf) and give every row its proof.

    Adds subroot (the digest of the row's source), root and path: for each level from the
    leaf to the root, the joined digests of the siblings to the left and to the right, as
    ``fold`` reads them. Digests are hex text. In a source, leaves ascend by doc_id; every
    ``fanout`` neighbours, of which the last may be fewer, are hashed to one node while there
    are several. Sources ascend by their UTF-8 bytes.

    A null source comes first, as do rows without a doc_id. Every row is a leaf: rows that
    repeat a doc_id within a source stand side by side, in the order of their digests. An
    empty table gives no rows. Other columns pass unchanged, but for columns named subroot,
    root or path, which are replaced.
    """
    kept = leaves.drop("subroot", "root", "path")
    rows = saved(kept.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("group"),
        F.col("doc_id").cast("long").alias("id"), F.col("leaf").alias("digest"), F.struct("*").alias("row")), "leaves")
    sources = Tree(_placed(rows), fanout)
    tops = _numbered(sources.roots.select("group", "digest", "row")).withColumn("group", F.lit(""))
    whole = Tree(tops.select("group", "pos", "total", "digest", "row"), fanout)
    root = whole.roots.select("digest").first()
    start = whole.roots.select("row.*", F.lit(None).cast("string").alias("subroot"),
                               F.array().cast(_STEP).alias("path"))
    above = whole.paths(start).select("row.*", F.col("digest").alias("subroot"), "path")
    return sources.paths(above).select("row.*", "subroot", F.lit(root and root.digest).cast("string").alias("root"),
                                       "path")
