"""Near-duplicate classes of documents by word-shingle similarity.

Documents are linked when the Jaccard similarity of their shingle sets reaches
a threshold; a class is everything that links connect. Copies of one shingle
set collapse to one representative first. Representatives get a fast
similarity sketch, sketches are cut into bands, and documents that agree on a
band meet in a bucket. Inside buckets every pair that isn't connected yet and
whose sketches don't rule the threshold out is confirmed on the full sets.
Large buckets are cut into blocks and every pair of blocks is its own task, so
no group outgrows a task and no list of pairs is ever written: a group returns
only a spanning forest of its confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.graph import components
from cohortkit.llm.shingles import Sketcher, shingle_sets
from cohortkit.llm.store import saved
from cohortkit.llm.text import in_parts, mix

BANDS, ROWS = 30, 5
BLOCK = 256
_SKETCH_SCHEMA = ("doc_id long, n_shingles long, set_a long, set_b long, sketch binary, "
                  "bands array<long>")


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(BANDS, ROWS)
        seed_a, seed_b = (np.uint64(x) for x in (0x243F6A8885A308D3, 0x13198A2E03707344))
        for batch in in_parts(batches):
            sets = shingle_sets(batch.column(1), size)
            marks = np.zeros((2, len(sets)), dtype=np.uint64)
            coded, bands = [], []
            for i, own in enumerate(sets):
                if not len(own):
                    coded.append(None)
                    bands.append(None)
                    continue
                marks[0, i] = mix(own ^ seed_a).sum(dtype=np.uint64)
                marks[1, i] = mix(own ^ seed_b).sum(dtype=np.uint64)
                short = (sketcher.sketch(own) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
                coded.append(short.astype(np.uint16).tobytes())
                bands.append(sketcher.band_keys(short))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)),
                 pa.array(coded, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"])
    return run


def _confirm(size: int, percent: int):
    """Spanning forest of the confirmed links within one bucket or pair of blocks."""
    likely = percent / 100 - 5 * np.sqrt(percent / 100 * (1 - percent / 100) / (BANDS * ROWS))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        band, low, high = (key[i].as_py() for i in (0, 2, 3))
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, side = ids[order], table["block"].to_numpy()[order]
        n = table["n_shingles"].to_numpy()[order]
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(
            len(ids), -1)[order]
        sets = shingle_sets(table["text"].combine_chunks(), size)
        sets = [sets[i] for i in order]
        root = np.arange(len(ids))
        for i in range(len(ids) - 1):
            rest = slice(i + 1, len(ids))
            able = (root[rest] != root[i]) & (100 * np.minimum(n[rest], n[i])
                                              >= percent * np.maximum(n[rest], n[i]))
            if low != high:
                able &= side[rest] != side[i]
            found = np.flatnonzero(able) + i + 1
            if not len(found):
                continue
            same = sketch[found] == sketch[i]
            found = found[(same.mean(axis=1) >= likely)
                          & (same.reshape(len(found), BANDS, ROWS).all(axis=2).argmax(axis=1)
                             == band)]
            for j in found:  # pairs that also share an earlier band are confirmed there
                if root[i] != root[j]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (n[i] + n[j] - common):
                        a, b = sorted((root[i], root[j]))
                        root[root == b] = a
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"src": ids[linked], "dst": ids[root[linked]]})
    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document under shingle similarity of ``percent`` or more.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles (distinct shingles), component_id (smallest
    doc_id of the class) and kept (whether the row is that document). Texts
    are compared in lower case (A-Z) as words between white space. A text of
    fewer words than a shingle is one shingle; null and empty texts have none
    and stay alone. Links of exactly ``percent`` count. Repeated rows are copies
    of each other and all carry the same values; a row without an id joins its
    copies' class, or is kept with a null class. An empty table gives an empty
    result. A linked pair shares no band, and is missed, with a chance below
    one in 100,000.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    sketches = saved(own.mapInArrow(_sketches(shingle), _SKETCH_SCHEMA), "sketches")
    with_set = sketches.filter("n_shingles > 0 and doc_id is not null")
    sets = ["n_shingles", "set_a", "set_b"]
    firsts = with_set.groupBy(*sets).agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    spread = firsts.select("first.doc_id", F.posexplode("first.bands").alias("band", "bucket"))
    crowded = (spread.groupBy("band", "bucket")
               .agg(F.count("*").alias("size"), F.sum(F.xxhash64("doc_id") % F.lit(1 << 40)).alias("who"),
                    F.min("doc_id").alias("least"))
               .filter("size > 1")
               .groupBy("size", "who", "least")  # bands often gather the same documents again
               .agg(F.min(F.struct("band", "bucket")).alias("at"))
               .select("at.band", "at.bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    members = saved(spread.join(crowded, ["band", "bucket"]), "buckets")
    groups = (members.join(sketches.select("doc_id", "n_shingles", "sketch"), "doc_id")
              .join(own, "doc_id")
              .withColumn("block", F.pmod(F.xxhash64("doc_id", "bucket"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other"))
              .withColumn("high", F.greatest("block", "other")))
    links = groups.groupBy("band", "bucket", "low", "high").applyInArrow(
        _confirm(shingle, percent), "src long, dst long")
    classes = components(links)
    firsts = with_set.groupBy(*sets).agg(F.min("doc_id").alias("node"))
    # A table of its own, so that the join below can split a set that very many rows share.
    copies = saved(firsts.join(classes, "node", "left").select(
        *sets, F.coalesce("component", "node").alias("class_id")), "classes")
    return (sketches.select("doc_id", *sets).join(copies, sets, "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
