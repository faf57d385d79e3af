"""Text quality by the labels of the nearest labelled documents.

All documents share a latent semantic space of hashed words and word styles
(what a word begins and ends with, and whether it repeats the one before). A
bounded set of labelled documents is sent to every task as vectors; each document's
exact cosines with all of them give its nearest neighbours, whose labels vote
with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.latent import LatentSpace, fit_latent_space, sums_between, unit
from cohortkit.llm.learning import labelled_sample
from cohortkit.llm.text import words

WORD_BITS, STYLES, AXES = 12, 50, 32
TERMS = (1 << WORD_BITS) + STYLES
NEIGHBOURS = 15
_KIND = np.full(256, 3)  # symbols; then lower case, upper case, digits and other letters
_KIND[0x61:0x7B], _KIND[0x41:0x5B], _KIND[0x30:0x3A], _KIND[0x80:] = 0, 1, 2, 4


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = words(column)
    style = _KIND[found.data[found.start]] * 5 + _KIND[found.data[found.end - 1]]
    again = np.zeros(len(style), dtype=np.int64)
    again[1:] = found.hash[1:] == found.hash[:-1]
    return found.bounds, np.stack([(found.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                                   (1 << WORD_BITS) + 25 * again + style], axis=1)


def vectors(space: LatentSpace, column: pa.Array) -> np.ndarray:
    """Unit vectors of whole texts; zero for texts without words."""
    bounds, term = _read(column)
    out = np.zeros((len(column), space.axes.shape[1]), dtype=np.float32)
    filled = bounds[:-1] < bounds[1:]
    for k in range(term.shape[1]):
        out[filled] += sums_between(space.axes[term[:, k]], bounds[:-1][filled], bounds[1:][filled])
    return unit(out)


def vote(own: np.ndarray, known: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Share of label 1 among the nearest known vectors, weighted by cosine."""
    k = min(NEIGHBOURS, len(label))
    likeness = own @ known.T
    nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
    weight = np.take_along_axis(likeness, nearest, axis=1).clip(1e-6).astype(float)
    return (weight * label[nearest]).sum(axis=1) / weight.sum(axis=1)


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4096) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) between 0 and 1.

    ``labels`` has doc_id and quality (0 or 1); at most ``sample_rows`` labelled
    documents serve as neighbours, and the space is learned from all documents.
    Returns doc_id, score and predicted (1 from a score of 0.3) for each input
    row. Null and empty texts are equally far from all and get the sample's share
    of label 1; without labelled documents every score is 0. Repeated rows get equal
    scores, null ids stay, an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    space = fit_latent_space(rows.select("text"), _read, TERMS, AXES)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(2), pa.array(list(vectors(space, part.column(1))), pa.list_(pa.float32()))],
                    names=["label", "vector"])

    known = labelled_sample(rows, labels, "quality", sample_rows).mapInArrow(
        place, "label int, vector array<float>").toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.stack(known["vector"].to_numpy()), known["label"].to_numpy()) if len(known) else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                score = np.zeros(part.num_rows)
                if shared.value is not None:
                    own = vectors(space, part.column(1))
                    score = np.where(own.any(axis=1), vote(own, *shared.value), shared.value[1].mean())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)],
                                                 names=["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
