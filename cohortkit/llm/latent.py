"""Latent semantic space of a corpus: distributed randomised SVD of hashed TF-IDF."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 20  # no term seen less often is taken for a common one
#: Gives the passage bounds (in words) of a batch of texts and a term matrix (words x kinds).
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass
class LatentSpace:
    """``idf`` by term, and ``axes``: a term's weight times its place in the space."""

    idf: np.ndarray
    axes: np.ndarray


def sums_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Row sums of values[start[i]:end[i]] for ascending, disjoint, non-empty spans."""
    if not len(start):
        return np.zeros((0, values.shape[1]), dtype=values.dtype)
    cuts = np.stack([start, end], axis=1).ravel()
    padded = np.concatenate([values, np.zeros((1, values.shape[1]), dtype=values.dtype)])
    return np.add.reduceat(padded, cuts, axis=0)[::2]


def fit_latent_space(docs: DataFrame, read: Reader, terms: int, axes: int = 32,
                     common: float = 1.0) -> LatentSpace:
    """Leading right singular space of the passages of all texts.

    With C the passage-term counts and W a random matrix, one pass over the
    corpus sums C'(CW) and the terms' counts, task by task; Spark adds them up.
    Weighted by inverse frequency, the sum is the range finder of the
    randomised SVD, with a test matrix scaled by term, and its orthonormal basis
    is the space. Only a matrix of ``terms`` x ``axes`` numbers reaches the
    driver, whatever the corpus holds. ``docs`` has one string column. A term that makes
    up a share of ``common`` or more of all words, and is there FREQUENT times, has no
    weight.
    """
    test = np.random.default_rng(31).normal(size=(terms, axes)).astype(np.float32)
    names = [f"z{k}" for k in range(axes)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(terms), np.zeros((terms, axes))
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                bounds, term = read(batch.column(0).slice(low, 200))
                filled = bounds[:-1] < bounds[1:]
                start, end = bounds[:-1][filled], bounds[1:][filled]
                image = sum(sums_between(test[term[:, k]], start, end) for k in range(term.shape[1]))
                per_word = np.repeat(np.arange(len(start)), end - start)
                for k in range(term.shape[1]):
                    count += np.bincount(term[:, k], minlength=terms)
                    for a in range(axes):
                        total[:, a] += np.bincount(term[:, k], image[per_word, a], terms)
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(count[seen]),
             *(pa.array(total[seen, a].astype(np.float32)) for a in range(axes))],
            names=["term", "n", *names])

    parts = docs.mapInArrow(run, ", ".join(["term long", "n double", *(f"{x} float" for x in names)]))
    found = parts.groupBy("term").agg(F.sum("n").alias("n"), *(F.sum(x).alias(x) for x in names))
    table = found.toPandas().sort_values("term")
    idf, image = np.zeros(terms), np.zeros((terms, axes))
    if len(table):
        at = table["term"].to_numpy()
        idf[at] = np.maximum(0, np.log(max(common * table["n"].sum(), FREQUENT) / table["n"].to_numpy()))
        image[at] = table[names].to_numpy() * idf[at, None]
    basis, _ = np.linalg.qr(image)
    return LatentSpace(idf, (basis * idf[:, None]).astype(np.float32))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(size > 0, size, 1)
