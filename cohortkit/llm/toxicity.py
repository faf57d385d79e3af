"""Toxicity scores by a factorization machine over hashed terms.

A document is the set of its hashed terms: words and word beginnings, so that
inflected insults share terms. The machine weighs single terms and, by an inner
product of short factor vectors, every pair of terms that meet in a document;
the second part sees combinations that no additive weight can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.learning import (TERM_BITS, distinct_terms, fit_in_one_task, labelled_sample,
                                    word_terms)
from cohortkit.llm.text import words

PREFIXES = (3, 4, 5)
#: So many terms that tell by themselves, and as many frequent ones that may tell beside others.
TERMS = 2048
FACTORS, EPOCHS, BATCH = 8, 12, 256
STEP, DECAY = 0.02, 1e-4


def _presence(texts: pa.Array, chosen: np.ndarray) -> np.ndarray:
    row, term, _ = distinct_terms(texts, PREFIXES, chosen)
    out = np.zeros((len(texts), len(chosen)), dtype=np.float32)
    out[row, term] = 1
    return out


def _choose_terms(texts: pa.Array, label: np.ndarray) -> np.ndarray:
    """Terms whose share of documents differs most surely between the labels, and the most frequent others.

    The second kind holds words that are neutral alone, such as the name of a group, and
    mean something else beside an insult.
    """
    seen = np.zeros((2, 1 << TERM_BITS))
    for low in range(0, len(texts), 500):
        found = words(texts.slice(low, 500), prefixes=PREFIXES)
        pair = np.unique((found.row[:, None] << TERM_BITS) + word_terms(found))
        row, term = pair >> TERM_BITS, pair & ((1 << TERM_BITS) - 1)
        for kind in (0, 1):
            seen[kind] += np.bincount(term[label[low + row] == kind], minlength=1 << TERM_BITS)
    n = np.array([[(label == 0).sum()], [(label == 1).sum()]])
    share = (seen + 0.5) / (n + 1)
    both = (seen.sum(axis=0) + 1) / (n.sum() + 2)
    sure = np.abs(share[1] - share[0]) / np.sqrt(both * (1 - both) * (1 / (n + 1)).sum())
    often = seen.sum(axis=0)
    often[often < 3] = 0
    best = np.argsort(-sure * (often > 0), kind="stable")[:TERMS]
    best = best[(sure[best] > 0) & (often[best] > 0)]
    often[best] = 0
    more = np.argsort(-often, kind="stable")[:TERMS]
    return np.sort(np.concatenate([best, more[often[more] > 0]]))


class FactorizationMachine:
    """Binary classifier with weights for terms and for pairs of terms."""

    def __init__(self, terms: int) -> None:
        rng = np.random.default_rng(11)
        self.parts = [np.zeros(1, np.float32), np.zeros(terms, np.float32),
                      rng.normal(0, 0.01, (terms, FACTORS)).astype(np.float32)]

    def score(self, x: np.ndarray) -> np.ndarray:
        bias, weight, factor = self.parts
        pairs = ((x @ factor) ** 2 - x @ factor ** 2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(bias + x @ weight + pairs, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> FactorizationMachine:
        """Minimise the logistic loss with Adam over shuffled batches."""
        rng = np.random.default_rng(12)
        mean = [np.zeros_like(p) for p in self.parts]
        square = [np.zeros_like(p) for p in self.parts]
        turn = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(x))
            for low in range(0, len(x), BATCH):
                own = x[order[low:low + BATCH]].astype(np.float32)
                miss = (self.score(own) - y[order[low:low + BATCH]])[:, None] / len(own)
                factor = self.parts[2]
                slopes = [miss.sum(axis=0), (own.T @ miss)[:, 0],
                          own.T @ (miss * (own @ factor)) - (own.T @ miss) * factor]
                turn += 1
                for k, slope in enumerate(slopes):
                    slope = slope + (DECAY * self.parts[k] if k else 0)
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.001 * (slope ** 2 - square[k])
                    self.parts[k] -= (STEP * (mean[k] / (1 - 0.9 ** turn)) / (
                        np.sqrt(square[k] / (1 - 0.999 ** turn)) + 1e-8)).astype(np.float32)
        return self


def _fit(texts: pa.Array, label: np.ndarray) -> tuple[np.ndarray, FactorizationMachine]:
    chosen = _choose_terms(texts, label)
    x = np.concatenate([_presence(texts.slice(low, 500), chosen).astype(bool)
                        for low in range(0, len(texts), 500)])
    return chosen, FactorizationMachine(len(chosen)).fit(x, label)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) between 0 and 1.

    ``labels`` has doc_id and toxic (0 or 1). The machine is fitted on at most
    ``sample_rows`` labelled documents; every document is scored. Returns
    doc_id, score and predicted (1 from a score of 0.3) for each input row. Null
    and empty texts have no terms and get the base score. Without labelled
    documents every score is 0. Repeated rows get equal scores, null ids stay,
    an empty table gives an empty result.
    """
    model = fit_in_one_task(labelled_sample(docs, labels, "toxic", sample_rows), _fit)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                score = np.zeros(part.num_rows)
                if shared.value is not None:
                    chosen, machine = shared.value
                    score = machine.score(_presence(part.column(1), chosen)).astype(float)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)],
                                                 names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
