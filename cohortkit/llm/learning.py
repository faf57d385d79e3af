"""Shared parts of the text classifiers: hashed terms and labelled samples."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text import Words, words

TERM_BITS = 20


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the checksum of an id, as text, falls in one of ``parts`` parts."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def word_terms(found: Words) -> np.ndarray:
    """Hashed terms of words: one column for the word and each of its beginnings."""
    columns = [found.hash, *(x + np.uint64(k + 1) for k, x in enumerate(found.prefixes))]
    return np.stack([x >> np.uint64(64 - TERM_BITS) for x in columns], axis=1).astype(np.int64)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents (text, label), chosen by a hash of the id.

    Only ids are ranked; texts join afterwards. Documents whose label is
    null, or that carry labels of both kinds, are left out.
    """
    usable = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
              .filter("label = other").select("doc_id", F.col("label").cast("int")))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id").select(
        "doc_id", "text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], object]) -> object:
    """Fit a model on a bounded sample inside a single task; only the model returns."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        model = fit(table["text"].combine_chunks(), table["label"].to_numpy())
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    found = sample.groupBy().applyInArrow(run, "model binary").first()
    return None if found is None else pickle.loads(found.model)


def distinct_terms(column: pa.Array, prefixes: tuple[int, ...], chosen: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of some chosen terms each text holds: text, place in ``chosen``, count."""
    found = words(column, prefixes=prefixes)
    place = np.full(1 << TERM_BITS, -1, dtype=np.int64)
    place[chosen] = np.arange(len(chosen))
    term = place[word_terms(found)]
    row = np.broadcast_to(found.row[:, None], term.shape)[term >= 0]
    pair, count = np.unique(row * len(chosen) + term[term >= 0], return_counts=True)
    return pair // max(1, len(chosen)), pair % max(1, len(chosen)), count
