"""Frequent combinations of items, and how many baskets of another table hold them.

A basket is an array of small item numbers.  Baskets are dealt to blocks and
each block is a table of bitmaps, one per item: a combination's count in a block
is the popcount of the conjunction of its items' bits.  What a share of all
baskets holds, that share of at least one block holds too; so the blocks' own
frequent combinations are all candidates, and they are then counted in every
block.  Neither side passes through the driver, and a task holds one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.codes import is_numeric, text_form

BLOCK_ROWS = 1 << 16


def _numbered(column: pa.Array, numbers: dict[str, int]) -> np.ndarray:
    """The number of each value's text, or -1; the texts are turned into values, not the other way round."""
    if pa.types.is_floating(column.type):
        column = pc.add(column, pa.scalar(0.0, column.type))  # there are two zeros
    place = pc.index_in(column, pa.array(list(numbers)).cast(column.type))
    return pc.fill_null(pc.add(place, pa.scalar(min(numbers.values()), pa.int32())), -1).to_numpy()


def baskets_of(df: DataFrame, group: str, items: Sequence[tuple[str, str]]) -> DataFrame:
    """``(group, items)``: the numbers of the ``(column, text of a value)`` pairs in ``items`` that each row holds.

    ``items`` is sorted.
    """
    numbers: dict[str, dict[str, int]] = {}
    for i, (column, value) in enumerate(items):
        numbers.setdefault(column, {})[value] = i

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.column_stack([_numbered(column, own) for column, own in
                                     zip(batch.columns[1:], numbers.values(), strict=True)])
            ends = np.cumsum((found >= 0).sum(axis=1), dtype=np.int32)
            yield pa.record_batch({group: batch.column(0), "items": pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(found[found >= 0]))})

    types = {f.name: f.dataType for f in df.schema}
    plain = [F.col(c) if is_numeric(types[c]) and not isinstance(types[c], DecimalType)
             else text_form(F.col(c), types[c]).alias(c) for c in numbers]
    return df.select(group, *plain).mapInArrow(held, f"{group} string, items array<int>")


def _dealt(baskets: DataFrame, blocks: int) -> DataFrame:
    return baskets.select("items", F.floor(F.rand(7) * blocks).cast("int").alias("block"))


def _bitmaps(baskets: pa.Table) -> np.ndarray:
    """A row of bits per item number: which baskets hold it."""
    items = baskets["items"].combine_chunks()
    rows = np.repeat(np.arange(len(items)), np.diff(items.offsets.to_numpy()))
    held = items.flatten().to_numpy()
    bits = np.zeros((held.max(initial=-1) + 1, len(items)), dtype=bool)
    bits[held, rows] = True
    return np.packbits(bits, axis=1)


def _counts(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def _extended(found: list[int], items: np.ndarray, bits: np.ndarray, least: int) -> Iterator[list[int]]:
    """``found`` with each of ``items``, and whatever further ones ``least`` baskets hold as well."""
    for i, item in enumerate(items):
        yield [*found, int(item)]
        both = bits[i + 1:] & bits[i]
        common = _counts(both) >= least
        if common.any():
            yield from _extended([*found, int(item)], items[i + 1:][common], both[common], least)


def frequent_sets(baskets: DataFrame, rows: int, share: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(items, n)``: every non-empty set of items that ``share`` of ``rows`` baskets hold.

    ``baskets`` has one array column ``items`` without repeats; a share that is
    met exactly counts.
    """
    least = max(1, int(np.ceil(round(share * rows, 6))))

    def candidates(block: pa.Table) -> pa.Table:
        bits = _bitmaps(block)
        own = max(1, -(-least * len(block) // rows))
        items = np.flatnonzero(_counts(bits) >= own)
        return pa.table({"items": pa.array(_extended([], items, bits[items], own), pa.list_(pa.int32()))})

    blocks = max(1, -(-rows // block_rows))
    found = _dealt(baskets, blocks).groupBy("block").applyInArrow(candidates, "items array<int>").distinct()
    return count_sets(baskets, rows, found, block_rows).filter(F.col("n") >= least)


def _count_block(key: tuple, baskets: pa.Table, sets: pa.Table) -> pa.Table:
    bits = _bitmaps(baskets)
    counts = [int(np.bitwise_count(np.bitwise_and.reduce(bits[own])).sum(dtype=np.int64)) if max(own) < len(bits) else 0
              for own in sets["items"].to_pylist()]
    return pa.table({"items": sets["items"], "n": pa.array(counts, pa.int64())})


def count_sets(baskets: DataFrame, rows: int, sets: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(items, n)``: how many of the ``rows`` baskets hold each set; sets that none holds may be absent."""
    blocks = max(1, -(-rows // block_rows))
    copies = sets.select("items", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    counted = _dealt(baskets, blocks).groupBy("block").cogroup(copies.groupBy("block")).applyInArrow(
        _count_block, "items array<int>, n long")
    return counted.groupBy("items").agg(F.sum("n").alias("n"))
