"""Blocks of consecutive documents.

Operators that look at documents in id order cut the corpus into ranges of ids
of about equal text size.  A block fits in one task's memory, and the number of
blocks grows with the corpus.  Only the block boundaries, one id per block,
pass through the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
ROW_BYTES = 64
RANGE_BLOCKS = 16
LAST_ID = np.iinfo(np.int64).max


def block_bounds(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> np.ndarray:
    """Ids at which blocks begin, ascending; every bound is an id of the table.
    Empty for a table without ids.

    Ranges of ids are added up each in its own task, which begins a block where the
    one before is full.  A row counts with at least ``ROW_BYTES``."""
    sized = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"))
    total = sized.agg(F.sum("size")).first()[0] or 0

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, last = block_bytes, None
        for batch in batches:
            found = []
            for doc_id, size in zip(batch.column("doc_id").to_pylist(), batch.column("size").to_pylist()):
                if filled >= block_bytes and doc_id != last:
                    found.append(doc_id)
                    filled = 0
                filled, last = filled + size, doc_id
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["doc_id"])

    ranges = sized.repartitionByRange(math.ceil(total / (RANGE_BLOCKS * block_bytes)) or 1, "doc_id")
    found = ranges.sortWithinPartitions("doc_id").mapInArrow(starts, "doc_id long")
    return np.unique(np.array([row.doc_id for row in found.toLocalIterator()], dtype=np.int64))


def part_count(spark: SparkSession, rows: int, part_rows: int) -> int:
    """Parts of at most about ``part_rows`` rows each; more, down to a thousandth of
    that, if the session would have idle cores."""
    return max(1, math.ceil(rows / part_rows),
               min(2 * spark.sparkContext.defaultParallelism, math.ceil(1000 * rows / part_rows)))


def ids_of(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The ids of a batch; a missing id counts as the greatest."""
    return batch.column("doc_id").cast(pa.int64()).fill_null(LAST_ID).to_numpy(zero_copy_only=False)


def blocks_of(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The block of each id."""
    return np.maximum(np.searchsorted(bounds, ids, side="right") - 1, 0)


def with_block(docs: DataFrame, bounds: np.ndarray, with_next: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` with the block each document belongs to.

    ``with_next`` adds the column ``next`` and, for each block, a copy of the
    document that follows it, marked there; the first document follows the last
    block.
    """
    names = ["doc_id", "text", "block", "next"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ids_of(batch)
            blocks = blocks_of(ids, bounds)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(blocks, pa.int64()), pa.array(np.zeros(len(ids), bool))], names)
            heads = np.flatnonzero(np.isin(ids, bounds)) if with_next else []
            if len(heads):
                copies = batch.take(pa.array(heads))
                before = (blocks[heads] - 1) % len(bounds)
                yield pa.RecordBatch.from_arrays(
                    [*copies.columns, pa.array(before, pa.int64()), pa.array(np.ones(len(heads), bool))], names)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(add, "doc_id long, text string, block long, next boolean"))
