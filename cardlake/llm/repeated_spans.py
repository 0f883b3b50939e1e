"""Removal of word passages that an earlier document already holds.

Every run of ``window`` consecutive words gets a Rabin-Karp hash.  A window is
a repeat if its word sequence also starts in a document with a smaller id; the
words that repeats cover merge into maximal intervals, and those are removed.

Plan: documents form blocks of consecutive ids.  Each block sends the distinct
hashes of its windows, packed into arrays, to the task that owns their range of
hash values.  A passage repeated in millions of documents thus arrives once per
block, never once per document.  The owner answers each block with the hashes
that occur in an earlier block; repeats inside a block are found where its
texts are.  The texts cross the network once.

Two different windows share a 64-bit hash with a chance of about 5e-20; over
ten trillion windows a handful of words would be removed wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.blocks import BLOCK_BYTES, block_bounds, blocks_of, ids_of, with_block
from cardlake.llm.words import slices, split_words, text_bytes, window_hashes
from cardlake.sources.tables import read_table

WINDOW_WORDS = 50

_RESULT = ("doc_id long, n_words long, n_removed long, kept_text string, "
           "removed array<struct<start: long, end: long>>")


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS,
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut passages of ``window`` or more words that start in an earlier document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    per document its word count, removed words, the removed word intervals
    (end exclusive) and the kept words joined by one space.  A null text has no
    words.  Of rows with the same id none is earlier than the other; a row
    without an id counts as later than all others.  An empty table gives an
    empty result.
    """
    bounds = block_bounds(docs, block_bytes)
    edges = np.linspace(0, 2.0 ** 64, max(1, len(bounds)) + 1)[1:-1].astype(np.uint64)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list[np.ndarray]] = {}
            for part in slices(batch, "text"):
                hashes, _, rows = window_hashes(split_words(*text_bytes(part.column("text"))), window)
                blocks = blocks_of(ids_of(part), bounds)
                for block in np.unique(blocks):
                    found.setdefault(int(block), []).append(hashes[(blocks == block)[rows]])
            for block, hashes in found.items():
                yield _by_range(np.unique(np.concatenate(hashes)), block, edges)

    def repeats(owned: pa.Table) -> pa.Table:
        """Of one range of hashes: those that an earlier block has, by block."""
        owned = owned.sort_by("block")
        counts = np.array([len(x) // 8 for x in owned["hashes"].to_pylist()])
        hashes = np.frombuffer(b"".join(owned["hashes"].to_pylist()), dtype=np.uint64)
        blocks = np.repeat(owned["block"].to_numpy(), counts)
        order = np.argsort(hashes, kind="stable")
        hashes, blocks = hashes[order], blocks[order]
        later = np.flatnonzero((hashes[1:] == hashes[:-1]) & (blocks[1:] != blocks[:-1])) + 1
        order = np.argsort(blocks[later], kind="stable")
        hashes, blocks = hashes[later][order], blocks[later][order]
        keys, starts = np.unique(blocks, return_index=True)
        return pa.table({"block": pa.array(keys, pa.int64()),
                         "hashes": pa.array([x.tobytes() for x in np.split(hashes, starts[1:])][:len(keys)],
                                            pa.binary())})

    def cut(texts: pa.Table, known: pa.Table) -> pa.Table:
        earlier = np.frombuffer(b"".join(known["hashes"].to_pylist()), dtype=np.uint64)
        return _cut_block(texts.sort_by("doc_id"), np.sort(earlier), window)

    ranges = docs.select("doc_id", "text").mapInArrow(packed, "bucket long, block long, hashes binary")
    known = ranges.groupBy("bucket").applyInArrow(repeats, "block long, hashes binary")
    return (with_block(docs, bounds).groupBy("block")
            .cogroup(known.groupBy("block")).applyInArrow(cut, _RESULT))


def _by_range(hashes: np.ndarray, block: int, edges: np.ndarray) -> pa.RecordBatch:
    """One row per range of hash values that has any; ``hashes`` are sorted."""
    used, starts = np.unique(np.searchsorted(edges, hashes, side="right"), return_index=True)
    parts = [x.tobytes() for x in np.split(hashes, starts[1:])] if len(used) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.array([block] * len(used), pa.int64()), pa.array(parts, pa.binary())],
        ["bucket", "block", "hashes"])


def _cut_block(texts: pa.Table, earlier: np.ndarray, window: int) -> pa.Table:
    """Cut the documents of one block, given in id order."""
    parts = [part for batch in texts.combine_chunks().to_batches() for part in slices(batch, "text")]
    hashed = [window_hashes(split_words(*text_bytes(part.column("text"))), window)[::2] for part in parts]
    hashes = np.concatenate([np.zeros(0, np.uint64), *[h for h, _ in hashed]])
    ids = np.concatenate([np.zeros(0, np.int64), *[ids_of(p)[rows] for p, (_, rows) in zip(parts, hashed)]])
    repeat = np.zeros(len(hashes), dtype=bool)
    if len(earlier):
        repeat = earlier[np.minimum(np.searchsorted(earlier, hashes), len(earlier) - 1)] == hashes
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    holders = ids[order]
    repeat[order] |= holders != holders[new][np.cumsum(new) - 1] if len(order) else False
    columns: list[list] = [[], [], [], [], []]
    done = 0
    for part, (own, _) in zip(parts, hashed):
        _cut_rows(part, repeat[done:done + len(own)], window, columns)
        done += len(own)
    names = ["doc_id", "n_words", "n_removed", "kept_text", "removed"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(),
             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})


def _cut_rows(part: pa.RecordBatch, repeat: np.ndarray, window: int, columns: list[list]) -> None:
    data, offsets = text_bytes(part.column("text"))
    words = split_words(data, offsets)
    _, positions, _ = window_hashes(words, window)
    steps = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(steps, positions[repeat], 1)
    np.add.at(steps, positions[repeat] + window, -1)
    removed = np.cumsum(steps[:-1]) > 0
    text = data.tobytes()
    for row, doc_id in enumerate(part.column("doc_id").to_pylist()):
        first, last = words.first[row], words.first[row + 1]
        gone = np.concatenate([[0], removed[first:last].view(np.int8), [0]])
        edges = np.flatnonzero(np.diff(gone)).reshape(-1, 2)
        kept = text[offsets[row]:offsets[row + 1]].split()
        if len(edges):
            kept = [w for w, out in zip(kept, removed[first:last].tolist()) if not out]
        for column, value in zip(columns, (doc_id, last - first, int((edges[:, 1] - edges[:, 0]).sum()),
                                           b" ".join(kept).decode(),
                                           [{"start": a, "end": b} for a, b in edges.tolist()])):
            column.append(value)


def repeated_span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and the digest of the kept words of every document."""
    cut = remove_repeated_spans(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
