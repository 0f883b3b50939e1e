"""Document fingerprints from closed syncmers.

A closed syncmer is a run of ``SPAN`` bytes whose smallest ``INNER``-byte
substring, by hash, lies at one of its two ends.  Whether a run is chosen
depends on its own bytes alone, so two texts choose the same anchors wherever
they agree, no matter what surrounds them; about every sixteenth position is one.

A fingerprint holds every anchor of the text in order: one byte for the distance
from the anchor before it and four bytes of its hash, written in base 64.  It is less
than half as long as its text, unless that repeats one word over and over.  The likeness of two
fingerprints is the share of anchors that the texts have in common.  Anchors are
matched by their places, so a phrase that a text repeats counts as often as the
other text has it in the same surroundings.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardlake.llm.blocks import BLOCK_BYTES, block_bounds, with_block
from cardlake.llm.words import range_hashes, slices, text_bytes
from cardlake.sources.tables import read_table

SPAN = 40
INNER = 9
ANCHOR = np.dtype([("step", "u1"), ("hash", "<u4")])
_BASE = 0x9E3779B97F4A7C15


def closed_syncmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes of several documents with their byte position in ``data``
    and document row.  A non-empty text without an anchor, as most texts under
    ``SPAN`` bytes, is one anchor as a whole."""
    letters = data.astype(np.uint64) + np.uint64(1)
    count = max(len(data) - INNER + 1, 0)
    positions = np.arange(count)
    inner = range_hashes(letters, positions, positions + INNER, _BASE) if count else np.zeros(0, np.uint64)
    width = SPAN - INNER + 1
    runs = max(len(data) - SPAN + 1, 0)
    smallest, reach = inner, 1
    while 2 * reach <= width:
        smallest, reach = np.minimum(smallest[:-reach], smallest[reach:]), 2 * reach
    smallest = np.minimum(smallest[:runs], smallest[width - reach:width - reach + runs])
    chosen = np.flatnonzero((inner[:runs] == smallest) | (inner[width - 1:width - 1 + runs] == smallest))
    rows = np.searchsorted(offsets, chosen, side="right") - 1
    within = chosen + SPAN <= offsets[rows + 1]
    chosen, rows = chosen[within], rows[within]
    whole = np.setdiff1d(np.flatnonzero(np.diff(offsets)), rows)
    starts = np.concatenate([chosen, offsets[whole]])
    ends = np.concatenate([chosen + SPAN, offsets[whole + 1]])
    return range_hashes(letters, starts, ends, _BASE), starts, np.concatenate([rows, whole])


def signatures(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; empty for null and empty texts."""
    found: list[str] = []
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        data, offsets = text_bytes(part.column("text"))
        hashes, starts, rows = closed_syncmers(data, offsets)
        order = np.argsort(starts, kind="stable")
        starts, rows = starts[order], rows[order]
        first = np.searchsorted(rows, np.arange(part.num_rows + 1))
        anchors = np.empty(len(order), ANCHOR)
        anchors["hash"] = hashes[order] >> np.uint64(32)
        # Of SPAN - INNER consecutive runs at least one is chosen, so steps are short.
        anchors["step"] = starts - np.where(np.isin(np.arange(len(rows)), first), offsets[rows], np.roll(starts, 1))
        packed, size = anchors.tobytes(), ANCHOR.itemsize
        found += [base64.b64encode(packed[size * a:size * b]).decode() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return found


def placed_anchors(fingerprint: str) -> np.ndarray:
    """Anchors in text order: byte position times 2**32 plus hash."""
    anchors = np.frombuffer(base64.b64decode(fingerprint), ANCHOR)
    return (np.cumsum(anchors["step"], dtype=np.int64) << 32) + anchors["hash"]


def _in_place(own: np.ndarray, other: np.ndarray, seeds: np.ndarray, partners: np.ndarray) -> np.ndarray:
    """Which of ``own`` anchors ``other`` has too, as far away from the partner
    of the nearest seed before or after them as they are from that seed."""
    order = np.argsort(seeds)
    seeds, shifts = seeds[order], (other[partners] - own[seeds])[order]
    before = np.searchsorted(seeds, np.arange(len(own)), side="right") - 1
    found = np.zeros(len(own), dtype=bool)
    for seed in (np.maximum(before, 0), np.minimum(before + 1, len(seeds) - 1)):
        places = own + shifts[seed]
        found |= other[np.minimum(np.searchsorted(other, places), len(other) - 1)] == places
    return found


def common_anchors(a: str, b: str) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions, in each of two texts, of the anchors they have in common.
    A run of such positions is a passage that the texts share."""
    left, right = placed_anchors(a), placed_anchors(b)
    # The first occurrences of each common anchor are the seeds.
    _, seeds, partners = np.intersect1d(left & 0xFFFFFFFF, right & 0xFFFFFFFF, return_indices=True)
    if not len(seeds):
        return seeds, partners
    return (left[_in_place(left, right, seeds, partners)] >> 32, right[_in_place(right, left, partners, seeds)] >> 32)


def likeness(a: str, b: str) -> float:
    """Share of common anchors among all of both texts, 0 to 1; two empty texts
    are alike."""
    if a == b:
        return 1.0
    common = min(map(len, common_anchors(a, b)))
    return common / (len(placed_anchors(a)) + len(placed_anchors(b)) - common)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document.  Equal texts have equal
    fingerprints; null and empty texts have the empty one."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(signatures(batch.column("text")), pa.string())],
                ["doc_id", "fingerprint"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(sign, "doc_id long, fingerprint string")


def edit_sensitivity(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How a fingerprint responds to an edit and to a different document.

    Each text is edited: its last quarter of characters gives way to as many
    from the start of the next document by id (after the last: the first).
    Returns the text's and the edited text's fingerprints, their likeness
    (``near_edited``), the likeness to the next document (``near_next``), the
    text's length and the edited text's SHA-256 digest.  Null texts are empty.
    Rows without an id come last; rows with equal ids follow each other by
    text.  Texts cross the network once, in blocks of consecutive ids.
    """
    kinds = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
             "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([("next", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
        texts = [t or "" for t in block["text"].to_pylist()]
        count = len(texts) - sum(block["next"].to_pylist())
        following = texts[1:count + 1] if count < len(texts) else texts[1:] + texts[:1]
        edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, following)]
        own = signatures(pa.array(texts[:count + 1], pa.large_string()))
        after = own[1:count + 1] if count < len(texts) else own[1:] + own[:1]
        changed = signatures(pa.array(edited, pa.large_string()))
        columns = [block["doc_id"].to_pylist()[:count], [len(t) for t in texts[:count]],
                   [hashlib.sha256(t.encode()).hexdigest() for t in edited], own[:count], changed,
                   [likeness(a, b) for a, b in zip(own, changed)], [likeness(a, b) for a, b in zip(own, after)]]
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns)})

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    bounds = block_bounds(docs, block_bytes)
    return with_block(docs, bounds, with_next=len(bounds) > 1).groupBy("block").applyInArrow(compare, schema)


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to edited and other texts."""
    return edit_sensitivity(read_table(spark, tables_dir, "documents"))
