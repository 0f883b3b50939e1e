"""Hard negatives from embeddings: rows of other labels that score almost as
well for an anchor as its true matches.

Scores are inner products.  Each vector gets one more component that brings all
of them to the same length, which leaves the scores of anchors as they are and
turns them into angles.  Over these vectors stands a cover tree: a node's rows lie
within an angle of its centre, and its children's centres are more than half
that angle apart.  The angle bounds what any row of a node can score.
A search opens the node with the best bound first, skips nodes outside the wanted
range of scores and ends when no node can improve the result.  Rows are
scored exactly, in whole numbers.

Plan: rows fall into blocks by the hash of their id, each with a tree of its own,
written once.  Anchors meet the blocks packed in groups, so a task holds one
block and one group whatever the size of the corpus.  The first search finds each
anchor's matches, the second the negatives in the range that each match gives.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.blocks import part_count
from cardlake.session import run_folder

SCALE = 256
BLOCK_ROWS = 1 << 16
LEAF_ROWS = 16
NET_ROWS = 512
_EXACT_IN_FLOAT = 2 ** 24
_LARGEST = 2.0 ** 62

_NODE = np.dtype([("centre", "<i8"), ("angle", "<f8"), ("rows", "<i8", 2), ("children", "<i8", 2)])
_TREE = ["ids", "labels", "vectors", "nodes"]
_ANCHORS = ["anchor_ids", "anchor_labels", "anchor_vectors"]
_WINDOWS = "array<struct<anchor_id: long, positive_score: long>>"


class CoverTree(NamedTuple):
    """Rows in tree order.  A node has rows of its own, which a search scores when
    it opens the node, and children; both are ranges."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray


def _net(lifted: np.ndarray, rows: np.ndarray, centre: int, least: float) -> list[np.ndarray]:
    """Split rows into groups around centres whose products with each other are
    under ``least``; each row is with the nearest centre found by its turn, the
    first group with the given centre.  A group's centre comes first."""
    rows = np.concatenate([[centre], rows[rows != centre]])
    centres, owner = [centre], np.zeros(len(rows), dtype=np.int64)
    for start in range(1, len(rows), NET_ROWS):
        own = rows[start:start + NET_ROWS]
        near = lifted[own] @ lifted[centres].T
        owner[start:start + len(own)] = near.argmax(axis=1)
        free = np.flatnonzero(near.max(axis=1) < least)
        among = lifted[own[free]] @ lifted[own[free]].T
        waiting = np.ones(len(free), dtype=bool)
        for i in range(len(free)):
            if waiting[i]:
                taken = waiting & (among[i] >= least)
                taken[i] = True
                owner[start + free[taken]] = len(centres)
                waiting &= ~taken
                centres.append(own[free[i]])
    order = np.argsort(owner, kind="stable")
    return np.split(rows[order], np.cumsum(np.bincount(owner))[:-1])


def cover_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norm: float) -> CoverTree:
    """A tree over at least one row; ``norm`` is the common length, not less than
    that of any vector."""
    wide = vectors.astype(np.float64)
    lifted = np.column_stack([wide, np.sqrt(np.maximum(norm ** 2 - (wide ** 2).sum(axis=1), 0))]) / (norm or 1)
    nodes, order = np.zeros(1, _NODE), []
    waiting, done, placed = [np.arange(len(ids))], 0, 0
    while done < len(waiting):
        rows = waiting[done]
        centre = rows[0]
        products = np.clip(lifted[rows] @ lifted[centre], -1, 1)
        angle = np.arccos(products.min())
        groups = [rows] if len(rows) <= LEAF_ROWS or angle < 1e-6 else _net(lifted, rows, centre, np.cos(angle / 2))
        small = [g for g in groups if len(g) <= LEAF_ROWS or len(groups) == 1]
        large = [g for g in groups if len(g) > LEAF_ROWS and len(groups) > 1]
        count = sum(map(len, small))
        order += small
        nodes[done] = (centre, angle, (placed, placed + count), (len(waiting), len(waiting) + len(large)))
        nodes = np.concatenate([nodes, np.zeros(len(large), _NODE)])
        waiting += large
        placed, done = placed + count, done + 1
    order = np.concatenate(order)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    nodes["centre"] = place[nodes["centre"]]
    return CoverTree(ids[order], labels[order], vectors[order], nodes)


class AnchorSearch:
    """Searches one tree for one anchor, any number of times."""

    def __init__(self, tree: CoverTree, norm: float, anchor: int, label: int, vector: np.ndarray):
        self.tree, self.anchor, self.label, self.vector = tree, anchor, label, vector
        self.reach = float(np.sqrt((vector.astype(np.float64) ** 2).sum())) * norm
        self.opened: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _open(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of a node's own rows; least and greatest score in each child."""
        if number not in self.opened:
            node = self.tree.nodes[number]
            scores = np.clip(self.tree.vectors[slice(*node["rows"])] @ self.vector, -_LARGEST, _LARGEST)
            children = self.tree.nodes[slice(*node["children"])]
            products = self.tree.vectors[children["centre"]].astype(np.float64) @ self.vector / (self.reach or 1)
            to_centre, angle = np.arccos(np.clip(products, -1, 1)), children["angle"]
            # Room for rounding; it only opens a node more.
            room = 1 + 1e-6 * self.reach
            self.opened[number] = (scores, np.minimum(self.reach * np.cos(np.minimum(to_centre + angle, np.pi)) - room, _LARGEST),
                                   self.reach * np.cos(np.maximum(to_centre - angle, 0)) + room)
        return self.opened[number]

    def best(self, count: int, same_label: bool, low: float = -np.inf, high: float = np.inf
             ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``count`` best rows that score from ``low`` to
        ``high``, best first, equal scores by id; never the anchor itself."""
        scores, ids = np.zeros(0), np.zeros(0, dtype=np.int64)
        queue = [(-np.inf, 0)]
        while queue:
            bound, number = heapq.heappop(queue)
            least = max(low, scores[-1]) if len(scores) == count else low
            if -bound < least:
                break
            own, lowest, highest = self._open(number)
            fits = np.flatnonzero((own >= least) & (own <= high))
            start = self.tree.nodes[number]["rows"][0]
            fits = fits[((self.tree.labels[start + fits] == self.label) == same_label)
                        & (self.tree.ids[start + fits] != self.anchor)]
            if len(fits) > count:
                fits = fits[own[fits] >= np.partition(own[fits], -count)[-count]]
            scores, ids = np.concatenate([scores, own[fits]]), np.concatenate([ids, self.tree.ids[start + fits]])
            order = np.lexsort((ids, -scores))[:count]
            scores, ids = scores[order], ids[order]
            first = self.tree.nodes[number]["children"][0]
            for child in np.flatnonzero((highest >= least) & (lowest <= high)):
                heapq.heappush(queue, (-min(highest[child], high), int(first + child)))
        return scores, ids


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and whole-number ``vector``, one row for each id."""
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("double"))
    return (vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")))


def _matrix(lists: pa.ChunkedArray, width: int, kind: str) -> np.ndarray:
    """Vectors as rows of one width; components that a vector lacks are 0."""
    sizes = np.array(lists.combine_chunks().value_lengths(), dtype=np.int64)
    matrix = np.zeros((len(sizes), width), dtype=kind)
    matrix[np.arange(width) < sizes[:, None]] = lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return matrix


def _without_spare_copies(labels: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows that can be in a result of ``count``: of equal vectors with equal
    labels only the first ids can, and one more in place of an anchor."""
    _, same = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, labels, same))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (same[order[1:]] != same[order[:-1]]) | (labels[order[1:]] != labels[order[:-1]])
    starts = np.flatnonzero(new)
    return order[np.arange(len(order)) - starts[np.cumsum(new) - 1] <= count]


def hard_negatives(vectors: DataFrame, anchor_step: int = 100, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Negatives for each anchor and each of its best matches.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  Components are taken as floor(256 x), and a score is the inner product
    with the anchor.  Anchors are the rows whose id is divisible by
    ``anchor_step``; an anchor's positives are its ``positives`` best other rows with
    its label.  A negative has another label and scores from ``low_percent`` to
    ``high_percent`` of the positive's score.  Higher scores come first, equal ones
    by id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``, up to ``negatives`` rows for each
    anchor and positive.  Rows with a missing id, label, vector or component, or with an
    infinite one, take no part.  Of rows with the same id the one with
    the smallest label and vector counts.  Shorter vectors are filled with zeros.
    Scores beyond 2**53 are rounded, and those beyond 2**62 count as that.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, width, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(square)).first()
    width, norm = max(width or 0, 1), float(np.sqrt(longest or 0))
    kind = "float32" if (longest or 0) < _EXACT_IN_FLOAT else "float64"
    blocks = part_count(spark, total, block_rows)
    count = max(positives, negatives)

    def block_of(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks))

    def grow(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        matrix = _matrix(block["vector"], width, kind)
        anchors = np.flatnonzero(ids % anchor_step == 0)
        kept = _without_spare_copies(labels, ids, matrix, count)
        tree = cover_tree(ids[kept], labels[kept], matrix[kept], norm)
        parts = [*tree, ids[anchors], labels[anchors], matrix[anchors]]
        return pa.table([pa.array([key[0].as_py()], pa.int64()), *[pa.array([p.tobytes()], pa.binary()) for p in parts]],
                        names=["block", *_TREE, *_ANCHORS])

    one_each = rows.withColumn("vector", F.col("vector").cast("array<float>" if kind == "float32" else "array<double>"))
    one_each = one_each.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    folder = run_folder(spark, "hard_negatives")
    (one_each.select("vec_id", "row.label", "row.vector", block_of("vec_id").alias("block")).groupBy("block")
     .applyInArrow(grow, "block long, " + ", ".join(f"{name} binary" for name in _TREE + _ANCHORS))
     .write.parquet(folder))
    grown = spark.read.parquet(folder)
    # A group holds about as many anchors as a block has rows.
    groups = -(-blocks // anchor_step)
    trees = grown.select("block", *_TREE, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    anchors = grown.select(F.col("block").alias("home"), *_ANCHORS)

    def search(windows: DataFrame | None) -> DataFrame:
        asked = (anchors.withColumn("windows", F.lit(None).cast(_WINDOWS)) if windows is None
                 else anchors.join(windows, "home"))
        asked = asked.select(*_ANCHORS, "windows", F.expr(f"cast(home div {anchor_step} as int)").alias("group"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
        return trees.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(
            find, "anchor_id long, positive_score long, score long, found_id long")

    def find(trees: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
        for packed in trees.to_pylist():
            tree = CoverTree(np.frombuffer(packed["ids"], np.int64), np.frombuffer(packed["labels"], np.int64),
                             np.frombuffer(packed["vectors"], kind).reshape(-1, width), np.frombuffer(packed["nodes"], _NODE))
            for group in asked.to_pylist():
                ranges: dict[int, list[int]] = {}
                for window in group["windows"] or ():
                    ranges.setdefault(window["anchor_id"], []).append(window["positive_score"])
                own = zip(np.frombuffer(group["anchor_ids"], np.int64).tolist(), np.frombuffer(group["anchor_labels"], np.int64),
                          np.frombuffer(group["anchor_vectors"], kind).reshape(-1, width))
                for anchor, label, vector in own:
                    at = AnchorSearch(tree, norm, anchor, label, vector)
                    if group["windows"] is None:
                        results = [(0, *at.best(positives, True))]
                    else:
                        results = [(score, *at.best(negatives, False, -(-low_percent * score // 100), high_percent * score // 100))
                                   for score in ranges.get(anchor, ())]
                    found += [(np.full(len(ids), anchor), np.full(len(ids), score),
                               scores.astype(np.int64), ids)
                              for score, scores, ids in results]
        return pa.table([np.concatenate(column) for column in zip(*found)],
                        names=["anchor_id", "positive_score", "score", "found_id"])

    def ranked(found: DataFrame, most: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    matches = ranked(search(None), positives).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    windows = matches.groupBy(block_of("anchor_id").alias("home")).agg(
        F.collect_set(F.struct("anchor_id", "positive_score")).alias("windows"))
    return (matches.join(ranked(search(windows), negatives), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
