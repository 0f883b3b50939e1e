"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its distinct word shingles.  Under each of
``PERMUTATIONS`` random orders of the hash values both the smallest and the
largest shingle are kept, so one pass over a set gives two signature values
that agree between two documents with a chance equal to their Jaccard
similarity.  Signatures are cut into bands; documents that agree on a band are
candidates, and every candidate pair is confirmed on the full sets.  At a
similarity of 0.8 a pair shares none of the 40 bands of 5 values with a chance
of about 1e-7.

Plan, made for large groups of copies:

* Documents with equal sets form one class, and only its smallest id goes on.
* Within a band, members are compared with one pivot, not with each other.
  This joins most of a large group in a number of comparisons that grows with
  the group's size, not its square.
* Members whose band still spans several components are then compared across
  components only.  They meet by band and by one of their rarest shingles, which
  every link has in common, so documents made from one template do not all meet.  No link between components is missed, no pair inside a
  component is made, and a document whose edits are all its own meets nobody.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components
from cardlake.llm.words import mix, shingles, slices, split_words, text_bytes
from cardlake.session import checkpoint_root
from cardlake.sources.tables import read_table

PERMUTATIONS = 100
BAND_VALUES = 5
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
RARITY_SLOTS = 1 << 16


def _signatures(size: int):
    draws = np.random.default_rng(11).integers(0, 2 ** 63, (2, 2 * PERMUTATIONS), dtype=np.uint64)
    factors, weights = draws * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingles(split_words(*text_bytes(part.column("text")), lower=True), size)
                counts = np.diff(first)
                full = np.flatnonzero(counts)
                starts = first[full]
                values = np.zeros((len(full), 2 * PERMUTATIONS), dtype=np.uint64)
                sums = np.zeros((2, part.num_rows), dtype=np.uint64)
                if len(full):
                    for i in range(PERMUTATIONS):
                        permuted = hashes * factors[i]
                        values[:, 2 * i] = np.minimum.reduceat(permuted, starts)
                        values[:, 2 * i + 1] = np.maximum.reduceat(permuted, starts)
                    for i in (0, 1):
                        sums[i, full] = np.add.reduceat(mix(hashes ^ factors[i]), starts)
                values = mix(values * weights)
                bands = values.reshape(len(full), 2 * PERMUTATIONS // BAND_VALUES, BAND_VALUES).sum(axis=2, dtype=np.uint64)
                bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     _lists(bands, counts)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return sign


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A row of values for each document with shingles, none for the others."""
    offsets = np.concatenate([[0], np.cumsum((counts > 0) * values.shape[1])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()))


def _shingle_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingles(split_words(*text_bytes(part.column("text")), lower=True), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()),
                                                                     pa.array(hashes.view(np.int64)))],
                    ["doc_id", "shingles"])

    return sets


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents linked by shingle sets of at least ``percent`` similarity.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.
    A-Z count as a-z.  Returns per document the size of its set, the smallest
    id it is linked to through any number of links (``component_id``) and
    whether it is that document (``kept``).  A document with fewer words than a
    shingle is one shingle; null, empty and blank texts have none and stand
    alone.  Of copies without an id, none is kept beside one with an id.  An empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    signed = texts.mapInArrow(_signatures(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, "
                                                          "bands array<long>").checkpoint()
    key = ["n_shingles", "set_a", "set_b"]
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    banded = (filled.join(classes.select("class_id"), F.col("doc_id") == F.col("class_id"), "left_semi")
              .select("doc_id", "n_shingles", F.explode("bands").alias("band")))
    first = F.min(F.struct("doc_id", "n_shingles"))
    crowded = banded.groupBy("band").agg(first.alias("pivot"), F.max("doc_id").alias("other"))
    members = banded.join(crowded.where("pivot.doc_id <> other").drop("other"), "band").checkpoint()

    candidates = members.select("doc_id").distinct()
    sets = (texts.join(candidates, "doc_id", "left_semi")
            .mapInArrow(_shingle_sets(shingle_words), "doc_id long, shingles array<long>").checkpoint())
    # Sets whose sizes differ too much cannot be similar enough.
    pairs = (members.where("doc_id <> pivot.doc_id")
             .where(100 * F.least("n_shingles", "pivot.n_shingles")
                    >= percent * F.greatest("n_shingles", "pivot.n_shingles"))
             .select(F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = _confirmed(pairs, sets, percent).checkpoint()
    apart = _across(members, _rarest(sets, percent), connected_components(links), percent)
    links = links.union(_confirmed(apart, sets, percent))
    components = connected_components(links)

    grouped = classes.join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
    grouped = grouped.select(*key, F.coalesce("component", "class_id").alias("group"))
    found = signed.drop("bands").join(grouped, key, "left")
    component = F.coalesce("group", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, so many that the rest alone cannot reach
    the similarity: two sets that are similar enough share at least one of them.

    Rarity only has to be the same order for all sets, so it is read from a
    table of ``RARITY_SLOTS`` counters, whatever the size of the corpus.
    """
    shift = np.uint64(64 - RARITY_SLOTS.bit_length() + 1)

    def slots(column: pa.Array) -> np.ndarray:
        return (column.flatten().to_numpy().view(np.uint64) >> shift).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.bincount(slots(batch.column("shingles")))
            used = np.flatnonzero(numbers)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(numbers[used])], ["slot", "number"])

    totals = sets.mapInArrow(count, "slot long, number long").groupBy("slot").agg(F.sum("number").alias("number"))
    table = np.zeros(RARITY_SLOTS, dtype=np.int64)
    for row in totals.collect():
        table[row.slot] = row.number

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("shingles")
            hashes, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
            rows = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((hashes, table[slots(column)], rows))
            needed = sizes - -(-sizes * percent // 100) + 1
            first = np.cumsum(sizes) - sizes
            chosen = order[np.arange(len(rows)) - first[rows] < needed[rows]]
            offsets = np.concatenate([[0], np.cumsum(needed)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                                  pa.array(hashes[chosen]))], ["doc_id", "rarest"])

    return sets.mapInArrow(choose, "doc_id long, rarest array<long>")


def _across(members: DataFrame, rarest: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of band members in different components.

    Each pair is made from the side outside the band's most common component, and
    only if a shingle is among the rarest of both: as many of each as it may
    have without the other at this similarity.
    """
    placed = (members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
    split = (sizes.groupBy("band").agg(F.count(F.lit(1)).alias("parts"), F.max_by("component", F.struct("size", "component")).alias("main"))
             .where("parts > 1").select("band", "main"))
    keyed = (placed.join(split, "band").join(rarest, "doc_id")
             .select("band", "main", "component", "doc_id", "n_shingles", F.posexplode("rarest").alias("place", "shingle")))
    near, far = keyed.alias("near"), keyed.where("component <> main").alias("far")
    common = F.ceil(percent * (F.col("near.n_shingles") + F.col("far.n_shingles")) / (100 + percent))
    return (far.join(near, (F.col("near.band") == F.col("far.band")) & (F.col("near.shingle") == F.col("far.shingle"))
                     & (F.col("near.component") != F.col("far.component"))
                     & ((F.col("near.component") == F.col("near.main")) | (F.col("near.doc_id") < F.col("far.doc_id")))
                     & (F.col("near.place") <= F.col("near.n_shingles") - common)
                     & (F.col("far.place") <= F.col("far.n_shingles") - common))
            .select(F.least("near.doc_id", "far.doc_id").alias("a"), F.greatest("near.doc_id", "far.doc_id").alias("b"))
            .distinct())


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
