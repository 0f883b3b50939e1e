"""The best documents for each of many queries, by word impacts.

A term counts more the rarer it is, and less the longer the document (see
``best_documents`` for the exact score).  What a term adds to a document, its
impact, does not depend on the query, so each document's impacts fold into a
sketch of ``COORDINATES`` numbers: a term belongs to one coordinate by its hash, and
a coordinate holds the greatest impact of its terms.  One matrix product of
sketches and query weights then gives an upper bound of every document's score
for every query.  For each query the documents are scored exactly in order of
their bounds, until no bound reaches the last place of the list.

Documents are read twice, once to count words and once to search, and never
shuffled: a task returns at most one list for each query.  Only the queries go
to every task.  Their size is checked: they are taken in groups of at most
``GROUP_WORDS`` words, and each group is a search of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardlake.llm.words import ALPHANUMERIC, Words, mix, slices, split_words, text_bytes
from cardlake.sources.tables import read_table

PLACES = 20
COORDINATES = 512
GROUP_WORDS = 200_000
RESCORED_AT_ONCE = 32

_FOUND = "query long, doc_id long, score long"


def _terms(texts: pa.Array) -> Words:
    return split_words(*text_bytes(texts), word_bytes=ALPHANUMERIC, lower=True)


class Queries(NamedTuple):
    """A group of queries: their numbers' and ids' types, their ids, the distinct terms of all (hashes in
    order), and for each query the numbers of its terms with their counts."""

    schema: StructType
    ids: list
    terms: np.ndarray
    numbers: list[np.ndarray]
    counts: list[np.ndarray]


def query_groups(queries: DataFrame, group_words: int = GROUP_WORDS) -> Iterator[Queries]:
    """The queries that have terms, in groups of about ``group_words`` terms at
    most, read one partition at a time."""
    schema = StructType([StructField("query", LongType()), queries.schema["item_id"]])
    ids, hashes, size = [], [], 0
    for row in queries.select(F.col("item_id").alias("id"), "text").toLocalIterator():
        own = _terms(pa.array([row.text], pa.string())).hashes
        if size and size + len(own) > group_words:
            yield _group(schema, ids, hashes)
            ids, hashes, size = [], [], 0
        if len(own):
            ids.append(row.id)
            hashes.append(own)
            size += len(own)
    if ids:
        yield _group(schema, ids, hashes)


def _group(schema: StructType, ids: list, hashes: list[np.ndarray]) -> Queries:
    terms = np.unique(np.concatenate(hashes))
    found = [np.unique(np.searchsorted(terms, own), return_counts=True) for own in hashes]
    return Queries(schema, ids, terms, [numbers for numbers, _ in found], [counts for _, counts in found])


def _occurrences(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document row, term number and count of each query term in each document,
    by row and number."""
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = terms[at] == words.hashes
    rows = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[known]
    pairs, counts = np.unique(rows * len(terms) + at[known], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts


def _corpus_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all documents, and for each query term the
    documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two numbers are the documents with terms and all their terms.
        totals = np.zeros(len(terms) + 2, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = _terms(part.column("text"))
                sizes = np.diff(words.first)
                totals[-2:] += np.count_nonzero(sizes), sizes.sum()
                totals[:-2] += np.bincount(_occurrences(words, terms)[1], minlength=len(terms))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["number", "total"])

    totals = np.zeros(len(terms) + 2, dtype=np.int64)
    counted = docs.select("text").mapInArrow(count, "number long, total long")
    for row in counted.groupBy("number").agg(F.sum("total").alias("total")).toLocalIterator():
        totals[row.number] = row.total
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class _Search:
    """Searches documents, some at a time, for one group of queries and keeps
    the best of each query."""

    def __init__(self, queries: Queries, documents: int, length: int, holders: np.ndarray, places: int,
                 coordinates: int):
        self.documents, self.length, self.places = documents, length, places
        rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()]
        self.terms, self.numbers = queries.terms, queries.numbers
        self.weights = [counts * np.array(rarity)[numbers] for numbers, counts in zip(self.numbers, queries.counts)]
        self.coordinate = (mix(self.terms) % np.uint64(coordinates)).astype(np.int64)
        self.folded = np.zeros((coordinates, len(self.numbers)))
        for query, (numbers, weights) in enumerate(zip(self.numbers, self.weights)):
            np.add.at(self.folded[:, query], self.coordinate[numbers], weights)
        # Per query: score and id of its best documents so far, best first.
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.numbers]

    def add(self, ids: np.ndarray, words: Words) -> None:
        rows, numbers, counts = _occurrences(words, self.terms)
        sizes = np.diff(words.first).tolist()
        lengths = np.array([75 + 25 * n * self.documents // self.length for n in sizes], dtype=np.int64)
        impacts = 1_000_000_000 * counts // (1000 * counts + 12 * lengths[rows])
        sketches = np.zeros((len(ids), len(self.folded)))
        np.maximum.at(sketches, (rows, self.coordinate[numbers]), impacts)
        bounds = sketches @ self.folded
        first = np.searchsorted(rows, np.arange(len(ids) + 1))
        for query in range(len(self.numbers)):
            self._search(query, ids, bounds[:, query], first, numbers, impacts)

    def _search(self, query: int, ids: np.ndarray, bounds: np.ndarray, first: np.ndarray, numbers: np.ndarray,
                impacts: np.ndarray) -> None:
        weights = np.zeros(len(self.terms), dtype=np.int64)
        weights[self.numbers[query]] = self.weights[query]
        open_rows = np.flatnonzero(bounds >= self._last_score(query))
        open_rows = open_rows[np.argsort(-bounds[open_rows], kind="stable")]
        for start in range(0, len(open_rows), RESCORED_AT_ONCE):
            rows = open_rows[start:start + RESCORED_AT_ONCE]
            if bounds[rows[0]] < self._last_score(query):
                break
            scores = np.array([weights[numbers[a:b]] @ impacts[a:b] for a, b in zip(first[rows], first[rows + 1])])
            scores = np.concatenate([self.best[query][0], scores])
            holders = np.concatenate([self.best[query][1], ids[rows]])
            order = np.lexsort((holders, -scores))[:self.places]
            order = order[scores[order] > 0]
            self.best[query] = scores[order], holders[order]

    def _last_score(self, query: int) -> int:
        """The least score that can still enter the query's list."""
        scores = self.best[query][0]
        return int(scores[-1]) if len(scores) == self.places else 1


def best_documents(docs: DataFrame, queries: DataFrame, places: int = PLACES, coordinates: int = COORDINATES,
                   group_words: int = GROUP_WORDS) -> DataFrame:
    """The ``places`` highest-scoring documents of each query.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and
    ``text``; other columns are ignored.  Terms are runs of letters, digits and
    non-ASCII characters, A-Z as a-z.  With N documents that have terms, L terms
    in all, n in one document, df documents holding a term and tf occurrences of
    it in a document, its weight is w = floor(1000 ln((2N + 2) / (2df + 1))) and
    its impact 10^9 tf div (1000 tf + 12 m), where m = 75 + 25nN div L.  A score
    sums weight times impact over the query's terms, repeats included.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, above 0 only;
    equal scores go by ascending id, missing ids last.  Every row of either
    table stands for itself.  Queries without terms and documents without text find
    nothing.
    """
    found = [_ranked(docs, group, places, coordinates) for group in query_groups(queries, group_words)]
    empty = queries.limit(0).selectExpr("item_id", "0 rank", "0L doc_id", "0L score")
    return reduce(DataFrame.unionAll, found) if found else empty


def _ranked(docs: DataFrame, queries: Queries, places: int, coordinates: int) -> DataFrame:
    documents, length, holders = _corpus_counts(docs, queries.terms)
    missing = np.iinfo(np.int64).max

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Search(queries, documents, length, holders, places, coordinates)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id").fill_null(missing).to_numpy(zero_copy_only=False)
                if documents:
                    state.add(ids, _terms(part.column("text")))
        for query, (scores, ids) in enumerate(state.best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), query)), pa.array(ids, mask=ids == missing), pa.array(scores)],
                ["query", "doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), queries.schema)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
