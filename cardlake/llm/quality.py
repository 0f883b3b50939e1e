"""Document quality by regularised quadratic discriminant analysis.

A document is described by a few transformed statistics of its characters and
words.  Each label's documents get a mean and a covariance matrix that is
shrunk towards its diagonal, and a document's score is the probability that
follows from the difference of the two log densities.  Densities use Mahalanobis
distances from Cholesky factors that are computed once per fit.

The texts are read once, without a shuffle.  A fit sums counts, means and
products per label in Spark, so it uses every labelled document; only those
sums, whose size does not depend on the corpus, reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.words import slices, split_words, text_bytes
from cardlake.session import checkpoint_root
from cardlake.sources.tables import read_table

SHRINKAGE = 0.02
THRESHOLD = 0.3
FOLDS = 5

# Byte classes with their usual share in prose.  Short texts are described as if
# this many bytes or words of usual prose stood beside them, as a few words say
# little about quality.
_CLASSES = {b"ABCDEFGHIJKLMNOPQRSTUVWXYZ": 0.015, b"0123456789": 0.001, b".,;:?'\"-()": 0.025,
            b"!#$%&*|=<>{}[]\\^_~`+/@": 0.0005, b"\n": 0.003}
_USUAL_BYTES, _USUAL_WORDS = 120, 20
_WORD_LENGTH, _WORD_LENGTH_SQUARED, _REPEATED_NEXT, _SENTENCE_ENDS = 5.2, 34.0, 0.005, 0.09

STATISTICS = ["words", "word_length", "length_spread", "upper", "digits", "punctuation", "symbols", "line_breaks",
              "repeated_next", "distinct_words", "sentence_ends"]


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per document; zero counts give finite values."""
    words = split_words(data, offsets)
    n_words = np.diff(words.first)
    n_bytes = np.diff(offsets)

    def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def word_share(values: np.ndarray, usual: float) -> np.ndarray:
        return (per_document(values, words.first) + usual * _USUAL_WORDS) / (n_words + _USUAL_WORDS)

    lengths = (words.ends - words.starts).astype(np.float64)
    mean = word_share(lengths, _WORD_LENGTH)
    spread = np.sqrt(np.maximum(word_share(lengths ** 2, _WORD_LENGTH_SQUARED) - mean ** 2, 0))
    shares = []
    for members, usual in _CLASSES.items():
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        shares.append((per_document(table[data], offsets) + usual * _USUAL_BYTES) / (n_bytes + _USUAL_BYTES))
    rows = np.repeat(np.arange(len(n_words)), n_words)
    same = np.zeros(len(rows), dtype=bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    order = np.lexsort((words.hashes, rows))
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (rows[1:] != rows[:-1])
    stops = np.isin(data[words.ends - 1], list(b".?!")) if len(rows) else same
    distinct = word_share(new, 1.0)
    return np.column_stack([
        np.log1p(n_words), np.log1p(mean), np.log1p(spread),
        *[np.log(s + 0.002) for s in shares],
        np.log(word_share(same, _REPEATED_NEXT) + 0.01),
        np.log(distinct + 0.05) + 0.12 * np.log1p(n_words),
        np.log(word_share(stops, _SENTENCE_ENDS) + 0.01)])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the document's statistics."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = document_statistics(*text_bytes(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _as_lists(values)], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, statistics array<double>")


def _as_lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()))


@dataclass
class LabelDensity:
    """A Gaussian density: mean, inverse Cholesky factor and log scale with the
    label's share of the documents."""

    mean: np.ndarray
    whiten: np.ndarray
    scale: float

    def log_density(self, values: np.ndarray) -> np.ndarray:
        return self.scale - 0.5 * (((values - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> dict[int, LabelDensity]:
    """Densities of both labels from rows of ``label`` (0 or 1) and
    ``statistics``.  A label without rows has no density."""
    size = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, size)
            values = np.column_stack([np.ones(len(values)), values])
            labels = batch.column("label").to_numpy()
            for label in np.unique(labels):
                own = values[labels == label]
                products = (own.T @ own).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(products), pa.int32()), pa.array(np.arange(len(products)), pa.int32()),
                     pa.array(products)], ["label", "cell", "total"])

    cells = (labelled.select(F.col("label").cast("int"), "statistics")
             .mapInArrow(sums, "label int, cell int, total double")
             .groupBy("label", "cell").agg(F.sum("total").alias("total")).orderBy("label", "cell").collect())
    moments = {label: np.array([c.total for c in cells if c.label == label]).reshape(size + 1, size + 1)
               for label in {c.label for c in cells}}
    rows = sum(m[0, 0] for m in moments.values())
    densities = {}
    for label, m in moments.items():
        mean = m[0, 1:] / m[0, 0]
        covariance = m[1:, 1:] / m[0, 0] - np.outer(mean, mean)
        diagonal = np.diag(np.diag(covariance) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal)
        densities[label] = LabelDensity(mean, np.linalg.inv(factor),
                                        float(np.log(m[0, 0] / rows) - np.log(np.diag(factor)).sum()))
    return densities


def score(described: DataFrame, densities: dict[int, LabelDensity]) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1.  Without a density
    for one label, the other is certain; without any, the score is 0.5."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            if len(densities) == 2:
                gap = densities[0].log_density(values) - densities[1].log_density(values)
                result = 1 / (1 + np.exp(np.clip(gap, -700, 700)))
            else:
                result = np.full(len(values), float(next(iter(densities), 0.5)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(result)], ["doc_id", "score"])

    return described.mapInArrow(scores, "doc_id long, score double")


def held_out() -> Column:
    """Whether a document is kept from every fit, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Quality of every document, learnt from the labelled ones.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``quality``.  Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1 and
    ``predicted``, 1 from ``threshold`` on.  Only rows with a label that are not
    held out are learnt from; null labels and labels of unknown documents are
    ignored.  Null and empty texts are scored like any other.
    """
    checkpoint_root(docs.sparkSession)
    described = with_statistics(docs).checkpoint()
    known = labels.select("doc_id", F.col("quality").alias("label")).where("label in (0, 1)")
    densities = fit(described.join(known, "doc_id").where(~held_out()))
    return (score(described, densities)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
