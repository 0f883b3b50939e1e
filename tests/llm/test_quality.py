import numpy as np
import pytest

from cardlake.llm.quality import STATISTICS, quality_report, quality_scores, with_statistics
from tests.llm.helpers import documents, prose


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = quality_report(spark, sf001).collect()
    assert len(rows) == 1000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    judged = [(labels[r.doc_id], r.score, r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([x for x in judged if x[0] == label] for label in (1, 0))
    assert np.mean([g[1] > b[1] for g in good for b in bad]) > 0.98
    assert np.mean([g[2] == 1 for g in good]) > 0.95 and np.mean([b[2] == 0 for b in bad]) > 0.9


def test_held_out_labels_are_not_learnt_from(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "labels"))
    flipped = labels.selectExpr("doc_id", "if(crc32(cast(doc_id as string)) % 5 = 0, 1 - quality, quality) quality")
    before, after = ({r.doc_id: r.score for r in quality_scores(docs, x).collect()} for x in (labels, flipped))
    assert before == pytest.approx(after)


def test_odd_texts_and_labels(spark):
    texts = [None, "", " ", "\n\n", "!", "é" * 5000, "a " * 9000, *(prose(i, 50) for i in range(20))]
    docs = documents(spark, texts)
    values = np.array([r.statistics for r in with_statistics(docs).collect()])
    assert values.shape == (len(texts), len(STATISTICS)) and np.isfinite(values).all()
    none = spark.createDataFrame([(3, None), (999, 1)], "doc_id long, quality int")
    one = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    assert {r.score for r in quality_scores(docs, none).collect()} == {0.5}
    assert {r.predicted for r in quality_scores(docs, one).collect()} == {1}
    both = spark.createDataFrame([(i, i % 2) for i in range(7, 27)], "doc_id long, quality int")
    rows = quality_scores(docs.union(docs), both).collect()
    assert len(rows) == 2 * len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert quality_scores(docs.limit(0), both).count() == 0
