"""All texts are made up for the tests."""

import math
import re
from collections import Counter

import pytest

from cardlake.llm.ranked_search import best_documents, ranked_search_report
from tests.llm.helpers import documents, prose

ITEM = "item_id string, text string"


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_ranking(docs, items, places=20):
    """Every score of every document, by the definition."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    present, total = sum(n > 0 for n in sizes), sum(sizes)
    holders = Counter(t for _, c in counts for t in c)
    ranking = []
    for item_id, text in items:
        scored = []
        for (doc_id, own), n in zip(counts, sizes):
            score = 0
            for term in terms(text):
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * present + 2) / (2 * holders[term] + 1)))
                    length = 100 - 25 + 25 * n * present // total
                    score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 12 * length))
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id))
        ranking += [(item_id, rank, None if doc_id == math.inf else doc_id, -score)
                    for rank, (score, doc_id) in enumerate(sorted(scored)[:places], 1)]
    return ranking


def rows(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.mark.parametrize("coordinates,group_words", [(512, 200_000), (3, 60)])
def test_equals_scoring_every_document(spark, coordinates, group_words):
    texts = [prose(i, 5 + 7 * i % 90, 60) for i in range(150)] + [None, "", " .,", "Ünï W1 w1", prose(3, 40, 60),
                                                                  prose(3, 40, 60), prose(9, 5000, 60)]
    items = [("a", prose(500, 20, 60)), ("b", prose(501, 50, 80)), ("c", None), ("d", "w1 W1 ünï"), ("e", "none"),
             (None, "w2 w3"), ("a", "w5")]
    docs = documents(spark, texts)
    found = best_documents(docs, spark.createDataFrame(items, ITEM), 7, coordinates, group_words)
    assert rows(found) == sorted(plain_ranking(enumerate(texts), items, 7), key=str)


def test_sample_tables(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
        assert rows(ranked_search_report(spark, folder)) == sorted(plain_ranking(docs, items), key=str)


def test_odd_tables(spark):
    docs, items = documents(spark, ["w1 w2"]), spark.createDataFrame([("a", "w1")], ITEM)
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    assert best_documents(documents(spark, [None, "", "!"]), items).count() == 0
    twins = docs.unionAll(docs).unionAll(docs.selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars"))
    found = best_documents(twins.withColumn("query", docs.doc_id).withColumn("score", docs.doc_id), items)
    assert [(r["rank"], r.doc_id) for r in sorted(found.collect(), key=lambda r: r["rank"])] == [(1, 0), (2, 0), (3, None)]
