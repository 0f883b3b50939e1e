from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import documents, prose, words
from tests.llm.test_decontamination import brute_force


def test_stages_on_small_documents(spark, sf0001):
    texts = [None, "", prose(1, 80), prose(1, 80), prose(2, 90)] + [f"Shared line\n{prose(i, 40)}" for i in range(20, 34)]
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    texts += [f"{prose(90, 60)} {item} {prose(91, 60)}", item]
    docs = documents(spark, texts)
    stages = dict(corpus_pipeline.STAGES)

    lines = {r.doc_id: r.text for r in stages["line dedup"](spark, docs, sf0001).collect()}
    assert [i for i, t in lines.items() if "Shared" in t] == [5] and len(lines) == len(texts)
    unique = stages["near duplicates"](spark, docs, sf0001)
    assert {r.doc_id for r in unique.collect()} == set(range(len(texts))) - {3}
    clean = stages["benchmark decontamination"](spark, docs, sf0001)
    assert clean.columns == docs.columns
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert set(kept) == set(range(len(texts))) - {len(texts) - 1}
    assert words(kept[len(texts) - 2]) == words(f"{prose(90, 60)} {'.' if item[-1] == '.' else ''} {prose(91, 60)}")


def test_documents_without_an_id_are_judged_too(spark, sf0001):
    without_id = F.lit(None).cast("long")
    texts = [prose(1, 80), prose(1, 80), prose(2, 90), "", "", None, prose(3, 90)]
    docs = documents(spark, [prose(3, 90)]).union(documents(spark, texts).withColumn("doc_id", without_id))
    stages = dict(corpus_pipeline.STAGES)
    unique = [r.text or "" for r in stages["near duplicates"](spark, docs, sf0001).collect()]
    assert sorted(unique) == sorted([prose(1, 80), prose(2, 90), prose(3, 90), "", "", ""])

    named = spark.read.parquet(f"{sf0001}/documents.parquet").select(*docs.columns)
    good = stages["quality classifier"](spark, named.union(named.withColumn("doc_id", without_id)), sf0001).collect()
    assert sorted(r.text for r in good if r.doc_id is None) == sorted(r.text for r in good if r.doc_id is not None)
    assert 0 < len(good) < 2 * named.count()


def test_run(spark, sf001):
    mix = corpus_pipeline.run(spark, sf001).cache()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()
    hits = brute_force([(i, r.text) for i, r in enumerate(mix.collect())], items)
    assert mix.count() > 1000 and not any(hit for _, hit, _ in hits.values())
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept = {r.doc_id for r in mix.select("doc_id").distinct().join(labels.where("quality = 0"), "doc_id").collect()}
    assert len(kept) <= 0.05 * labels.where("quality = 0").count()


def test_empty_corpus(spark, sf0001):
    docs = documents(spark, ["a"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0
