from collections import defaultdict

import pytest

from cardlake.llm.mixing import drawn_slots, mixed_texts, source_mix, source_mix_report, source_targets
from tests.llm.helpers import documents, prose, words


def plain_targets(sizes):
    """Weights 5, 2, 1 over sources; repeatedly cap and share again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped = {s for s in names if not sizes[s]}
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        shares = sum(weight[s] for s in names if s not in capped)
        over = {s for s in names if s not in capped and rest * weight[s] / shares > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in capped else rest * weight[s] / shares for s in names}
        capped |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 1000, "c": 5000, "d": 3, None: 70}, {"a": 0, "b": 9}, {None: 4}, {"a": 1, "b": 1, "c": 1, "d": 900}])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(plain_targets(sizes))


def test_every_pass_takes_each_block_once(spark):
    targets = spark.createDataFrame([("a", 100_001, 250_000.0), (None, 640, 1920.0)],
                                    "source string, source_size long, target double")
    slots = drawn_slots(targets, 10, 500)
    counts = defaultdict(int)
    for r in slots.collect():
        counts[r.source, r.block] += 1
    assert {b for s, b in counts if s == "a"} == set(range(10_001)) and set(counts.values()) == {2, 3}
    per_shard = [r["count"] for r in slots.where("source = 'a'").groupBy("shard").count().collect()]
    assert min(per_shard) > 350 and max(per_shard) < 650


def test_mix_of_small_documents(spark):
    texts = [None, "", " \n", "one", *(prose(i, 5 + 13 * i) for i in range(60)), prose(1, 20_000)]
    sources = [None, "b", "c", "tiny", *("ab"[i % 2] for i in range(60)), "c"]
    docs = documents(spark, texts, sources)
    docs = docs.union(docs.where("doc_id in (5, 6)"))
    rows = source_mix(docs, block_words=16).collect()
    assert len(rows) == len(texts) + 2
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 17 for s in target)
    assert sorted(rows) == sorted(source_mix(docs.repartition(2), block_words=16).collect())


def test_equal_rows_without_words_stay_apart(spark):
    docs = spark.createDataFrame([(None, "", "a"), (None, None, "a"), (4, " ", "a"), (4, " ", "a"), (5, "x y", "a")],
                                 "doc_id long, text string, source string")
    assert sorted(r.size for r in source_mix(docs).collect()) == [0, 0, 0, 0, 2]


def test_mixed_texts_are_the_taken_words(spark):
    texts = [prose(i, 40 * i) for i in range(30)]
    docs = documents(spark, texts, ["abc"[i % 3] for i in range(30)])
    total = defaultdict(int)
    for r in mixed_texts(docs).collect():
        assert r.text.split(" ") == words(texts[r.doc_id])[r.skip:r.skip + r.taken]
        total[r.doc_id] += r.taken
    assert total == {r.doc_id: r.taken for r in source_mix(docs).collect() if r.taken}


def test_report(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        rows = source_mix_report(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
        taken, target = defaultdict(int), {}
        for r in rows:
            assert r.taken <= 3 * r.size
            taken[r.source_size] += r.taken
            target[r.source_size] = r.target
        assert all(abs(taken[s] - target[s]) <= 130 for s in target)


def test_empty_table(spark):
    assert source_mix(documents(spark, ["a"]).limit(0)).count() == 0


def test_slots_are_never_broadcast(spark):
    """Slots grow with the corpus, so they meet the texts by a shuffle."""
    docs = spark.createDataFrame([(1, "a b c", "s")], "doc_id long, text string, source string")
    for mix in (source_mix(docs), mixed_texts(docs)):
        plan = mix._jdf.queryExecution().executedPlan().toString()
        assert any("SortMergeJoin" in line and "piece_block" in line for line in plan.splitlines())
