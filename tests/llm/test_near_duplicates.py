import random

import pytest

from cardlake.llm.components import connected_components
from cardlake.llm.near_duplicates import near_duplicate_report, near_duplicates
from tests.llm.helpers import documents, prose, words


def brute_force(rows, size):
    """Per id the set size and the smallest linked id, comparing all pairs."""
    sets = {}
    for i, text in rows:
        own = words(text, lower=True)
        sets[i] = {tuple(own[p:p + size]) for p in range(max(1, len(own) - size + 1))} if own else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(text, edits, seed):
    draw = random.Random(seed)
    own = text.split()
    for _ in range(edits):
        own[draw.randrange(len(own))] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(own)


@pytest.mark.parametrize("size", [2, 5])
def test_equals_comparison_of_all_pairs(spark, size):
    base = prose(1, 120, 5000)
    texts = [None, "", "  \n", "One", "one", "two words", "TWO  words", base, base.upper(), base]
    texts += [edited(base, i % 9, i) for i in range(90)]
    chain = prose(2, 200, 5000)
    for i in range(15):
        chain = edited(chain, 6, i)
        texts.append(chain)
    texts += [prose(50 + i, 60) for i in range(20)] + ["la " * 3000]
    got = near_duplicates(documents(spark, texts), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(enumerate(texts), size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(texts)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_only_texts_without_words(spark):
    rows = near_duplicates(documents(spark, [None, "", " \n"])).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [(i, 0, i, True) for i in range(3)]


def test_report_equals_comparison_of_all_pairs(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    got = near_duplicate_report(spark, odd_dir).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 2)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, 5), (100, 99)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 10 for i in range(10, 61)}, 99: 99, 100: 99}
