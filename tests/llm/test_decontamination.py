import random
import re
import tracemalloc

from cardlake.llm.decontamination import (GROUP_WORDS, benchmark_hits, contamination_report, passage_finders,
                                          without_benchmark_passages)
from tests.llm.helpers import digest, documents, prose


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=10):
    result = {}
    parts = {}
    for name, text in items:
        own = item_words(text)
        for p in range(len(own) - window + 1 if len(own) >= window else min(1, len(own))):
            parts.setdefault(tuple(own[p:p + window]), set()).add(str(name))
    lengths = {len(p) for p in parts}
    for i, text in docs:
        own, hit, names = item_words(text), set(), set()
        for size in lengths:
            for p in range(len(own) - size + 1):
                if tuple(own[p:p + size]) in parts:
                    hit.update(range(p, p + size))
                    names |= parts[tuple(own[p:p + size])]
        result[i] = (len(own), hit, names)
    return result


def checked(spark, texts, items, group_words=GROUP_WORDS):
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(enumerate(texts), items)
    rows = benchmark_hits(documents(spark, texts), table, group_words=group_words).collect()
    assert len(rows) == len(texts)
    for r in rows:
        hit = {p for s in r.hits for p in range(s.start, s.end)}
        assert (r.n_words, hit, set(r["items"])) == expected[r.doc_id], r.doc_id
        assert all(a.end < b.start for a, b in zip(r.hits, r.hits[1:]))


def sample(seed):
    """Made-up items over few words, so that sequences repeat within and across them."""
    draw = random.Random(seed)
    items = [(i, prose(seed + i, draw.randrange(30), 3)) for i in range(25)]
    items += [(90, None), (91, "- !"), (92, "Ünique"), (93, "w1 w1 w2"), (94, items[3][1])]
    texts = [None, "", "...", "ünique", "Ünique x", "w1, w1; W2"]
    texts += [prose(seed + 500 + i, 60, 4) for i in range(50)]
    texts += [f"{prose(i, 9)} {items[i % 25][1].upper()}.{prose(i, 5)}" for i in range(30)]
    return texts, items


def test_equals_comparison_of_all_windows(spark):
    for seed in (1, 2000):
        checked(spark, *sample(seed))
    checked(spark, [prose(1, 40)], [])


def test_items_in_several_groups(spark):
    checked(spark, *sample(3), group_words=60)


def test_repeated_and_missing_ids_keep_their_rows(spark):
    """Also if columns have the names of results."""
    items = spark.createDataFrame([(i, prose(i, 15)) for i in range(4)], "item_id long, text string")
    texts = [prose(0, 15), prose(0, 15), prose(1, 15) + " x " + prose(3, 15), None, "", prose(9, 15)]
    docs = documents(spark, texts).selectExpr("if(doc_id < 3, 7, null) doc_id", "text", "1 hits", "2 more_hits", "3 n_words")
    one, many = ([(r.doc_id, r.n_words, r.hits, sorted(r["items"])) for r in
                  benchmark_hits(docs, items, group_words=size).collect()] for size in (1000, 15))
    assert len(one) == 6 and sorted(one, key=str) == sorted(many, key=str)
    kept = [without_benchmark_passages(docs, items, group_words=size) for size in (1000, 15)]
    assert kept[0].columns == docs.columns and sorted(kept[0].collect(), key=str) == sorted(kept[1].collect(), key=str)


def test_size_of_a_group(spark):
    """A finder of random words takes some 300 bytes for each."""
    words = 20_000
    items = spark.createDataFrame([(i, prose(i, 100, 5000)) for i in range(words // 100)], "item_id long, text string")
    tracemalloc.start()
    finder, = passage_finders(items, 10)
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert finder.holders and size < 400 * words


def test_cut_texts_do_not_depend_on_groups(spark):
    """Overlapping passages of two items, and a document that two items cover by more than half."""
    own = [f"v{i}" for i in range(30)]
    items = spark.createDataFrame([(1, " ".join(own[:18])), (2, " ".join(own[12:]))], "item_id long, text string")
    texts = [f"{prose(1, 40)} {' '.join(own)} é {prose(2, 40)}", None, prose(3, 9),
             f"{prose(4, 18)} {' '.join(own[:12])} {prose(5, 4)} {' '.join(own[18:])}"]
    results = []
    for group_words in (1000, 18):
        kept = without_benchmark_passages(documents(spark, texts), items, group_words=group_words)
        results.append({r.doc_id: r.text for r in kept.collect()})
    assert results[0] == results[1] == {0: f"{prose(1, 40)}  é {prose(2, 40)}", 1: None, 2: prose(3, 9)}


def test_report(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        docs, items = (spark.read.parquet(f"{folder}/{t}.parquet").select(i, "text").collect()
                       for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
        expected = {i: (n, len(hit), len(names), digest(",".join(sorted(names))), bool(hit))
                    for i, (n, hit, names) in brute_force(docs, items).items()}
        got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
               for r in contamination_report(spark, folder).collect()}
        assert got == expected
