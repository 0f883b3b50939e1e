import random

from cardlake.llm.repeated_spans import remove_repeated_spans, repeated_span_report
from tests.llm.helpers import digest, documents, prose, words


def brute_force(rows, window):
    """Per id: words, removed words and kept text, by comparing all windows."""
    first = {}
    split = {i: words(t) for i, t in rows}
    for i in sorted(split):
        for p in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][p:p + window]), i)
    result = {}
    for i, own in split.items():
        gone = set()
        for p in range(len(own) - window + 1):
            if first[tuple(own[p:p + window])] < i:
                gone.update(range(p, p + window))
        result[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    return result


def test_equals_comparison_of_all_windows(spark):
    passage = prose(0, 30)
    draw = random.Random(5)
    texts = [None, "", "one", " \n\t ", "é \x0b ü", passage, prose(1, 9), prose(1, 12), prose(1, 12)]
    for i in range(60):
        parts = [prose(100 + i, draw.randrange(25)), passage[draw.randrange(60):], prose(draw.randrange(4), 14)]
        texts.append(draw.choice(["\n", "  ", " "]).join(draw.sample(parts, 3)))
    texts.append("a b " * 500)
    docs = documents(spark, texts)
    for block_bytes in (500, 1 << 24):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
               for r in remove_repeated_spans(docs, 10, block_bytes).collect()}
        assert got == brute_force(enumerate(texts), 10)


def test_removed_intervals_are_maximal(spark):
    shared = prose(3, 40)
    docs = documents(spark, [shared, f"x {shared} y {shared}"])
    rows = {r.doc_id: r.removed for r in remove_repeated_spans(docs, 20).collect()}
    assert rows[0] == [] and [tuple(x) for x in rows[1]] == [(1, 41), (42, 82)]


def test_missing_and_repeated_ids(spark):
    text = prose(4, 60)
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (None, None)], "doc_id long, text string")
    rows = sorted(((r.doc_id or -1), r.n_removed) for r in remove_repeated_spans(docs).collect())
    assert rows == [(-1, 0), (-1, 60), (3, 0), (3, 0)]
    assert remove_repeated_spans(docs.limit(0)).count() == 0


def test_report_covers_every_document(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    expected = brute_force(docs, 50)
    rows = repeated_span_report(spark, sf0001).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == {
        i: (n, out, digest(kept)) for i, (n, out, kept) in expected.items()}
