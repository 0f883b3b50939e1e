"""All texts are made up for the tests."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from cardlake.llm.exact_copies import DigestTable, _entries, exact_copies, exact_copy_report, new_texts, text_digests
from tests.llm.helpers import documents, prose


def digest_of(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def plain_groups(docs):
    docs = list(docs)
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[digest_of(text)].append(doc_id)
    return sorted((doc_id, min(groups[digest_of(text)]), len(groups[digest_of(text)]),
                   doc_id == min(groups[digest_of(text)]), digest_of(text)) for doc_id, text in docs)


def test_report_equals_grouping_by_text(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        assert sorted(tuple(r) for r in exact_copy_report(spark, folder).collect()) == plain_groups(docs)


def test_white_space_and_odd_rows(spark):
    texts = ["a b", "a \t\n b", " a b", "a\xa0b", "A b", None, "", " ", "\n\n", "é\x0bx", "é x", "x" * 3_000_000,
             "x" * 3_000_000] + ["same"] * 500
    docs = documents(spark, texts)
    found = exact_copies(docs.withColumn("digest", docs.doc_id).withColumn("part", docs.doc_id))
    assert (sorted((r.doc_id, r.keep_id, r.group_size) for r in found.collect())
            == [r[:3] for r in plain_groups(enumerate(texts))])
    assert exact_copies(docs.limit(0)).count() == 0
    unnamed = docs.selectExpr("if(doc_id in (1, 7), doc_id, null) doc_id", "text").where("text in ('a b', 'a \\t\\n b', '')")
    assert (sorted((r.doc_id or -1, r.keep_id or -1, r.group_size) for r in exact_copies(unnamed).collect())
            == [(-1, -1, 1), (-1, 1, 2), (1, 1, 2)])


def test_table_is_minimal_and_perfect():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(30_000)]
    rows = pa.table({"digest": digests[:20_000], "winner": range(20_000), "rows": range(20_000)})
    table = DigestTable.unpacked(*DigestTable.build(_entries(rows)).packed())
    slots = table.find(np.frombuffer(b"".join(digests), "V32"))
    assert sorted(slots[:20_000]) == list(range(20_000)) and (slots[20_000:] == -1).all()
    assert (table.slots["winner"][slots[:20_000]] == np.arange(20_000)).all()
    assert len(DigestTable.build(_entries(rows.slice(0, 0))).find(np.frombuffer(digests[0], "V32"))) == 1


def test_texts_new_to_a_history(spark):
    old = text_digests(documents(spark, [prose(i, 20) for i in range(50)] + [None]))
    docs = documents(spark, [prose(i % 80, 20) for i in range(30, 190)] + ["", "new", "new "], start=1000)
    first = {}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        first.setdefault(digest_of(row.text), row.doc_id)
    known = {bytes(r.digest).hex() for r in old.collect()}
    assert ({bytes(r.digest).hex(): r.doc_id for r in new_texts(docs, old).collect()}
            == {digest: doc_id for digest, doc_id in first.items() if digest not in known})
