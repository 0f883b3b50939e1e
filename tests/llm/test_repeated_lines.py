from collections import defaultdict

import pytest

from cardlake.llm.repeated_lines import (REPEATED_LINE_REPORT_SQL, drop_repeated_lines, repeated_line_bitmaps,
                                         repeated_line_report)
from tests.helpers import assert_same_rows
from tests.llm.helpers import documents

SPACE = " \t\n\x0b\x0c\r"


def brute_force(texts, least, keep_first):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    lines = [(t or "").split("\n") for t in texts]
    holders = defaultdict(set)
    first = {}
    for i, own in enumerate(lines):
        for p, line in enumerate(own):
            holders[key(line)].add(i)
            first.setdefault(key(line), (i, p))
    kept = []
    for i, own in enumerate(lines):
        kept.append([x for p, x in enumerate(own) if not key(x) or len(holders[key(x)]) < least
                     or keep_first and first[key(x)] == (i, p)])
    return {i: (len(own), len(own) - len(kept[i]), "\n".join(kept[i])) for i, own in enumerate(lines)}


@pytest.mark.parametrize("keep_first", [False, True])
def test_equals_plain_rule(spark, keep_first):
    texts = [None, "", "\n", " \t\n\n ", "Ü\nü\n\xa0x"]
    texts += [f"  Shared Line\t\nown {i}\nSHARED line\n{'other' if i % 2 else 'Ü'}\r" for i in range(12)]
    texts.append("\n".join(["shared line", "x", ""] * 700))
    got = drop_repeated_lines(documents(spark, texts), 5, keep_first).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in got} == brute_force(texts, 5, keep_first)


def test_bitmaps_hold_only_dropped_stretches(spark):
    texts = ["\n".join(["u%d" % (i * 1000 + p) for p in range(130)] + ["same"]) for i in range(3)]
    rows = repeated_line_bitmaps(documents(spark, texts), 3).collect()
    assert {r.doc_id: r.dropped for r in rows} == {i: {2: 1 << 2} for i in range(3)}


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (2, "a")], "doc_id long, text string")
    assert {r.n_dropped for r in drop_repeated_lines(docs, 3).collect()} == {0}
    assert sorted((r.doc_id or 0, r.n_dropped) for r in drop_repeated_lines(docs, 2).collect()) == [
        (0, 0), (1, 1), (1, 1), (2, 1)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_report_matches_reference_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(repeated_line_report(spark, folder), REPEATED_LINE_REPORT_SQL, folder)
