import numpy as np
import pyarrow as pa
import pytest

from cardlake.llm.fingerprints import (INNER, SPAN, closed_syncmers, common_anchors, edit_sensitivity,
                                       fingerprint_report, fingerprints, likeness, placed_anchors, signatures)
from cardlake.llm.words import range_hashes, text_bytes
from tests.llm.helpers import digest, documents, prose


def anchors(text):
    """Chosen runs of one text, stated position by position."""
    own = text.encode()
    letters = np.frombuffer(own, np.uint8).astype(np.uint64) + np.uint64(1)
    chosen = []
    for p in range(len(own) - SPAN + 1):
        starts = np.arange(p, p + SPAN - INNER + 1)
        inner = range_hashes(letters, starts, starts + INNER, 0x9E3779B97F4A7C15).tolist()
        if min(inner) in (inner[0], inner[-1]):
            chosen.append(p)
    return chosen


def test_anchors_follow_the_definition():
    texts = [prose(1, 80), "", "short", "é" * 40, prose(2, 30), "x" * 100]
    data, offsets = text_bytes(pa.array(texts))
    _, positions, rows = closed_syncmers(data, offsets)
    for row, text in enumerate(texts):
        found = sorted((positions[rows == row] - offsets[row]).tolist())
        assert found == (anchors(text) or ([0] if text else []))


def test_fingerprints_hold_every_anchor_with_its_place():
    texts = [prose(1, 3000), "", None, "short", "é" * 40, prose(2, 30), "x" * 100]
    for text, mark in zip(texts, signatures(pa.array(texts))):
        assert (placed_anchors(mark) >> 32).tolist() == (anchors(text or "") or ([0] if text else []))


def test_small_differences_and_shared_passages_of_long_texts():
    text, passage = prose(1, 30_000, 10 ** 6), prose(2, 40, 10 ** 6)
    changed = text[:90_000] + "#" + text[90_001:]
    other = f"{prose(3, 20_000, 10 ** 6)} {passage} {prose(4, 9_000, 10 ** 6)}"
    own, edited, left, right = signatures(pa.array([text, changed, f"{text} {passage}", other]))
    assert 0.999 < likeness(own, edited) < 1 and likeness(edited, own) == likeness(own, edited)
    places, others = common_anchors(left, right)
    inside = (places > len(text)) & (places < len(text) + len(passage))
    assert inside.sum() > len(passage) / (SPAN - INNER + 1) and likeness(left, right) > 0
    assert np.isin(places[inside] - len(text) - 1 + other.index(passage), others).all()


def test_repeated_phrases_count_by_their_places():
    phrase, rest = prose(1, 400), prose(2, 400)
    twice, once = signatures(pa.array([f"{phrase} {rest} {phrase}", f"{rest} {phrase}"]))
    assert likeness(twice, once) == pytest.approx(2 / 3, abs=0.05)


def test_anchors_do_not_depend_on_context(spark):
    shared = prose(3, 300)
    rows = documents(spark, [shared, f"{prose(4, 20)} {shared} {prose(5, 20)}", prose(6, 300)])
    marks = {r.doc_id: r.fingerprint for r in fingerprints(rows).collect()}
    assert likeness(marks[0], marks[1]) > 0.7 and likeness(marks[0], marks[2]) < 0.2


@pytest.mark.parametrize("block_bytes", [300, 1 << 24])
def test_edited_texts(spark, block_bytes):
    texts = [None, "", "a", "añb", "Ünïcödé " * 9, *(prose(i, 30 + i) for i in range(25)), prose(5, 35)]
    rows = {r.doc_id: r for r in edit_sensitivity(documents(spark, texts, start=7), block_bytes).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after, row = text or "", texts[(i + 1) % len(texts)] or "", rows[i + 7]
        quarter = len(text) // 4
        assert row.n_chars == len(text)
        assert row.edited_sha256 == digest(text[:len(text) - quarter] + after[:quarter])
        assert row.near_next == likeness(row.fingerprint, rows[(i + 1) % len(texts) + 7].fingerprint)
    assert rows[12 + 5].fingerprint == rows[7 + len(texts) - 1].fingerprint


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "b"), (None, None), (4, "a"), (4, "a")], "doc_id long, text string")
    assert edit_sensitivity(docs).count() == 4 and edit_sensitivity(docs.limit(0)).count() == 0


def test_report_tells_edits_from_other_texts(spark, sf001):
    report = fingerprint_report(spark, sf001)
    assert {"fingerprint", "edited_fingerprint"} <= {name for name, kind in report.dtypes if kind == "string"}
    rows = [r for r in report.collect() if r.n_chars >= 200]
    assert sum(len(r.fingerprint) for r in rows) < 0.5 * sum(r.n_chars for r in rows)
    assert np.mean([r.near_edited for r in rows]) == pytest.approx(0.6, abs=0.08)
    assert np.mean([r.near_edited > 0.35 for r in rows]) > 0.97
    assert np.mean([r.near_next < 0.35 for r in rows]) > 0.97
