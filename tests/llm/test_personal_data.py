"""All addresses, numbers and secrets here are made up for the tests."""

import random
import re

from cardlake.llm.personal_data import KINDS, SpanFinder, personal_data, personal_data_report
from tests.llm.helpers import digest, documents


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_spans(text):
    """The base kinds by searching the whole text with one pattern each."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(("email", m))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(re.fullmatch("0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])", p) for p in m[0].split(".")):
            found.append(("ip", m))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", m))
    return sorted(((k, *m.span()) for k, m in found), key=lambda s: (s[1], KINDS.index(s[0])))


def test_base_kinds_equal_plain_search():
    finder, draw = SpanFinder(), random.Random(2)
    parts = ["a.b+c@x-y.example.com", "@", "a@b", ".org", "1.2.3.4", "256.1.1.1", "0007.1.2.3", "4111111111111111",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199", "+", "7", ".", " ", "-", "(", "é", "\n",
             "+44 20 7946 0958", "x", "12", "00000000000000"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        base = [s for s in finder.spans(text) if s[0] in KINDS[:4]]
        assert base == plain_spans(text), text


def test_added_kinds():
    text = ('see https://ann:pw@host.example.com/x, token = "0123456789abcdef" and IBAN GB82 WEST 1234 5698 7654 32; '
            "IBAN GB83 WEST 1234 5698 7654 32 token of thanks, http://host.example.com")
    found = {(kind, text[a:b]) for kind, a, b in SpanFinder().spans(text) if kind in KINDS[4:]}
    assert found == {("login", "https://ann:pw@host.example.com"), ("secret", "0123456789abcdef"),
                     ("iban", "GB82 WEST 1234 5698 7654 32")}


def test_accounts_end_where_their_country_says():
    for account in ("DE89370400440532013000", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"):
        for after in ("", " BIC COBADEFFXXX", " Please pay", " 12 EUR", ".", "\n"):
            text = f"IBAN {account}{after}"
            assert [text[a:b] for kind, a, b in SpanFinder().spans(text) if kind == "iban"] == [account], text


def test_long_address_parts():
    finder = SpanFinder()
    for text in ("0" * 5_000 + ".1.2.3", "1.2.3." + "9" * 5_000, "0" * 5_000 + ".1.2.300"):
        assert [s for s in finder.spans(text) if s[0] in KINDS[:4]] == plain_spans(text)
    # Plain search takes quadratic time here, so the result is stated.
    assert finder.spans("0" * 1_000_000 + ".1.2.3") == [("ip", 0, 1_000_006)]
    assert finder.spans("1.2.3." + "9" * 1_000_000) == []


def test_long_runs_take_linear_time(spark):
    texts = ["9" * 300_000, "a" * 300_000 + "@", "a.b@" * 50_000, "1." * 100_000, "+1" * 100_000, "@" * 100_000]
    rows = personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts)


def test_report_equals_plain_search(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = personal_data_report(spark, folder).collect()
        assert len(rows) == len(docs)
        for r in rows:
            base = plain_spans(docs[r.doc_id])
            assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(
                sum(s[0] == kind for s in base) for kind in KINDS[:4])
            written = [":".join(map(str, s)) for s in base]
            assert r.base_sha256 == digest(",".join(written)) and set(written) <= set(r.spans.split(",")) | {""}


def test_empty_table(spark):
    assert personal_data(documents(spark, [None, ""])).where("size(spans) > 0").count() == 0
    assert personal_data(documents(spark, ["a"]).limit(0)).count() == 0
