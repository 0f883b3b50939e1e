"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass finds the places where personal data can be: at-signs,
URL schemes, digits and words such as ``token``.  A small parser for each kind
then expands an anchor to the whole item and validates it.  Text without
anchors is never looked at again, and every text is read whole.

Kinds, in their order of precedence in results:

* ``email``, ``ip`` (parts up to 255), ``card`` (14 to 19 digits with a valid
  Luhn check digit) and ``phone`` (a plus sign and 10 to 15 digits);
* ``login``: a URL with a user name in front of the host;
* ``secret``: the value given to a word such as ``token`` or ``password``;
* ``iban``: a bank account number with valid check digits after the word IBAN.

Each task works on its own rows; there is no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("login", "secret", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER = re.compile(r"://[^\s/?#@]+@[A-Za-z0-9.:\[\]-]+")
_SECRET = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?([A-Za-z0-9_+/.=-]{8,})""")
# Characters of an account number by country code.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNTS = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}"
                     for size, codes in _IBAN_LENGTHS.items())
_IBAN = re.compile(rf"[\s:=]{{0,3}}({_ACCOUNTS})")
_SECRET_WORDS = ("token", "password", "passwd", "secret", "api_key", "apikey")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark, kind in (("@", "email"), ("://", "login"), *((str(d), "number") for d in range(10))):
        found.add_word(mark, kind)
    for word in _SECRET_WORDS:
        for spelling in (word, word.upper(), word.capitalize()):
            found.add_word(spelling, "secret")
    found.add_word("IBAN", "iban")
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid_iban(text: str) -> bool:
    own = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in own[4:] + own[:4])) % 97 == 1


class SpanFinder:
    """Finds spans in one text after another.  Spans of a kind never overlap;
    an item that fails validation is used up and not tried again in part."""

    def __init__(self) -> None:
        self.anchors = _anchors()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in characters, end exclusive, by start and kind."""
        found: list[tuple[str, int, int]] = []
        done = dict.fromkeys(KINDS, 0)
        for last, anchor in self.anchors.iter(text):
            if anchor == "number":
                self._number(text, last, done, found)
            elif anchor == "email":
                self._email(text, last, done, found)
            elif anchor == "login":
                match = _USER.match(text, last - 2)
                if match:
                    start = last - 2
                    while start > 0 and text[start - 1].isalnum():
                        start -= 1
                    found.append(("login", start, match.end()))
            else:
                match = (_SECRET if anchor == "secret" else _IBAN).match(text, last + 1)
                if match and match.start(1) >= done[anchor]:
                    done[anchor] = match.end()
                    if anchor == "secret" or _valid_iban(match[1]):
                        found.append((anchor, match.start(1), match.end(1)))
        return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))

    @staticmethod
    def _email(text: str, at: int, done: dict[str, int], found: list) -> None:
        start = at
        while start > done["email"] and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append(("email", start, match.end()))
            done["email"] = match.end()

    @staticmethod
    def _number(text: str, at: int, done: dict[str, int], found: list) -> None:
        if at >= done["card"]:
            match = _CARD.match(text, at)
            if match:
                done["card"] = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append(("card", at, match.end()))
        if at >= done["ip"]:
            match = _ADDRESS.match(text, at)
            done["ip"] = (match or _DIGITS.match(text, at)).end()
            parts = [part.lstrip("0") for part in match[0].split(".")] if match else []
            if match and all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
                found.append(("ip", at, match.end()))
        if at > done["phone"] and text[at - 1] == "+":
            match = _PHONE.match(text, at - 1)
            if match:
                done["phone"] = match.end()
                if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                    found.append(("phone", at - 1, match.end()))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    ``docs`` needs ``doc_id`` and ``text``.  Returns per row the spans as an
    array of ``kind``, ``start`` and ``end`` in characters.  Null and empty texts
    have none.  Every row stands for itself, whatever its id.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanFinder()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in finder.spans(t.as_py() or "")]
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each base kind, a digest of the base spans and all spans as
    ``kind:start:end`` text for every document."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    found = personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
