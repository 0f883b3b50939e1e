"""Message canonicalisation: hand-made edge cases, and every message of the
delivered batches compared with a plain-Python statement of the rules."""

import base64
import binascii
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlake.plans import ingest
from cardlake.sources.messages import MESSAGE_BATCH, read_message_batches
from cardlake.sources.tables import table_path

NOW = "2026-06-01T00:00:00Z"
NOW_TEXT = "2026-06-01T00:00:00.000000Z"


def _no_constants(name):
    raise ValueError(name)


def expected(message):
    """The canonical event of one message, by the rules, in plain Python."""
    message = message or {}
    base = ((message.get("basicProperties") or {}).get("headers")) or {}
    top = message.get("headers") or {}
    headers = {**dict(base), **dict(top)}
    data, body = message.get("data"), message.get("body")
    if data is not None:
        try:
            raw = base64.b64decode(data + "=" * (-len(data) % 4), validate=True) \
                if re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data) else b""
        except (binascii.Error, ValueError):
            raw = b""
    elif body is not None:
        raw = body.encode("utf-8")
    else:
        raw = b""
    try:
        value = json.loads(raw.decode("utf-8"), parse_constant=_no_constants)
        parsed = value is not None
    except (UnicodeDecodeError, ValueError):
        parsed = False
    payload = value if parsed else {"_encoding": "base64", "data": base64.b64encode(raw).decode()}
    fields = payload if isinstance(payload, dict) else {}

    def counts(v):
        if v is None or v is False or v == "" or v == [] or v == {}:
            return False
        return not (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0)

    def text(v):
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), sort_keys=True)

    def first(*candidates):
        for v in candidates:
            if counts(v):
                return text(v)
        return None

    return {
        "event_id": first(headers.get("event_id"), fields.get("event_id"), fields.get("id")),
        "source": first(headers.get("source"), fields.get("source")) or "unknown",
        "event_type": first(headers.get("event_type"), fields.get("event_type")) or "unknown",
        "inserted_at": first(headers.get("inserted_at"), fields.get("inserted_at")) or NOW_TEXT,
        "payload": payload,
    }


def _messages(batch):
    chosen = batch["messages"] if batch["messages"] is not None else batch["Records"]
    return list(enumerate(chosen or []))


def _maps(message):
    if message is None:
        return None
    out = dict(message)
    props = out.get("basicProperties")
    if props and props.get("headers") is not None:
        out["basicProperties"] = {"headers": dict(props["headers"])}
    if out.get("headers") is not None:
        out["headers"] = dict(out["headers"])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_message_follows_the_rules(spark, folder):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    batches = pq.read_table(table_path(tables, "message_batches")).to_pylist()
    want = {(b["batch_id"], pos): expected(_maps(m)) for b in batches for pos, m in _messages(b)}
    got = ingest.canonical_steps(read_message_batches(spark, table_path(tables, "message_batches")), NOW)
    rows = got.select("batch_id", "position", "event_id", "generated", "source", "event_type",
                      "inserted_at", "payload").collect()
    assert len(rows) == len(want)
    generated = set()
    for r in rows:
        w = want[(r.batch_id, r.position)]
        assert json.loads(r.payload) == w["payload"], (r.batch_id, r.position)
        assert (r.source, r.event_type, r.inserted_at) == (w["source"], w["event_type"], w["inserted_at"])
        if w["event_id"] is None:
            assert r.generated
            generated.add(r.event_id)
        else:
            assert (r.event_id, r.generated) == (w["event_id"], False)
    assert len(generated) == sum(1 for w in want.values() if w["event_id"] is None)


def b64(text: bytes) -> str:
    return base64.b64encode(text).decode()


# Made-up broker messages for the test, one per edge case.
def _message(data=None, body=None, base=None, top=None):
    return {"data": data, "body": body, "basicProperties": {"headers": base} if base is not None else None,
            "headers": top}


CASES = [
    # (batch, expected list of (event_id, source, event_type, payload) or a check)
    ({"messages": [], "Records": [_message(body='{"id":"x"}')]}, []),
    ({"messages": None, "Records": [_message(body='{"id":"r1"}')]}, [("r1", "unknown", "unknown", {"id": "r1"})]),
    ({"messages": [_message(body='{"id":"a"}', base={"source": "base"}, top={"source": "top"})]},
     [("a", "top", "unknown", {"id": "a"})]),
    ({"messages": [_message(body='{"id":"a","source":"payload"}', base={"source": "base"}, top={"source": ""})]},
     [("a", "payload", "unknown", {"id": "a", "source": "payload"})]),
    ({"messages": [_message(data=b64(b'{"id":"d"}'), body='{"id":"b"}')]}, [("d", "unknown", "unknown", {"id": "d"})]),
    ({"messages": [_message()]}, [(None, "unknown", "unknown", {"_encoding": "base64", "data": ""})]),
    ({"messages": [_message(body="hello")]}, [(None, "unknown", "unknown", {"_encoding": "base64", "data": "aGVsbG8="})]),
    ({"messages": [_message(body="null")]}, [(None, "unknown", "unknown", {"_encoding": "base64", "data": "bnVsbA=="})]),
    ({"messages": [_message(data="//4=")]}, [(None, "unknown", "unknown", {"_encoding": "base64", "data": "//4="})]),
    ({"messages": [_message(body='{"a":1} x')]},
     [(None, "unknown", "unknown", {"_encoding": "base64", "data": "eyJhIjoxfSB4"})]),
    ({"messages": [_message(body='{"event_id":0,"id":7}')]}, [("7", "unknown", "unknown", {"event_id": 0, "id": 7})]),
    ({"messages": [_message(body="[1]")]}, [(None, "unknown", "unknown", [1])]),
    ({"messages": [_message(data="aGVsbG8")]}, [(None, "unknown", "unknown", {"_encoding": "base64", "data": "aGVsbG8="})]),
    ({"messages": [_message(data="aGVs bG8=")]}, [(None, "unknown", "unknown", {"_encoding": "base64", "data": ""})]),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_message_edge_cases(spark, case):
    batch, want = CASES[case]
    row = {"batch_id": case, "queue": "q", "received_at": None,
           "messages": batch.get("messages"), "Records": batch.get("Records")}
    df = spark.createDataFrame([row], MESSAGE_BATCH)
    got = ingest.canonical_steps(df, NOW).select("event_id", "generated", "source", "event_type", "payload").collect()
    assert len(got) == len(want)
    for r, (event_id, source, event_type, payload) in zip(got, want):
        assert (r.source, r.event_type) == (source, event_type)
        assert json.loads(r.payload) == payload
        if event_id is None:
            assert r.generated
        else:
            assert r.event_id == event_id


def test_long_wrapper_has_no_line_breaks(spark):
    body = "x" * 100
    df = spark.createDataFrame([{"batch_id": 1, "messages": [_message(body=body)]}], MESSAGE_BATCH)
    payload = json.loads(ingest.canonicalize_messages(df, NOW).first().payload)
    assert payload["data"] == b64(body.encode()) and "\n" not in payload["data"]


def test_bronze_folder_uses_ingestion_hour(spark):
    df = spark.createDataFrame([{"batch_id": 1, "messages": [
        _message(body='{"id":"1","source":" a/b c ","inserted_at":"2020-01-01T00:00:00Z"}')]}], MESSAGE_BATCH)
    got = ingest.bronze_partition_path(df, "/lake/bronze/", "2026-05-04T07:30:00Z", NOW).first().path
    assert got == "lake/bronze/source=a_b_c/type=unknown/dt=2026-05-04/hour=07/"
    empty = ingest.bronze_partition_path(df, "", "2026-05-04T07:30:00Z", NOW).first().path
    assert empty.startswith("source=a_b_c/")


def test_dry_run_lists_without_writing(spark, sf0001, scratch_dir):
    import os
    batches = read_message_batches(spark, table_path(sf0001, "message_batches"))
    manifest = ingest.ingest_manifest(batches, "lake/bronze/events", NOW, NOW)
    assert manifest.count() == ingest.canonicalize_messages(batches, NOW).count()
    assert manifest.where(~F.col("target_key").rlike(r"^lake/bronze/events/source=[^/]+/type=[^/]+/dt=\d{4}-\d\d-\d\d/hour=\d\d/part-.+\.json$")).count() == 0
    assert os.listdir(scratch_dir) == []


def test_landing_round_trip(spark, sf0001, scratch_dir):
    batches = read_message_batches(spark, table_path(sf0001, "message_batches"))
    landed = ingest.land_messages(batches, scratch_dir, "lake/bronze", now=NOW, ingested_at="2026-06-01T10:00:00Z")
    rows = landed.events.collect()
    assert landed.records == len(rows)
    lines = spark.read.text(f"{scratch_dir}/lake/bronze").select(F.input_file_name().alias("f"), "value").collect()
    assert len(lines) == len(rows)
    want = sorted((r.event_id, r.source, json.dumps(json.loads(r.payload), sort_keys=True)) for r in rows)
    back = sorted((d["event_id"], d["source"], json.dumps(d["payload"], sort_keys=True))
                  for d in (json.loads(x.value) for x in lines))
    assert want == back
    folders = {r.bronze_path for r in rows}
    assert all(p.startswith("lake/bronze/source=") and p.endswith("/dt=2026-06-01/hour=10/") for p in folders)
