"""Whole runs: publishing twice, and the nightly step sequence."""

import datetime as dt

from pyspark.sql import functions as F

from cardlake.plans import runs
from cardlake.plans.models import GOLD_MODELS, SILVER_MODELS
from cardlake.sources.tables import read_table
from tests.helpers import normalized


def test_publishing_twice_gives_the_same_tables(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "raw_events")
    first = runs.publish_marts(raw, f"{scratch_dir}/a")
    before = {name: normalized(map(tuple, getattr(first.models, name).collect()))
              for name in SILVER_MODELS + GOLD_MODELS}
    second = runs.publish_marts(raw, f"{scratch_dir}/a")
    counts = {r.table_name: r.row_count for r in second.counts.collect()}
    assert set(counts) == set(SILVER_MODELS + GOLD_MODELS)
    for name in SILVER_MODELS + GOLD_MODELS:
        table = spark.table(name if name in SILVER_MODELS else f"gold.{name}")
        assert table.count() == counts[name]
        assert before[name] == normalized(map(tuple, table.collect()))
    assert spark.table("stg_order_created").count() == counts["stg_order_created"]


def _latest(spark, sf0001):
    return read_table(spark, sf0001, "raw_events").agg(F.max("inserted_at")).first()[0]


def test_nightly_run_warns_and_fails_on_freshness(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "raw_events")
    latest = _latest(spark, sf0001)
    warned = {r.step: r.status for r in runs.transform_and_test_run(
        raw, f"{scratch_dir}/w", latest + dt.timedelta(hours=30)).collect()}
    assert warned["freshness"] == "warn" and warned["build"] == "pass"
    failed = {r.step: r.status for r in runs.transform_and_test_run(
        raw, f"{scratch_dir}/f", latest + dt.timedelta(hours=50)).collect()}
    assert failed == {"freshness": "fail", "build": "skipped", "test": "skipped", "adhoc": "skipped"}


def test_adhoc_results_are_recorded_when_tests_pass(spark, scratch_dir):
    t0 = dt.datetime(2026, 3, 2, 12, 0)
    # Made-up clean events: one catalog entry and one order for it on each of ten days.
    rows = []
    for day in range(10):
        at = t0 + dt.timedelta(days=day)
        rows.append((f"c{day}", "catalog-svc", "CardCatalogEntryInserted",
                     f'{{"sku":"s{day}","team_name":"T"}}', at, at))
        rows.append((f"o{day}", "orders-svc", "OrderCreated",
                     f'{{"order_id":"o{day}","order_ts":"2026-03-02T10:00:00Z","sku":"s{day}","quantity":1,'
                     f'"price":{{"units":100,"scale":2}},"status":"PAID"}}', at, at))
    raw = spark.createDataFrame(rows, "event_id string, source string, event_type string, payload string, "
                                      "inserted_at timestamp, ingested_at timestamp")
    now = t0 + dt.timedelta(days=9, hours=1)
    steps = {r.step: r.status for r in runs.transform_and_test_run(raw, scratch_dir, now).collect()}
    assert steps == {"freshness": "pass", "build": "pass", "test": "pass", "adhoc": "pass"}
    recorded = spark.read.parquet(f"{scratch_dir}/adhoc/negative_order_qty").first()[0]
    assert recorded == 0
