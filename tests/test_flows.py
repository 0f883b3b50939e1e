"""Repairing gaps in the raw table, and the whole flow from messages and
journal to gold."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cardlake.plans import jobs, runs, silver
from cardlake.sources import journal

JOURNAL = "journal_id long, event_id string, source string, event_type string, payload string, inserted_at timestamp"


def test_repair_lands_exactly_the_missing_events(spark, scratch_dir):
    """Made-up events, one with a payload that is deliberately not JSON."""
    day = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    rows = [(1, "a", "s", "T", "{}", day), (2, "b", "s", "T", "not json", day), (3, "b", "s", "T", "not json", None),
            (4, None, "s", "T", "{}", day), (5, "A", "s", None, None, day)]
    history = spark.createDataFrame(rows, JOURNAL)
    raw = spark.createDataFrame([("a",), ("a",), (None,)], "event_id string")
    repaired = journal.repair_raw_gaps(history, raw, f"{scratch_dir}/bronze", "2024-03-01 00:00:00")
    assert (repaired.landed, repaired.without_id) == (3, 1)
    expected = {(i, e, "backfill", t, p, at) for i, e, _, t, p, at in rows if i in (2, 3, 5)}
    assert {tuple(r) for r in repaired.events.collect()} == expected

    loaded = jobs.load_bronze_folder(spark, f"{scratch_dir}/bronze")
    # The raw table holds payloads as JSON, so other text is a JSON string there.
    assert [json.loads(r.payload) for r in loaded.collect() if r.event_id == "b"] == ["not json"] * 2
    after = raw.union(loaded.select("event_id"))
    assert journal.repair_raw_gaps(history, after, f"{scratch_dir}/again").landed == 0
    assert repaired.events.count() == 3


def test_flow_equals_silver_orders_of_both_sources(spark, sf0001, scratch_dir):
    batches, history = jobs.message_batches(spark, sf0001), jobs.table(spark, sf0001, "journal_events")
    now = "2026-06-01 00:00:00"
    flow = runs.ingest_to_gold(batches, history, scratch_dir, now)
    messages = jobs.canonicalize_messages(spark, sf0001, now)
    dated = history.where("inserted_at IS NOT NULL")
    assert flow.landed == flow.loaded == messages.count() + dated.count()

    landed = messages.select("event_id", "event_type").union(dated.select("event_id", "event_type"))
    orders = landed.where(F.col("event_type") == silver.ORDER_CREATED)
    # Messages without an id get a fresh one each run, so ids are counted, not compared.
    published = flow.published.models.fct_orders
    assert published.count() == orders.select("event_id").distinct().count() > 0
    ids = {json.loads(p)["order_id"] for (p,) in dated.where(F.col("event_type") == silver.ORDER_CREATED)
           .select("payload").collect() if "order_id" in json.loads(p)}
    assert ids - {None} <= {r.order_id for r in published.select("order_id").collect()}
