"""Gold releases; the events are made up for the tests."""

import datetime as dt
import json

import pytest

from cardlake.plans import jobs, releases
from cardlake.plans.models import Models
from cardlake.plans.releases import GoldTables, publish_gold_release

EVENT = ("event_id string, source string, event_type string, payload string, inserted_at timestamp, "
         "ingested_at timestamp")


def order(event_id, quantity, inserted, landed, kind="OrderCreated"):
    def day(number):
        return None if number is None else dt.datetime(2024, 1, number)
    payload = {"order_id": f"o-{event_id}", "sku": "s", "quantity": quantity, "price": {"units": 5, "scale": 0}}
    return event_id, "svc", kind, json.dumps(payload), day(inserted), day(landed)


def test_changes_between_two_releases(spark, scratch_dir):
    raw = spark.createDataFrame([
        order("same", 1, 1, 1), order("same", 1, 1, 20),
        order("tie", 1, 1, 1), order("tie", 9, 1, 20),
        order("later", 1, 1, 1), order("later", 2, 3, 20),
        order("undated", 1, 1, 1), order("undated", 3, None, 20),
        order("new", 4, 2, 20), order("unlanded", 5, 2, None), order("new", 4, 2, 20, "Other"),
        order(None, 1, 1, 1), order(None, 6, 5, 20)], EVENT)
    changes = publish_gold_release(raw, scratch_dir)
    assert {r.event_id: (r.change, r.quantity_before, r.quantity, r.order_total_before) for r in changes.collect()} == {
        "later": ("update", 1, 2, 5), "undated": ("update", 1, 3, 5), "new": ("insert", None, 4, None),
        "unlanded": ("insert", None, 5, None), None: ("update", 1, 6, 5)}
    current = GoldTables(spark.newSession(), scratch_dir).table("fct_orders")
    assert sorted((r.order_id, r.quantity) for r in current.collect()) == [
        ("o-None", 6), ("o-later", 2), ("o-new", 4), ("o-same", 1), ("o-tie", 1), ("o-undated", 3), ("o-unlanded", 5)]


def test_an_interrupted_release_changes_nothing(spark, scratch_dir):
    gold = GoldTables(spark, scratch_dir)
    first = gold.publish({"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(1).selectExpr("raise_error('stopped') id")
    with pytest.raises(Exception, match="stopped"):
        gold.publish({"a": spark.range(9), "b": broken})
    later = GoldTables(spark.newSession(), scratch_dir)
    assert (later.table("a").count(), later.table("b").count()) == (3, 4)
    gold.publish({"a": spark.range(5)})
    assert (later.table("a").count(), later.table("b").count(), later.table("a", first).count()) == (5, 4, 3)
    with pytest.raises(LookupError):
        gold.table("c")


def test_changes_turn_the_first_release_into_the_second(spark, sf0001, scratch_dir):
    raw = jobs.raw_events(spark, sf0001)
    rows = publish_gold_release(raw, scratch_dir).collect()
    numbers = sorted(GoldTables(spark, scratch_dir)._manifests.committed(spark))
    old, new = (GoldTables(spark, scratch_dir).table("fct_orders", n, all_columns=True).collect() for n in numbers)
    state = {r.event_id: tuple(r) for r in old} | {
        r.event_id: tuple(r[name] for name in ["event_id", *releases.FCT_ORDERS_COLUMNS]) for r in rows}
    assert state == {r.event_id: tuple(r) for r in new} and len(old) < len(new)
    assert len(new) == Models(raw).fct_orders.count()
