"""Payloads survive the way through bronze, gold tables have one current copy,
and the jobs' limits can be set."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cardlake.functions.binary import decode_base64
from cardlake.plans import jobs
from cardlake.sources import bronze, journal


def events(spark, payloads, event_type="OrderCreated"):
    rows = [(f"e{i}", "s", event_type, p, dt.datetime(2024, 1, 1 + i), dt.datetime(2024, 2, 1))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "event_id string, source string, event_type string, payload string, "
                                       "inserted_at timestamp, ingested_at timestamp")


def test_backfill_keeps_every_payload(spark, scratch_dir):
    """Made-up payloads, some deliberately not JSON."""
    payloads = ['{"k":1}', "not json", '{"k":1} tail', None, '"text"', "", "[1,2]"]
    table = events(spark, payloads).withColumn("journal_id", F.monotonically_increasing_id())
    journal.backfill_journal(table, f"{scratch_dir}/bronze", ingested_at="2024-03-01 00:00:00")
    raw = {r.event_id: r.payload for r in jobs.load_bronze_folder(spark, f"{scratch_dir}/bronze").collect()}
    assert len(raw) == len(payloads)
    for i, payload in enumerate(payloads):
        landed = raw[f"e{i}"]
        assert landed == payload or json.loads(landed) == payload


def test_backfill_window_includes_its_start_only(spark):
    table = events(spark, ["{}"] * 4).withColumn("journal_id", F.lit(1))
    rows = journal.backfill_records(table, "2024-01-02 00:00:00", "2024-01-04 00:00:00").collect()
    assert [r.event_id for r in rows] == ["e1", "e2"]


def test_raw_files_follow_the_data(spark, scratch_dir):
    rows = events(spark, ["{}"] * 20).repartition(16).select(*bronze.RAW_COLUMNS)
    bronze.write_raw(rows.withColumn("inserted_at", F.lit(dt.datetime(2024, 1, 1))), f"{scratch_dir}/raw")
    assert len(bronze.read_raw(spark, f"{scratch_dir}/raw").inputFiles()) == 1


def test_two_runs_leave_one_current_gold_table(spark, sf0001):
    for job, name in ((jobs.dim_card, "dim_card"), (jobs.publish_marts, "fct_orders")):
        for _ in range(2):
            job(spark, sf0001).count()
        expected = getattr(jobs.models(spark, sf0001), name)
        current = spark.table(f"gold.{name}")
        assert current.count() == expected.count() and current.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("text,data", [("QQ==", b"A"), ("QQ=", b"A"), ("QQ", b"A"), ("QUJD", b"ABC"), ("", b""),
                                       ("QUJD\n", None), ("Q*JD", None)])
def test_base64(spark, text, data):
    row = spark.createDataFrame([(text,)], "t string").select(decode_base64(F.col("t")).alias("d")).first()
    assert (None if row.d is None else bytes(row.d)) == data


def test_limits_change_the_result(spark, sf001):
    assert jobs.volume_anomaly(spark, sf001, 0.01).count() > jobs.volume_anomaly(spark, sf001, 5.0).count()
    assert jobs.volume_anomaly(spark, sf001, 0.1, 1).collect() != jobs.volume_anomaly(spark, sf001, 0.1, 9).collect()
    now = "2100-01-01 00:00:00"
    assert jobs.source_freshness(spark, sf001, now, 1, 10 ** 7).first().status == "warn"
    assert jobs.freshness_violation(spark, sf001, now).count() == 1
    assert jobs.freshness_violation(spark, sf001, now, 10 ** 7).count() == 0
    alarms = {limit: jobs.window_alarms(spark, sf001, limit, limit, limit).agg(
        F.count_if("error_alarm"), F.count_if("throttle_alarm"), F.count_if("duration_alarm")).first()
        for limit in (0, 10 ** 9)}
    assert min(alarms[0]) > 0 and max(alarms[10 ** 9]) == 0
