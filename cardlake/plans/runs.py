"""Whole transform runs: publishing the marts, and the nightly sequence of
freshness check, build, declared tests and ad-hoc checks."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.plans import ingest, quality
from cardlake.plans.models import GOLD_MODELS, SILVER_MODELS, Models
from cardlake.plans.raw_load import load_lines_to_raw
from cardlake.plans.releases import GoldTables, publish_release
from cardlake.sources import journal
from cardlake.sources.bronze import read_bronze_lines


class Published:
    """Tables written by a publish run, and their row counts."""

    def __init__(self, models: Models, counts: DataFrame):
        self.models = models
        self.counts = counts


def publish_marts(raw: DataFrame, root: str, gold_root: str | None = None) -> Published:
    """Rebuild silver and gold in full from ``raw``, silver in a new folder under
    ``root`` and gold as a new release of the tables under ``gold_root``.

    The three silver models are computed in one pass, written, and exposed as
    temporary views of the same names; gold is built from them and replaces
    all current gold tables at once.  Rebuilding from raw every time is also how a replay or
    a rule change is applied.
    """
    spark = raw.sparkSession
    root = f"{root}/{uuid.uuid4().hex[:12]}"
    tables: dict[str, DataFrame] = {}
    staged = Models(raw).checkpointed()
    for name in SILVER_MODELS:
        path = f"{root}/silver/{name}"
        getattr(staged, name).write.parquet(path)
        tables[name] = spark.read.parquet(path)
        tables[name].createOrReplaceTempView(name)
    gold = GoldTables(spark, gold_root)
    release = publish_release(Models(raw, dict(tables)), gold)
    tables |= {name: gold.table(name, release) for name in GOLD_MODELS}
    counts = reduce(DataFrame.unionByName, [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in SILVER_MODELS + GOLD_MODELS])
    return Published(Models(raw, tables), counts)


class Flow:
    """Result of a whole ingestion run: the published tables, and how many
    events were landed and loaded."""

    def __init__(self, published: Published, landed: int, loaded: int):
        self.published = published
        self.landed = landed
        self.loaded = loaded


def ingest_to_gold(batches: DataFrame, history: DataFrame, root: str, now=None) -> Flow:
    """Land broker messages and the dated journal events in one new bronze
    folder under ``root``, load the raw table from its files alone, and rebuild
    gold from that table."""
    clock = now or ingest.run_clock()
    landed = ingest.land_messages(batches, f"{root}/bronze", "", now=clock, ingested_at=clock)
    backfilled = journal.backfill_journal(history, f"{root}/bronze", ingested_at=clock)
    loaded = load_lines_to_raw(read_bronze_lines(batches.sparkSession, f"{root}/bronze"), f"{root}/raw_events")
    return Flow(publish_marts(loaded.table, f"{root}/marts"), landed.records + backfilled.count(), loaded.lines_loaded)


ADHOC_CHECKS = ["negative_order_qty", "invalid_defect_rate", "missing_dim_card",
                "hours_since_latest_event", "freshness_violation", "volume_anomaly_adhoc"]
RUN_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("step_order", T.IntegerType()),
                           T.StructField("status", T.StringType()), T.StructField("failures", T.LongType())])


def adhoc_checks(models: Models, now=None) -> dict[str, DataFrame]:
    raw = models.raw
    return {
        "negative_order_qty": quality.negative_order_qty(models.fct_orders),
        "invalid_defect_rate": quality.invalid_defect_rate(models.fct_batch_performance),
        "missing_dim_card": quality.missing_dim_card(models.fct_orders, models.dim_card),
        "hours_since_latest_event": quality.hours_since_latest_event(raw, now),
        "freshness_violation": quality.freshness_violation(raw, now),
        "volume_anomaly_adhoc": quality.volume_anomaly(raw, keep_undated=True),
    }


def transform_and_test_run(raw: DataFrame, root: str, now=None) -> DataFrame:
    """Run freshness, build, test and ad-hoc steps in order.

    A warning does not stop the run; a failed step marks every later step
    ``skipped``.  Gold tables are written only by the build step; ad-hoc
    results are recorded under ``root/adhoc``.
    """
    spark = raw.sparkSession
    steps: list[tuple] = []
    freshness = quality.source_freshness(raw, now).first()["status"]
    steps.append(("freshness", 1, {"error": "fail"}.get(freshness, freshness), 0))
    failed = steps[-1][2] == "fail"
    if failed:
        steps += [(name, order, "skipped", 0) for order, name in ((2, "build"), (3, "test"), (4, "adhoc"))]
        return spark.createDataFrame(steps, RUN_SCHEMA)
    published = publish_marts(raw, root)
    steps.append(("build", 2, "pass", 0))
    report = quality.quality_report(published.models)
    report.write.parquet(f"{root}/tests")
    failures = spark.read.parquet(f"{root}/tests").where(F.col("status") == "fail").count()
    steps.append(("test", 3, "fail" if failures else "pass", failures))
    if failures:
        steps.append(("adhoc", 4, "skipped", 0))
        return spark.createDataFrame(steps, RUN_SCHEMA)
    for name, result in adhoc_checks(published.models, now).items():
        result.write.parquet(f"{root}/adhoc/{name}")
    steps.append(("adhoc", 4, "pass", 0))
    return spark.createDataFrame(steps, RUN_SCHEMA)
