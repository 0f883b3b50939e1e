"""Runnable jobs: each takes a session and the folder holding the input
tables (``raw_events.parquet`` and friends) and returns the result as a
DataFrame.  Jobs that publish tables write them first and return what was
written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import checkout, features, forecasting, ingest, metrics, monitoring, quality, raw_load, releases, reports, runs
from cardlake.plans import silver as silver_models
from cardlake.plans.models import Models
from cardlake.plans.releases import publish_table
from cardlake.session import apply_settings, run_folder
from cardlake.sources import bronze, compaction, journal, messages
from cardlake.sources.messages import read_message_batches
from cardlake.sources.tables import (BRONZE_LINES, JOURNAL_EVENTS, LAMBDA_METRICS, MESSAGE_BATCHES, PAYMENT_EVENTS,
                                     RAW_EVENTS, read_table, table_path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table after applying the session settings the jobs rely on
    (UTC time zone, adaptive execution, last-wins repeated JSON keys), so a
    job gives the same answer in any session it is handed."""
    apply_settings(spark)
    return read_table(spark, tables_dir, name)


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, RAW_EVENTS)


def models(spark: SparkSession, tables_dir: str) -> Models:
    return Models(raw_events(spark, tables_dir))


# Silver -------------------------------------------------------------------

def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_models.dedupe_events(raw_events(spark, tables_dir))


def stg_order_created(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models(spark, tables_dir).stg_order_created


def stg_card_catalog_entry_inserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models(spark, tables_dir).stg_card_catalog_entry_inserted


def stg_manufacturing_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models(spark, tables_dir).stg_manufacturing_batch


# Gold ---------------------------------------------------------------------

def dim_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the card dimension and publish it as the gold table ``dim_card``."""
    return publish_table(models(spark, tables_dir).dim_card, "dim_card")


def fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the order fact and publish it as the gold table ``fct_orders``."""
    return publish_table(models(spark, tables_dir).fct_orders, "fct_orders")


def fct_batch_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the batch fact and publish it as the gold table ``fct_batch_performance``."""
    return publish_table(models(spark, tables_dir).fct_batch_performance, "fct_batch_performance")


def dim_card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models(spark, tables_dir).dim_card_history


# Reports ------------------------------------------------------------------

def top_skus_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_skus_by_revenue(models(spark, tables_dir).fct_orders)


def defect_rate_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.defect_rate_by_sku(models(spark, tables_dir).fct_batch_performance)


def latest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_catalog(models(spark, tables_dir).dim_card)


def demand_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return reports.demand_by_sku(m.fct_orders, m.dim_card)


def demand_by_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return reports.demand_by_attribute(m.fct_orders, m.dim_card, "player_name")


def demand_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return reports.demand_by_attribute(m.fct_orders, m.dim_card, "team_name")


def revenue_by_sport_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return reports.revenue_by_sport_day(m.fct_orders, m.dim_card)


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_revenue(models(spark, tables_dir).fct_orders)


def production_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.production_throughput(models(spark, tables_dir).fct_batch_performance)


def sku_sell_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return reports.sku_sell_through(m.fct_orders, m.fct_batch_performance)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_cohort_retention(models(spark, tables_dir).fct_orders)


def revenue_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_anomaly(models(spark, tables_dir).fct_orders)


def defect_rate_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.defect_rate_anomaly(models(spark, tables_dir).fct_batch_performance)




# Data checks --------------------------------------------------------------

def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_event_counts(raw_events(spark, tables_dir))


def volume_anomaly(spark: SparkSession, tables_dir: str, threshold_pct: float = 0.5,
                   lookback_days: int = 7) -> DataFrame:
    return quality.volume_anomaly(raw_events(spark, tables_dir), threshold_pct, lookback_days)


def volume_anomaly_adhoc(spark: SparkSession, tables_dir: str, threshold_pct: float = 0.5,
                         lookback_days: int = 7) -> DataFrame:
    return quality.volume_anomaly(raw_events(spark, tables_dir), threshold_pct, lookback_days, keep_undated=True)


def hours_since_latest_event(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    return quality.hours_since_latest_event(raw_events(spark, tables_dir), now)


def freshness_violation(spark: SparkSession, tables_dir: str, now=None, error_hours: int = 48) -> DataFrame:
    return quality.freshness_violation(raw_events(spark, tables_dir), now, error_hours)


def source_freshness(spark: SparkSession, tables_dir: str, now=None, warn_hours: float = 24,
                     error_hours: float = 48) -> DataFrame:
    return quality.source_freshness(raw_events(spark, tables_dir), now, warn_hours, error_hours)


def negative_order_qty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_order_qty(models(spark, tables_dir).fct_orders)


def invalid_defect_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_defect_rate(models(spark, tables_dir).fct_batch_performance)


def missing_dim_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return quality.missing_dim_card(m.fct_orders, m.dim_card)


def orphan_fact_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return quality.orphan_fact_skus(m.fct_orders, m.fct_batch_performance, m.dim_card)


def not_null_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.not_null_failures(models(spark, tables_dir).checkpointed())


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(models(spark, tables_dir).checkpointed())


def unaccepted_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unaccepted_status_values(models(spark, tables_dir).stg_order_created)


def negative_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_values(models(spark, tables_dir).stg_order_created)


def defect_rate_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.defect_rate_out_of_range(models(spark, tables_dir).stg_manufacturing_batch)


def quality_report(spark: SparkSession, tables_dir: str, fail_on_error: bool = False) -> DataFrame:
    """All 24 declared tests; with ``fail_on_error`` a failing test raises."""
    report = quality.quality_report(models(spark, tables_dir).checkpointed(gold=True))
    if fail_on_error:
        quality.enforce(report)
    return report


# Monitoring ---------------------------------------------------------------

def ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.ingest_lag_report(raw_events(spark, tables_dir))


def unrouted_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.unrouted_event_types(raw_events(spark, tables_dir))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.payload_schema_drift(raw_events(spark, tables_dir))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    journal = table(spark, tables_dir, JOURNAL_EVENTS)
    return monitoring.reconcile_counts(journal, raw_events(spark, tables_dir))


def quarantine_invalid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every raw event, write the clean and quarantine tables, and return
    the flagged rows as written."""
    root = f"{run_folder(spark, 'quarantine')}/events"
    flagged = monitoring.quarantine_invalid_events(raw_events(spark, tables_dir))
    monitoring.write_quarantine(flagged, root)
    return spark.read.parquet(root).select(*monitoring.RAW_COLUMNS, "reason")


# Metrics ------------------------------------------------------------------

def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_daily_distinct_customers(models(spark, tables_dir).fct_orders)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_order_value_quantiles(models(spark, tables_dir).fct_orders)


def approx_top_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_top_skus(models(spark, tables_dir).fct_orders)


def approx_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_duration_percentiles(table(spark, tables_dir, LAMBDA_METRICS))


def window_alarms(spark: SparkSession, tables_dir: str, error_limit: int = 0, throttle_limit: int = 0,
                  duration_limit_ms: float = metrics.DURATION_LIMIT_MS) -> DataFrame:
    return metrics.window_alarms(table(spark, tables_dir, LAMBDA_METRICS), error_limit, throttle_limit,
                                 duration_limit_ms)


# Ingestion ----------------------------------------------------------------

BRONZE_PREFIX = "lake/bronze/events"


def message_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_settings(spark)
    return read_message_batches(spark, table_path(tables_dir, MESSAGE_BATCHES))


def explode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.explode_messages(message_batches(spark, tables_dir))


def merge_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ingest.merge_headers(messages.explode_messages(message_batches(spark, tables_dir)))
    return rows.select("batch_id", "position", "headers")


def extract_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ingest.extract_body(messages.explode_messages(message_batches(spark, tables_dir)))
    return rows.select("batch_id", "position", "body_bytes", "data_invalid")


def parse_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ingest.parse_payload(ingest.extract_body(messages.explode_messages(message_batches(spark, tables_dir))))
    return rows.select("batch_id", "position", "payload", "parsed")


def resolve_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    steps = ingest.canonical_steps(message_batches(spark, tables_dir))
    return steps.select("batch_id", "position", "event_id", "generated")


def resolve_metadata(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    steps = ingest.canonical_steps(message_batches(spark, tables_dir), now)
    return steps.select("batch_id", "position", "source", "event_type", "inserted_at")


def canonicalize_messages(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    return ingest.canonicalize_messages(message_batches(spark, tables_dir), now)


def bronze_partition_path(spark: SparkSession, tables_dir: str, prefix: str = BRONZE_PREFIX,
                          ingested_at=None) -> DataFrame:
    clock = ingested_at or ingest.run_clock()
    return ingest.bronze_partition_path(message_batches(spark, tables_dir), prefix, clock, now=clock)


def ingest_dry_run_manifest(spark: SparkSession, tables_dir: str, prefix: str = BRONZE_PREFIX,
                            now=None) -> DataFrame:
    clock = now or ingest.run_clock()
    return ingest.ingest_manifest(message_batches(spark, tables_dir), prefix, now=clock, ingested_at=clock)


def ingest_broker_batches(spark: SparkSession, tables_dir: str, prefix: str = BRONZE_PREFIX,
                          now=None) -> DataFrame:
    """Canonicalise every delivered message, land it in bronze, and return the
    landed rows with their bronze folder."""
    clock = ingest.run_clock()
    root = run_folder(spark, "bronze")
    landed = ingest.land_messages(message_batches(spark, tables_dir), root, prefix,
                                  now=now or clock, ingested_at=clock)
    return landed.events


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.read_bronze(table(spark, tables_dir, BRONZE_LINES))


def load_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.load_raw(bronze.read_bronze(table(spark, tables_dir, BRONZE_LINES)))


def load_bronze_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed bronze line into a new raw event table; return it read back."""
    path = f"{run_folder(spark, 'raw')}/raw_events"
    loaded = raw_load.load_lines_to_raw(table(spark, tables_dir, BRONZE_LINES), path)
    return loaded.table.select(*bronze.RAW_COLUMNS)


def load_bronze_folder(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Load every file of a bronze folder into a new raw event table; return it read back."""
    apply_settings(spark)
    path = f"{run_folder(spark, 'raw')}/raw_events"
    return raw_load.load_lines_to_raw(bronze.read_bronze_lines(spark, bronze_root), path).table


def backfill_journal(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    """Land the journal rows of ``[since, until)`` (all dated rows by default) in bronze."""
    root = f"{run_folder(spark, 'bronze')}/{BRONZE_PREFIX}"
    return journal.backfill_journal(table(spark, tables_dir, JOURNAL_EVENTS), root, since, until,
                                    ingested_at=ingest.run_clock())


def repair_raw_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the journal events that never reached the raw table in bronze, and return them."""
    root = f"{run_folder(spark, 'bronze')}/{BRONZE_PREFIX}"
    return journal.repair_raw_gaps(table(spark, tables_dir, JOURNAL_EVENTS), raw_events(spark, tables_dir), root,
                                   ingested_at=ingest.run_clock()).events


def ingest_to_gold(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Messages and journal through bronze and raw to gold; the published order fact."""
    flow = runs.ingest_to_gold(message_batches(spark, tables_dir), table(spark, tables_dir, JOURNAL_EVENTS),
                               run_folder(spark, "flow"), now)
    return flow.published.models.fct_orders


# Runs, as-of enrichment and predictions ----------------------------------------

def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish silver and gold from raw; row count per table."""
    published = runs.publish_marts(raw_events(spark, tables_dir), run_folder(spark, "marts"))
    return published.counts


def transform_and_test_run(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    return runs.transform_and_test_run(raw_events(spark, tables_dir), run_folder(spark, "nightly"), now)


def orders_with_card_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return reports.orders_with_card_as_of(m.stg_order_created, m.dim_card_history)


def defect_rate_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.defect_rate_prediction(models(spark, tables_dir).stg_manufacturing_batch)


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return forecasting.demand_forecast(m.fct_orders, m.dim_card)


def statistical_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return forecasting.statistical_anomalies(m.raw, m.fct_orders, m.fct_batch_performance)


def late_copy_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.late_copy_corrections(raw_events(spark, tables_dir))


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_repeat_rate(models(spark, tables_dir).fct_orders)


def alarm_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.alarm_incidents(window_alarms(spark, tables_dir))


def sku_inventory_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return reports.sku_inventory_position(m.stg_order_created, m.fct_batch_performance)


def weekly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return reports.weekly_price_index(m.fct_orders, m.dim_card)


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_status_summary(models(spark, tables_dir).stg_order_created)


def sku_stockout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models(spark, tables_dir)
    return reports.sku_stockout_days(m.stg_order_created, m.fct_batch_performance)


def order_to_payment_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout.order_to_payment_lag(models(spark, tables_dir).stg_order_created,
                                         table(spark, tables_dir, PAYMENT_EVENTS))


def sku_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the SKU features and publish them as the gold table ``sku_feature_store``."""
    m = models(spark, tables_dir)
    return publish_table(features.sku_features(m.fct_orders, m.fct_batch_performance), "sku_feature_store")


def publish_gold_release(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    """Publish gold up to ``since`` and up to now, and return what changed between."""
    return releases.publish_gold_release(raw_events(spark, tables_dir), since=since)


def compact_bronze(spark: SparkSession, tables_dir: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Rewrite all landed lines as few large files and report each folder."""
    root = run_folder(spark, "compact_bronze")
    return compaction.compact_lines(table(spark, tables_dir, BRONZE_LINES), root, target_bytes)
