"""Input tables, one Parquet dataset per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_EVENTS = "raw_events"
JOURNAL_EVENTS = "journal_events"
MESSAGE_BATCHES = "message_batches"
BRONZE_LINES = "bronze_lines"
LAMBDA_METRICS = "lambda_metrics"
PAYMENT_EVENTS = "payment_events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table.  Column pruning and filters are pushed into the
    Parquet scan by Catalyst, so callers select only what they use."""
    return spark.read.parquet(table_path(tables_dir, name))
