"""Streams over the raw event log: dedupe, the order fact and the card dimension.

The raw log arrives as files of raw event rows.  Each micro-batch is reduced
and merged into a versioned table (see ``cardlake.streaming.tables``):

* ``dedupe``: latest copy per (event_type, event_id), with no time horizon,
  so a copy that arrives weeks late still wins if it ranks later;
* ``order fact``: the fact row of the latest copy of every order event;
* ``card dimension``: the newest catalog entry per SKU, upserted into the
  dimension whatever order entries arrive in.

The ranking is the one the batch models use (``inserted_at`` descending with
NULL first, then ``ingested_at``, payload digest and ``source``), so the
merged tables equal a full rebuild over everything that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.plans import gold, silver
from cardlake.streaming.runner import ALL_FILES, run, start_foreach_batch
from cardlake.streaming.tables import KeyedChangelog

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType()),
])
RANK_COLUMNS = ["ingested_at", silver.DIGEST, "source"]


def raw_event_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw event files as a stream, oldest file first."""
    return (spark.readStream.schema(RAW_EVENT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger or ALL_FILES).parquet(folder))


# Dedupe ---------------------------------------------------------------------

DEDUPE_SCHEMA = T.StructType(RAW_EVENT_SCHEMA.fields + [T.StructField(silver.DIGEST, T.StringType())])


def dedupe_table(root: str) -> KeyedChangelog:
    return KeyedChangelog(root, ["event_type", "event_id"], "inserted_at", RANK_COLUMNS)


def dedupe_batch(table: KeyedChangelog):
    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*[f.name for f in RAW_EVENT_SCHEMA.fields], F.md5("payload").alias(silver.DIGEST))
        table.merge(rows, epoch, DEDUPE_SCHEMA)
    return handle


def start_dedupe(stream: DataFrame, root: str, checkpoint: str, trigger=None):
    return run(start_foreach_batch(stream, dedupe_batch(dedupe_table(root)), checkpoint, trigger), trigger)


def deduped_events(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_table(root).current(spark, DEDUPE_SCHEMA).select(*silver.DEDUPE_COLUMNS)


# Order fact ------------------------------------------------------------------

ORDER_FACT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("inserted_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField(silver.DIGEST, T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("order_id", T.StringType()), T.StructField("order_ts", T.TimestampType()),
    T.StructField("customer_id", T.StringType()), T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("unit_price", T.DecimalType(24, 9)),
    T.StructField("order_total", T.DecimalType(38, 9)), T.StructField("status", T.StringType()),
    T.StructField("event_inserted_at", T.TimestampType()),
])


def order_fact_table(root: str) -> KeyedChangelog:
    return KeyedChangelog(root, ["event_id"], "inserted_at", RANK_COLUMNS)


def order_fact_rows(raw: DataFrame) -> DataFrame:
    typed = silver.typed_orders(raw)
    return typed.select("event_id", "inserted_at", "ingested_at", silver.DIGEST, "source",
                        *gold.order_fact_columns())


def order_fact_batch(table: KeyedChangelog):
    def handle(batch: DataFrame, epoch: int) -> None:
        table.merge(order_fact_rows(batch), epoch, ORDER_FACT_SCHEMA)
    return handle


def start_order_fact(stream: DataFrame, root: str, checkpoint: str, trigger=None):
    return run(start_foreach_batch(stream, order_fact_batch(order_fact_table(root)), checkpoint, trigger),
               trigger)


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    return order_fact_table(root).current(spark, ORDER_FACT_SCHEMA).select(*gold.FCT_ORDERS_COLUMNS)


# Card dimension ----------------------------------------------------------------

DIM_SCHEMA = T.StructType([
    T.StructField("sku", T.StringType()), T.StructField("card_name", T.StringType()),
    T.StructField("sport", T.StringType()), T.StructField("player_name", T.StringType()),
    T.StructField("team_name", T.StringType()), T.StructField("parallel", T.StringType()),
    T.StructField("print_run", T.LongType()), T.StructField("inserted_at", T.TimestampType()),
    T.StructField("event_id", T.StringType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField(silver.DIGEST, T.StringType()), T.StructField("source", T.StringType()),
])
DIM_RANK = ["event_id"] + RANK_COLUMNS


def dimension_table(root: str) -> KeyedChangelog:
    return KeyedChangelog(root, ["sku"], "inserted_at", DIM_RANK)


def dim_upsert_batch(table: KeyedChangelog):
    """Upsert a batch's catalog entries; only the cards they are about are written."""
    def handle(batch: DataFrame, epoch: int) -> None:
        table.merge(silver.typed_catalog(batch).select(*[f.name for f in DIM_SCHEMA.fields]), epoch, DIM_SCHEMA)
    return handle


def start_dim_upsert(stream: DataFrame, root: str, checkpoint: str, trigger=None):
    return run(start_foreach_batch(stream, dim_upsert_batch(dimension_table(root)), checkpoint, trigger), trigger)


def card_dimension(spark: SparkSession, root: str) -> DataFrame:
    current = dimension_table(root).current(spark, DIM_SCHEMA)
    return current.select("sku", *gold.CARD_ATTRIBUTES, F.col("inserted_at").alias("last_updated_at"))
