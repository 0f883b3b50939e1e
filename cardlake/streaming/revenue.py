"""Near-real-time revenue per five-minute window of order time.

Each order event counts once, by its latest copy, however late copies
arrive.  A keyed table holds the copies seen so far.  Each micro-batch adds its
own copies, takes the latest copy of these events before and after, and changes
the window totals by the difference, so a copy landing weeks late simply
corrects its window.  Of the older copies only those of the batch's events are
ranked again; Spark broadcasts the ids of a small batch, so the older copies are
then scanned but not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.numeric import exact_product
from cardlake.plans import silver
from cardlake.streaming.runner import run, start_foreach_batch
from cardlake.streaming.tables import VERSION, KeyedChangelog, Snapshots

WINDOW_MICROS = 5 * 60 * 1_000_000

COPY_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField(silver.DIGEST, T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("order_total", T.DecimalType(38, 9)),
])
WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("order_rows", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("units_n", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 9)),
    T.StructField("revenue_n", T.LongType()),
])


def order_copies(raw: DataFrame) -> DataFrame:
    """What each copy of an order event would add to which window, with its rank."""
    micros = F.unix_micros("order_ts")
    return silver.typed_orders(raw).select(
        "event_id", "inserted_at", "ingested_at", silver.DIGEST, "source",
        F.timestamp_micros(micros - F.pmod(micros, F.lit(WINDOW_MICROS))).alias("window_start"), "quantity",
        exact_product(F.col("price_amount"), F.col("quantity")).alias("order_total"))


def copy_table(root: str) -> KeyedChangelog:
    return KeyedChangelog(f"{root.rstrip('/')}/copies", ["event_id"], "inserted_at", silver.TIEBREAK)


def window_snapshots(root: str) -> Snapshots:
    return Snapshots(root)


def _contributions(copies: DataFrame, sign: int) -> DataFrame:
    """One row per copy that falls in a window: what it adds (1) or takes back (-1)."""
    def signed(column: str):
        return F.col(column) if sign > 0 else -F.col(column)
    return copies.where(F.col("window_start").isNotNull()).select(
        "window_start", F.lit(sign).alias("d_rows"), signed("quantity").alias("d_units"),
        F.when(F.col("quantity").isNotNull(), sign).otherwise(0).alias("d_units_n"),
        signed("order_total").alias("d_revenue"),
        F.when(F.col("order_total").isNotNull(), sign).otherwise(0).alias("d_revenue_n"))


def window_deltas(copies: KeyedChangelog, spark: SparkSession, version: int) -> DataFrame:
    """Changes of the window totals by the copies that came with ``version``."""
    new = copies.read(spark, COPY_SCHEMA, version, version).drop(VERSION)
    ids = new.select(F.col("event_id").alias("id"))
    older = copies.read(spark, COPY_SCHEMA, version - 1).drop(VERSION)
    before = copies.reduce(older.join(ids, F.col("event_id").eqNullSafe(F.col("id")), "left_semi"))
    after = copies.reduce(before.unionByName(new))
    return _contributions(before, -1).unionByName(_contributions(after, 1)).groupBy("window_start").agg(
        *[F.sum(c).alias(c) for c in ("d_rows", "d_units", "d_units_n", "d_revenue", "d_revenue_n")])


def absorb_deltas(snapshots: Snapshots, change: DataFrame, version: int) -> None:
    """Add the changes of a batch to the window totals (a new snapshot per batch)."""
    current = snapshots.current(change.sparkSession, WINDOW_SCHEMA)
    joined = current.join(change, "window_start", "full_outer")

    def add(total: str, delta: str, dtype: str):
        return (F.coalesce(F.col(total), F.lit(0).cast(dtype))
                + F.coalesce(F.col(delta), F.lit(0).cast(dtype))).cast(dtype).alias(total)

    merged = joined.select("window_start", add("order_rows", "d_rows", "bigint"),
                           add("units", "d_units", "bigint"), add("units_n", "d_units_n", "bigint"),
                           add("revenue", "d_revenue", "decimal(38,9)"),
                           add("revenue_n", "d_revenue_n", "bigint"))
    snapshots.write_version(merged.where(F.col("order_rows") > 0), version)


def revenue_batch(root: str):
    """Replaying a batch changes nothing: its changes depend on earlier versions only."""
    copies, snapshots = copy_table(root), window_snapshots(root)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        copies.merge(order_copies(batch), epoch, COPY_SCHEMA)
        if not snapshots.has(spark, epoch):
            absorb_deltas(snapshots, window_deltas(copies, spark, epoch), epoch)
    return handle


def start_realtime_revenue(raw_stream: DataFrame, root: str, checkpoint: str, trigger=None):
    return run(start_foreach_batch(raw_stream, revenue_batch(root), checkpoint, trigger), trigger)


def revenue_windows(spark: SparkSession, root: str) -> DataFrame:
    current = window_snapshots(root).current(spark, WINDOW_SCHEMA)
    return current.select("window_start", "order_rows",
                          F.when(F.col("units_n") > 0, F.col("units")).alias("units"),
                          F.when(F.col("revenue_n") > 0, F.col("revenue")).alias("revenue"))
