"""Checkout health: how soon orders are paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.json_fields import object_fields
from cardlake.functions.times import parse_zoned_instant, utc_date
from cardlake.plans.gold import with_models
from cardlake.plans.silver import text_sql, ts_sql
from cardlake.session import checkpoint_root

PAYMENT_CAPTURED = "PaymentCaptured"
MICROSECONDS = 1_000_000
BUCKET_SECONDS = 60


def capture_times(payments: DataFrame) -> DataFrame:
    """The first captured payment of each order: ``order_id, captured_at``."""
    captured = payments.where(F.col("event_type") == PAYMENT_CAPTURED).select(
        object_fields(F.col("payload"), ["order_id", "captured_at"]).alias("p"))
    return (captured.select("p.order_id", parse_zoned_instant(F.col("p.captured_at")).alias("captured_at"))
            .where("order_id IS NOT NULL AND captured_at IS NOT NULL")
            .groupBy("order_id").agg(F.min("captured_at").alias("captured_at")))


def order_to_payment_lag(orders_silver: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC order day: orders, orders with a captured payment, and the median
    and 95th-percentile seconds from order to first capture (nearest rank).

    An order's time is the earliest of its events; orders without an id or a
    time are left out.  A day may hold any number of orders, so lags are first
    counted by the minute, and only the minutes that hold a wanted rank are
    sorted.
    """
    checkpoint_root(orders_silver.sparkSession)
    ordered = (orders_silver.where("order_id IS NOT NULL AND order_ts IS NOT NULL")
               .groupBy("order_id").agg(F.min("order_ts").alias("order_time")))
    lag = F.unix_micros("captured_at") - F.unix_micros("order_time")
    timed = (ordered.join(capture_times(payments), "order_id", "left")
             .select(utc_date(F.col("order_time")).alias("order_date"), lag.alias("lag"))
             .withColumn("bucket", F.expr(f"lag div {BUCKET_SECONDS * MICROSECONDS}")).checkpoint())

    counted = timed.groupBy("order_date", "bucket").agg(F.count(F.lit(1)).alias("orders"), F.count("lag").alias("paid"))
    day = Window.partitionBy("order_date")
    before = F.sum("paid").over(day.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    placed = counted.select("order_date", "bucket", "paid", F.coalesce(before, F.lit(0)).alias("before"),
                            F.sum("paid").over(day).alias("total"))

    def rank(percent: int) -> Column:
        return F.ceil(F.col("total") * percent / 100)

    def in_bucket(percent: int) -> Column:
        return (rank(percent) > F.col("before")) & (rank(percent) <= F.col("before") + F.col("paid"))

    def at_rank(percent: int) -> Column:
        return F.max(F.when(F.col("rank") == rank(percent), F.col("lag"))) / MICROSECONDS

    within = Window.partitionBy("order_date", "bucket").orderBy("lag")
    lags = (timed.join(placed.where(in_bucket(50) | in_bucket(95)), ["order_date", "bucket"])
            .withColumn("rank", F.col("before") + F.row_number().over(within))
            .groupBy("order_date").agg(at_rank(50).alias("median_lag_s"), at_rank(95).alias("p95_lag_s")))
    days = counted.groupBy("order_date").agg(F.sum("orders").alias("orders"), F.sum("paid").alias("paid_orders"))
    return days.join(lags, "order_date", "left")


# Reference SQL (DuckDB) over views named after the input tables.
ORDER_TO_PAYMENT_LAG_SQL = with_models(f"""
, o AS (SELECT order_id, MIN(order_ts) AS order_time FROM stg_order_created
        WHERE order_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY order_id),
c AS (SELECT {text_sql('$.order_id')} AS order_id, MIN({ts_sql('$.captured_at')}) AS captured_at
      FROM payment_events WHERE event_type = 'PaymentCaptured' GROUP BY 1),
l AS (SELECT CAST(order_time AS DATE) AS order_date, epoch_us(captured_at) - epoch_us(order_time) AS lag
      FROM o LEFT JOIN c USING (order_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY lag NULLS LAST) AS rank,
             COUNT(lag) OVER (PARTITION BY order_date) AS paid FROM l)
SELECT order_date, COUNT(*) AS orders, COUNT(lag) AS paid_orders,
       MAX(lag) FILTER (WHERE rank = (paid + 1) // 2) / 1e6 AS median_lag_s,
       MAX(lag) FILTER (WHERE rank = (95 * paid + 99) // 100) / 1e6 AS p95_lag_s
FROM r GROUP BY order_date
""")
