"""Training features per card SKU and day, from the gold facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.numeric import TOTAL_TYPE
from cardlake.functions.times import utc_date
from cardlake.plans.gold import with_models


def sku_features(orders: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per SKU and day with an order or a batch: what was known of the
    SKU before that day, and the day's own units as the label ``units_today``.

    A window of N days is the N calendar days before ``feature_date``, so rows
    of later days never change a feature.  Facts are summed per SKU and day
    before any window, so a busy SKU has one row per active day.  Rows without a
    SKU or day are left out.
    """
    sales = (orders.select("sku", utc_date(F.col("order_ts")).alias("feature_date"), "quantity", "order_total")
             .groupBy("sku", "feature_date")
             .agg(F.sum("quantity").alias("units"), F.sum("order_total").alias("revenue"),
                  F.first("feature_date").alias("order_day")))
    made = (batches.withColumnRenamed("production_date", "feature_date").groupBy("sku", "feature_date")
            .agg(F.sum("quantity_produced").alias("produced"), F.sum("defect_rate_estimate").alias("rates"),
                 F.count("defect_rate_estimate").alias("rated")))
    known = "sku IS NOT NULL AND feature_date IS NOT NULL"
    days = sales.where(known).join(made.where(known), ["sku", "feature_date"], "full")

    by_day = Window.partitionBy("sku").orderBy(F.unix_date("feature_date"))

    def total(column: str, window_days: int) -> Column:
        return F.sum(column).over(by_day.rangeBetween(-window_days, -1))

    def or_zero(value: Column) -> Column:
        return F.coalesce(value, F.lit(0))

    last_order = F.max("order_day").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    return days.select(
        "sku", "feature_date", or_zero(total("units", 7)).alias("units_7d"), or_zero(total("units", 28)).alias("units_28d"),
        or_zero(total("revenue", 28)).cast(TOTAL_TYPE).alias("revenue_28d"),
        or_zero(total("produced", 28)).alias("produced_28d"),
        F.try_divide(total("rates", 28).cast("double"), total("rated", 28)).alias("defect_rate_28d"),
        F.date_diff("feature_date", last_order).alias("days_since_order"), or_zero(F.col("units")).alias("units_today"))


# Reference SQL (DuckDB) over views named after the input tables.
SKU_FEATURES_SQL = with_models("""
, o AS (SELECT sku, CAST(order_ts AS DATE) AS day, quantity, order_total FROM fct_orders
        WHERE sku IS NOT NULL AND order_ts IS NOT NULL),
b AS (SELECT sku, production_date AS day, quantity_produced, defect_rate_estimate FROM fct_batch_performance
      WHERE sku IS NOT NULL AND production_date IS NOT NULL),
k AS (SELECT sku, day FROM o UNION SELECT sku, day FROM b),
s AS (SELECT k.sku, k.day,
             SUM(quantity) FILTER (WHERE o.day BETWEEN k.day - 7 AND k.day - 1) AS units_7d,
             SUM(quantity) FILTER (WHERE o.day BETWEEN k.day - 28 AND k.day - 1) AS units_28d,
             SUM(order_total) FILTER (WHERE o.day BETWEEN k.day - 28 AND k.day - 1) AS revenue_28d,
             MAX(o.day) FILTER (WHERE o.day < k.day) AS last_order,
             SUM(quantity) FILTER (WHERE o.day = k.day) AS units_today
      FROM k LEFT JOIN o ON o.sku = k.sku AND o.day <= k.day GROUP BY k.sku, k.day),
p AS (SELECT k.sku, k.day, SUM(quantity_produced) AS produced_28d, AVG(defect_rate_estimate) AS defect_rate_28d
      FROM k JOIN b ON b.sku = k.sku AND b.day BETWEEN k.day - 28 AND k.day - 1 GROUP BY k.sku, k.day)
SELECT s.sku, s.day AS feature_date, COALESCE(units_7d, 0) AS units_7d, COALESCE(units_28d, 0) AS units_28d,
       COALESCE(revenue_28d, 0) AS revenue_28d, COALESCE(produced_28d, 0) AS produced_28d, defect_rate_28d,
       s.day - last_order AS days_since_order, COALESCE(units_today, 0) AS units_today
FROM s LEFT JOIN p USING (sku, day)
""")
