"""Reports and analytics over the gold tables.

Joins with the card dimension follow one rule: orders are aggregated to one
row per SKU (or per SKU and day) *before* the join.  Partial aggregation
collapses a SKU that holds a large share of all orders on the map side, and
the join then pairs two small per-SKU inputs, so no task receives a hot key's
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.numeric import TOTAL_TYPE, exact_product
from cardlake.functions.times import utc_date
from cardlake.operators.dedupe import latest_per_key
from cardlake.operators.rolling import deviation_anomalies
from cardlake.plans.gold import CARD_ATTRIBUTES, with_models

CATALOG_REPORT_COLUMNS = ["sku"] + CARD_ATTRIBUTES


def _revenue(col: str = "order_total"):
    return F.sum(col).cast(TOTAL_TYPE)


def top_skus_by_revenue(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the highest revenue (NULL total ranks first), all statuses."""
    per_sku = orders.groupBy("sku").agg(_revenue().alias("total_revenue"),
                                        F.sum("quantity").alias("total_units"))
    return per_sku.orderBy(F.col("total_revenue").desc_nulls_first(),
                           F.col("sku").asc_nulls_last()).limit(k)


def defect_rate_by_sku(batches: DataFrame) -> DataFrame:
    """Unweighted mean defect rate and units produced per SKU, worst first."""
    per_sku = batches.groupBy("sku").agg(
        F.avg("defect_rate_estimate").cast("double").alias("avg_defect_rate"),
        F.sum("quantity_produced").alias("total_produced"))
    return per_sku.orderBy(F.col("avg_defect_rate").desc_nulls_first(), F.col("sku").asc_nulls_last())


def latest_catalog(dim: DataFrame) -> DataFrame:
    """The current catalog sorted by SKU, NULL SKU last."""
    return dim.select(*CATALOG_REPORT_COLUMNS).orderBy(F.col("sku").asc_nulls_last())


def _orders_per_sku(orders: DataFrame, *extra_keys) -> DataFrame:
    return orders.groupBy("sku", *extra_keys).agg(
        F.count(F.lit(1)).alias("order_rows"), F.sum("quantity").alias("units"),
        _revenue().alias("revenue"))


def _with_card(per_sku: DataFrame, dim: DataFrame, attributes: list[str]) -> DataFrame:
    cards = dim.where(F.col("sku").isNotNull()).select("sku", *attributes)
    return per_sku.join(cards, on="sku", how="left")


def demand_by_sku(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Orders, units and revenue per SKU with its current player and team."""
    per_sku = _orders_per_sku(orders)
    return _with_card(per_sku, dim, ["player_name", "team_name"]).select(
        "sku", "player_name", "team_name", "order_rows", "units", "revenue")


def demand_by_attribute(orders: DataFrame, dim: DataFrame, attribute: str) -> DataFrame:
    """Orders, units, revenue and distinct SKUs per card attribute (player, team,
    sport...).  Orders without a dimension row fall in the NULL group."""
    per_sku = _with_card(_orders_per_sku(orders), dim, [attribute])
    return per_sku.groupBy(attribute).agg(
        F.sum("order_rows").cast("bigint").alias("order_rows"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.count("sku").alias("distinct_skus"))


def revenue_by_sport_day(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily order rows, units and revenue per sport."""
    dated = orders.where(F.col("order_ts").isNotNull()).withColumn("order_date", utc_date(F.col("order_ts")))
    per_sku_day = _with_card(_orders_per_sku(dated, "order_date"), dim, ["sport"])
    return per_sku_day.groupBy("order_date", "sport").agg(
        F.sum("order_rows").cast("bigint").alias("order_rows"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"))


def customer_revenue(orders: DataFrame) -> DataFrame:
    """Order rows, distinct orders, revenue, first and last order per customer."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        _revenue().alias("revenue"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"))


def production_throughput(batches: DataFrame) -> DataFrame:
    """Batches, units, estimated defects, good units and yield per production day."""
    both = F.col("estimated_good_units").isNotNull() & F.col("quantity_produced").isNotNull()
    good = F.sum(F.when(both, F.col("estimated_good_units")))
    produced = F.sum(F.when(both, F.col("quantity_produced")))
    return batches.groupBy("production_date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("quantity_produced").alias("units_produced"),
        F.sum("estimated_defects").cast(TOTAL_TYPE).alias("estimated_defects"),
        F.sum("estimated_good_units").cast(TOTAL_TYPE).alias("estimated_good_units"),
        F.try_divide(good.cast("double"), F.nullif(produced, F.lit(0)).cast("double")).alias("yield_rate"))


def sku_sell_through(orders: DataFrame, batches: DataFrame) -> DataFrame:
    """Units ordered against estimated good units produced, per SKU."""
    ordered = (orders.where(F.col("sku").isNotNull()).groupBy("sku")
               .agg(F.sum("quantity").alias("units_ordered")))
    produced = (batches.where(F.col("sku").isNotNull()).groupBy("sku")
                .agg(F.sum("estimated_good_units").cast(TOTAL_TYPE).alias("good_units")))
    joined = ordered.join(produced, on="sku", how="full_outer")
    units = F.coalesce(F.col("units_ordered"), F.lit(0)).cast("bigint")
    good = F.coalesce(F.col("good_units"), F.lit(0).cast(TOTAL_TYPE)).cast(TOTAL_TYPE)
    return joined.select(
        "sku", units.alias("units_ordered"), good.alias("good_units"),
        F.when(good != 0, units.cast("double") / good.cast("double")).alias("sell_through"))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per first-order month cohort and month offset.

    Each cohort gets every offset from 0 to the last month in which one of its
    customers ordered; months without activity show 0 active customers.  The
    gaps are filled from the active months themselves (each active month
    emits the empty offsets up to the next active one), so the counts are
    computed once and never joined back.
    """
    months = (orders.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
              .select("customer_id", F.trunc(F.to_date("order_ts"), "month").alias("month"))
              .distinct())
    by_customer = Window.partitionBy("customer_id")
    activity = (months.withColumn("cohort_month", F.min("month").over(by_customer))
                .withColumn("month_offset",
                            F.months_between("month", "cohort_month").cast("int")))
    active = activity.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    cohort = Window.partitionBy("cohort_month")
    following = F.lead("month_offset").over(cohort.orderBy("month_offset"))
    filled = (active
              .withColumn("cohort_size", F.max(F.when(F.col("month_offset") == 0, F.col("active_customers")))
                          .over(cohort))
              .withColumn("offsets", F.sequence(F.col("month_offset"),
                                                F.coalesce(following - 1, F.col("month_offset")))))
    return filled.select(
        "cohort_month", F.explode("offsets").alias("offset"), "month_offset", "active_customers", "cohort_size"
    ).select("cohort_month", F.col("offset").alias("month_offset"),
             F.when(F.col("offset") == F.col("month_offset"), F.col("active_customers"))
             .otherwise(F.lit(0)).cast("bigint").alias("active_customers"),
             F.col("cohort_size").cast("bigint").alias("cohort_size"))


def revenue_anomaly(orders: DataFrame, threshold: float = 0.5, lookback: int = 7) -> DataFrame:
    """Days whose revenue deviates from the mean of the previous observed days."""
    daily = (orders.where(F.col("order_ts").isNotNull())
             .groupBy(utc_date(F.col("order_ts")).alias("order_date"))
             .agg(_revenue().alias("revenue")))
    return deviation_anomalies(daily, "revenue", F.col("order_date"), lookback=lookback,
                               threshold=threshold).select("order_date", "revenue", "rolling_avg")


def defect_rate_anomaly(batches: DataFrame, threshold: float = 0.5, lookback: int = 7) -> DataFrame:
    """SKU production days whose mean rate deviates from that SKU's previous days."""
    daily = (batches.where(F.col("sku").isNotNull() & F.col("production_date").isNotNull()
                           & F.col("defect_rate_estimate").isNotNull())
             .groupBy("sku", "production_date")
             .agg(F.avg("defect_rate_estimate").cast("double").alias("avg_rate")))
    return deviation_anomalies(daily, "avg_rate", F.col("production_date"), partition=["sku"],
                               lookback=lookback, threshold=threshold
                               ).select("sku", "production_date", "avg_rate", "rolling_avg")


# Reference SQL (DuckDB) for the reports, over a view named raw_events.
TOP_SKUS_BY_REVENUE_SQL = with_models("""
SELECT sku, CAST(SUM(order_total) AS DECIMAL(38,9)) AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_units
FROM fct_orders GROUP BY sku
ORDER BY total_revenue DESC NULLS FIRST, sku ASC NULLS LAST LIMIT 10
""")

DEFECT_RATE_BY_SKU_SQL = with_models("""
SELECT sku, CAST(AVG(defect_rate_estimate) AS DOUBLE) AS avg_defect_rate,
       CAST(SUM(quantity_produced) AS BIGINT) AS total_produced
FROM fct_batch_performance GROUP BY sku ORDER BY avg_defect_rate DESC NULLS FIRST
""")

LATEST_CATALOG_SQL = with_models("""
SELECT sku, card_name, sport, player_name, team_name, parallel, print_run
FROM dim_card ORDER BY sku ASC NULLS LAST
""")

DEMAND_BY_SKU_SQL = with_models("""
SELECT o.sku, d.player_name, d.team_name, COUNT(*) AS order_rows,
       CAST(SUM(o.quantity) AS BIGINT) AS units, CAST(SUM(o.order_total) AS DECIMAL(38,9)) AS revenue
FROM fct_orders o LEFT JOIN dim_card d ON o.sku = d.sku
GROUP BY o.sku, d.player_name, d.team_name
""")

_DEMAND_BY_ATTRIBUTE_SQL = """
SELECT d.{a} AS {a}, COUNT(*) AS order_rows, CAST(SUM(o.quantity) AS BIGINT) AS units,
       CAST(SUM(o.order_total) AS DECIMAL(38,9)) AS revenue, COUNT(DISTINCT o.sku) AS distinct_skus
FROM fct_orders o LEFT JOIN dim_card d ON o.sku = d.sku
GROUP BY d.{a}
"""
DEMAND_BY_PLAYER_SQL = with_models(_DEMAND_BY_ATTRIBUTE_SQL.format(a="player_name"))
DEMAND_BY_TEAM_SQL = with_models(_DEMAND_BY_ATTRIBUTE_SQL.format(a="team_name"))

REVENUE_BY_SPORT_DAY_SQL = with_models("""
SELECT CAST(o.order_ts AS DATE) AS order_date, d.sport, COUNT(*) AS order_rows,
       CAST(SUM(o.quantity) AS BIGINT) AS units, CAST(SUM(o.order_total) AS DECIMAL(38,9)) AS revenue
FROM fct_orders o LEFT JOIN dim_card d ON o.sku = d.sku
WHERE o.order_ts IS NOT NULL
GROUP BY 1, 2
""")

CUSTOMER_REVENUE_SQL = with_models("""
SELECT customer_id, COUNT(*) AS order_rows, COUNT(DISTINCT order_id) AS distinct_orders,
       CAST(SUM(order_total) AS DECIMAL(38,9)) AS revenue,
       MIN(order_ts) AS first_order_ts, MAX(order_ts) AS last_order_ts
FROM fct_orders GROUP BY customer_id
""")

PRODUCTION_THROUGHPUT_SQL = with_models("""
SELECT production_date, COUNT(*) AS batches, CAST(SUM(quantity_produced) AS BIGINT) AS units_produced,
       CAST(SUM(estimated_defects) AS DECIMAL(38,9)) AS estimated_defects,
       CAST(SUM(estimated_good_units) AS DECIMAL(38,9)) AS estimated_good_units,
       CAST(SUM(estimated_good_units) FILTER (WHERE estimated_good_units IS NOT NULL AND quantity_produced IS NOT NULL) AS DOUBLE)
         / NULLIF(CAST(SUM(quantity_produced) FILTER (WHERE estimated_good_units IS NOT NULL AND quantity_produced IS NOT NULL) AS DOUBLE), 0)
         AS yield_rate
FROM fct_batch_performance GROUP BY production_date
""")

SKU_SELL_THROUGH_SQL = with_models("""
SELECT sku, CAST(COALESCE(u, 0) AS BIGINT) AS units_ordered,
       CAST(COALESCE(g, 0) AS DECIMAL(38,9)) AS good_units,
       CASE WHEN COALESCE(g, 0) <> 0 THEN CAST(COALESCE(u, 0) AS DOUBLE) / CAST(g AS DOUBLE) END AS sell_through
FROM (SELECT sku, SUM(quantity) AS u FROM fct_orders WHERE sku IS NOT NULL GROUP BY sku) o
FULL OUTER JOIN (SELECT sku, SUM(estimated_good_units) AS g FROM fct_batch_performance
                 WHERE sku IS NOT NULL GROUP BY sku) b USING (sku)
""")

CUSTOMER_COHORT_RETENTION_SQL = with_models("""
, m AS (SELECT DISTINCT customer_id, date_trunc('month', CAST(order_ts AS DATE)) AS month
        FROM fct_orders WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY customer_id),
a AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
             COUNT(DISTINCT m.customer_id) AS active_customers
      FROM m JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT s.cohort_month, s.cohort_size, CAST(unnest(range(0, MAX(a.month_offset) + 1)) AS INTEGER) AS month_offset
      FROM s JOIN a USING (cohort_month) GROUP BY s.cohort_month, s.cohort_size)
SELECT CAST(g.cohort_month AS DATE) AS cohort_month, g.month_offset,
       CAST(COALESCE(a.active_customers, 0) AS BIGINT) AS active_customers,
       CAST(g.cohort_size AS BIGINT) AS cohort_size
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.month_offset = g.month_offset
""")

REVENUE_ANOMALY_SQL = with_models("""
, d AS (SELECT CAST(order_ts AS DATE) AS order_date, CAST(SUM(order_total) AS DECIMAL(38,9)) AS revenue
        FROM fct_orders WHERE order_ts IS NOT NULL GROUP BY 1),
r AS (SELECT *, AVG(CAST(revenue AS DOUBLE)) OVER (ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
               AS rolling_avg FROM d)
SELECT order_date, revenue, rolling_avg FROM r
WHERE rolling_avg > 0 AND abs(CAST(revenue AS DOUBLE) - rolling_avg) / rolling_avg > 0.5
""")

DEFECT_RATE_ANOMALY_SQL = with_models("""
, d AS (SELECT sku, production_date, CAST(AVG(defect_rate_estimate) AS DOUBLE) AS avg_rate
        FROM fct_batch_performance
        WHERE sku IS NOT NULL AND production_date IS NOT NULL AND defect_rate_estimate IS NOT NULL
        GROUP BY 1, 2),
r AS (SELECT *, AVG(avg_rate) OVER (PARTITION BY sku ORDER BY production_date
                                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_avg FROM d)
SELECT sku, production_date, avg_rate, rolling_avg FROM r
WHERE rolling_avg > 0 AND abs(avg_rate - rolling_avg) / rolling_avg > 0.5
""")


def orders_with_card_as_of(orders_silver: DataFrame, history: DataFrame) -> DataFrame:
    """Each silver order with the card version valid at its order time.

    A SKU's intervals do not overlap, so an order matches at most one version:
    the SKU's open one, joined on SKU, or a closed one, joined on SKU and day
    with the version repeated for each day it covers.  An order so meets only
    the versions of its own day, however many its SKU has had.  Adaptive
    execution splits a SKU holding many orders across tasks (skew join) and
    broadcasts versions when they are few.
    """
    card = F.struct(F.col("valid_from").alias("card_valid_from"), "player_name", "team_name", "sport", "parallel")
    versions = history.select("sku", "valid_from", "valid_to", card.alias("card"))
    o = orders_silver.withColumn("day", utc_date(F.col("order_ts"))).alias("o")
    opened = versions.where("valid_to IS NULL").alias("opened")
    closed = versions.where("valid_to IS NOT NULL").withColumn(
        "day", F.explode(F.sequence(utc_date(F.col("valid_from")), utc_date(F.col("valid_to"))))).alias("closed")
    return (o.join(opened, F.expr("o.sku = opened.sku AND opened.valid_from <= o.order_ts"), "left")
            .join(closed, F.expr("o.sku = closed.sku AND o.day = closed.day AND closed.valid_from <= o.order_ts "
                                 "AND o.order_ts < closed.valid_to"), "left")
            .select("o.event_id", "o.order_id", "o.order_ts", "o.sku", "o.quantity",
                    exact_product(F.col("o.price_amount"), F.col("o.quantity")).alias("order_total"),
                    F.coalesce("opened.card", "closed.card").alias("card"))
            .select("event_id", "order_id", "order_ts", "sku", "quantity", "order_total", "card.*"))


ORDERS_WITH_CARD_AS_OF_SQL = with_models("""
SELECT o.event_id, o.order_id, o.order_ts, o.sku, o.quantity,
       CAST(CAST(o.price_amount AS DECIMAL(38,9)) * CAST(o.quantity AS DECIMAL(38,0)) AS DECIMAL(38,9)) AS order_total,
       h.valid_from AS card_valid_from, h.player_name, h.team_name, h.sport, h.parallel
FROM stg_order_created o LEFT JOIN dim_card_history h
  ON o.sku = h.sku AND h.valid_from <= o.order_ts AND (h.valid_to IS NULL OR o.order_ts < h.valid_to)
""")


def customer_repeat_rate(orders: DataFrame, days: int = 30) -> DataFrame:
    """Per weekly cohort of first orders: customers, customers who ordered again
    within ``days`` days after their first order, and the rate.

    Orders are first reduced to one row per customer and UTC day holding that
    day's earliest and latest order time (map-side partial aggregation), so a
    customer who places a large share of all orders contributes one row per
    active day.  This is exact: an order on the first day repeats when that
    day's latest time is after the first order, and an order on a later day
    when that day's earliest time is within ``days`` days of it.  The first
    order time is a window minimum over a customer's active days.
    """
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
    per_day = rows.groupBy("customer_id", utc_date(F.col("order_ts")).alias("day")).agg(
        F.min("order_ts").alias("earliest"), F.max("order_ts").alias("latest"))
    with_first = per_day.withColumn("first_ts", F.min("earliest").over(Window.partitionBy("customer_id")))
    limit = F.col("first_ts") + F.make_interval(days=F.lit(days))
    again = F.when(F.col("day") == utc_date(F.col("first_ts")), F.col("latest") > F.col("first_ts")) \
        .otherwise(F.col("earliest") <= limit)
    per_customer = with_first.groupBy("customer_id", "first_ts").agg(F.max(again.cast("int")).alias("repeated"))
    return (per_customer.groupBy(F.to_date(F.date_trunc("week", "first_ts")).alias("cohort_week"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("repeated").cast("bigint").alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


CUSTOMER_REPEAT_RATE_SQL = with_models("""
, r AS (SELECT customer_id, order_ts FROM fct_orders WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
f AS (SELECT customer_id, MIN(order_ts) AS first_ts FROM r GROUP BY customer_id),
c AS (SELECT f.customer_id, f.first_ts,
             MAX(CASE WHEN r.order_ts > f.first_ts AND r.order_ts <= f.first_ts + INTERVAL 30 DAY THEN 1 ELSE 0 END)
               AS repeated
      FROM f JOIN r USING (customer_id) GROUP BY f.customer_id, f.first_ts)
SELECT CAST(date_trunc('week', first_ts) AS DATE) AS cohort_week, COUNT(*) AS customers,
       CAST(SUM(repeated) AS BIGINT) AS repeat_customers,
       CAST(SUM(repeated) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM c GROUP BY 1
""")


def sku_inventory_position(orders_silver: DataFrame, batches: DataFrame) -> DataFrame:
    """Per SKU and day: estimated good units produced, units ordered and the
    running position (all good units produced so far minus all units ordered so
    far), to see when a card runs short.

    Production counts on its production date and an order on the UTC date of
    its order time.  An order counts once, at its latest event (as in
    ``order_status_summary``), so a cancelled order ships nothing.  Rows
    without a SKU or a date cannot be placed and are left out too.  Both inputs
    are reduced to one row per SKU and day (map-side partial aggregation) before
    the running sum, so the window sees one row per active day of a SKU however
    many orders that SKU has.
    """
    zero_total = F.lit(0).cast(TOTAL_TYPE)
    identified = orders_silver.where(F.col("order_id").isNotNull())
    ordered = (latest_per_key(identified, ["order_id"], "inserted_at", ["event_id"])
               .where(F.col("sku").isNotNull() & F.col("order_ts").isNotNull()
                      & ~F.coalesce(F.col("status") == "CANCELLED", F.lit(False)))
               .select("sku", utc_date(F.col("order_ts")).alias("day"),
                       zero_total.alias("good_units"),
                       F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("units_ordered")))
    produced = (batches
                .where(F.col("sku").isNotNull() & F.col("production_date").isNotNull())
                .select("sku", F.col("production_date").alias("day"),
                        F.coalesce(F.col("estimated_good_units"), zero_total).cast(TOTAL_TYPE).alias("good_units"),
                        F.lit(0).cast("bigint").alias("units_ordered")))
    per_day = ordered.unionByName(produced).groupBy("sku", "day").agg(
        F.sum("good_units").cast(TOTAL_TYPE).alias("good_units"),
        F.sum("units_ordered").cast("bigint").alias("units_ordered"))
    so_far = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.sum("good_units").over(so_far) - F.sum("units_ordered").over(so_far).cast(TOTAL_TYPE)
    return per_day.select("sku", "day", "good_units", "units_ordered",
                          position.cast(TOTAL_TYPE).alias("position"))


SKU_INVENTORY_POSITION_SQL = with_models("""
, placed AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY inserted_at DESC NULLS FIRST, event_id DESC NULLS LAST) AS rn
  FROM stg_order_created WHERE order_id IS NOT NULL)
, d AS (
  SELECT sku, CAST(order_ts AS DATE) AS day, CAST(0 AS DECIMAL(38,9)) AS good_units,
         CAST(COALESCE(quantity, 0) AS BIGINT) AS units_ordered
  FROM placed
  WHERE rn = 1 AND sku IS NOT NULL AND order_ts IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
  UNION ALL
  SELECT sku, production_date, CAST(COALESCE(estimated_good_units, 0) AS DECIMAL(38,9)), CAST(0 AS BIGINT)
  FROM fct_batch_performance
  WHERE sku IS NOT NULL AND production_date IS NOT NULL),
g AS (SELECT sku, day, CAST(SUM(good_units) AS DECIMAL(38,9)) AS good_units,
             CAST(SUM(units_ordered) AS BIGINT) AS units_ordered
      FROM d GROUP BY sku, day)
SELECT sku, day, good_units, units_ordered,
       CAST(SUM(good_units) OVER w - SUM(units_ordered) OVER w AS DECIMAL(38,9)) AS position
FROM g
WINDOW w AS (PARTITION BY sku ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")


def sku_stockout_days(orders_silver: DataFrame, batches: DataFrame) -> DataFrame:
    """Per SKU whose running inventory position ever goes below zero: the
    active days ending short, the first such day, and the deepest shortfall
    (the lowest position), to rank cards for the next production run.

    Built on ``sku_inventory_position``; the grouping is on SKU, which the
    running-sum window already partitions by, so it adds no shuffle.
    """
    short = sku_inventory_position(orders_silver, batches).where(F.col("position") < 0)
    return short.groupBy("sku").agg(
        F.count(F.lit(1)).alias("short_days"), F.min("day").alias("first_short_day"),
        F.min("position").alias("deepest_position"))


SKU_STOCKOUT_DAYS_SQL = SKU_INVENTORY_POSITION_SQL.replace("""SELECT sku, day, good_units, units_ordered,
       CAST(SUM(good_units) OVER w - SUM(units_ordered) OVER w AS DECIMAL(38,9)) AS position
FROM g
WINDOW w AS (PARTITION BY sku ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""", """, p AS (
  SELECT sku, day,
         CAST(SUM(good_units) OVER w - SUM(units_ordered) OVER w AS DECIMAL(38,9)) AS position
  FROM g
  WINDOW w AS (PARTITION BY sku ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT sku, COUNT(*) AS short_days, MIN(day) AS first_short_day, MIN(position) AS deepest_position
FROM p WHERE position < 0 GROUP BY sku
""")


def weekly_price_index(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean unit price per sport and week, and that mean relative to the sport's
    first priced week (1.0 in the first week), to watch pricing over time.

    Weeks start on Monday (UTC).  Every order with a price and an order time
    counts, whatever its status, since a price is quoted either way; orders
    whose SKU has no catalog entry form the NULL sport.  Orders are reduced to
    a price sum and count per SKU and week before the join with the card
    dimension, and the index window holds one row per week of a sport.
    """
    priced = orders.where(F.col("unit_price").isNotNull() & F.col("order_ts").isNotNull())
    per_sku_week = priced.groupBy("sku", F.to_date(F.date_trunc("week", "order_ts")).alias("week")).agg(
        F.sum("unit_price").cast(TOTAL_TYPE).alias("price_sum"), F.count(F.lit(1)).alias("priced_orders"))
    per_sport_week = _with_card(per_sku_week, dim, ["sport"]).groupBy("sport", "week").agg(
        F.sum("price_sum").cast(TOTAL_TYPE).alias("price_sum"),
        F.sum("priced_orders").cast("bigint").alias("priced_orders"))
    mean = (F.col("price_sum").cast("double") / F.col("priced_orders")).alias("mean_unit_price")
    by_week = Window.partitionBy("sport").orderBy("week")
    return (per_sport_week.select("sport", "week", "priced_orders", mean)
            .withColumn("price_index", F.col("mean_unit_price")
                        / F.nullif(F.first("mean_unit_price").over(by_week), F.lit(0.0))))


WEEKLY_PRICE_INDEX_SQL = with_models("""
, s AS (
  SELECT d.sport, CAST(date_trunc('week', o.order_ts) AS DATE) AS week,
         COUNT(*) AS priced_orders, CAST(SUM(o.unit_price) AS DOUBLE) / COUNT(*) AS mean_unit_price
  FROM fct_orders o LEFT JOIN (SELECT sku, sport FROM dim_card WHERE sku IS NOT NULL) d ON o.sku = d.sku
  WHERE o.unit_price IS NOT NULL AND o.order_ts IS NOT NULL
  GROUP BY 1, 2)
SELECT sport, week, priced_orders, mean_unit_price,
       mean_unit_price / NULLIF(first_value(mean_unit_price) OVER (PARTITION BY sport ORDER BY week), 0.0)
         AS price_index
FROM s
""")


def order_status_summary(orders_silver: DataFrame) -> DataFrame:
    """Orders, units and revenue per UTC order day and current status, counting
    each order once.

    The order fact keeps every order event, so an order delivered again with
    a new status counts once per event there.  Here each order id keeps only
    its latest event (greatest ``inserted_at``, a NULL time counting as
    latest, then the greatest event id), and that event's order time, status,
    quantity and total are summed.  Orders without an id cannot be told apart
    and are left out; statuses are reported as sent.  The latest event is
    chosen with a per-key top-1 that each map task applies before the shuffle,
    so an order id repeated many times crosses the network once per task.
    """
    identified = orders_silver.where(F.col("order_id").isNotNull())
    current = latest_per_key(identified, ["order_id"], "inserted_at", ["event_id"])
    totals = current.select(utc_date(F.col("order_ts")).alias("order_date"), "status", "quantity",
                            exact_product(F.col("price_amount"), F.col("quantity")).alias("order_total"))
    return totals.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
        _revenue().alias("revenue"))


ORDER_STATUS_SUMMARY_SQL = with_models("""
, latest AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY inserted_at DESC NULLS FIRST, event_id DESC NULLS LAST) AS rn
  FROM stg_order_created WHERE order_id IS NOT NULL)
SELECT CAST(order_ts AS DATE) AS order_date, status, COUNT(*) AS orders, SUM(quantity) AS units,
       CAST(SUM(CAST(CAST(price_amount AS DECIMAL(38,9)) * CAST(quantity AS DECIMAL(38,0)) AS DECIMAL(38,9)))
            AS DECIMAL(38,9)) AS revenue
FROM latest WHERE rn = 1
GROUP BY 1, 2
""")
