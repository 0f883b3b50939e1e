"""Gold: the card dimension and the two facts, plus the dimension's history.

``dim_card`` is a type 1 dimension: the newest catalog entry per SKU replaces
the whole row, so a NULL in the newest entry erases an older value.
``dim_card_history`` keeps every version with its validity interval (type 2).
The facts add exact decimal measures to the silver rows without filtering or
deduplicating business keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.numeric import exact_difference, exact_product
from cardlake.operators.dedupe import latest_per_key
from cardlake.plans.silver import (STG_CARD_CATALOG_ENTRY_INSERTED_SQL, STG_MANUFACTURING_BATCH_SQL,
                                   STG_ORDER_CREATED_SQL)

CARD_ATTRIBUTES = ["card_name", "sport", "player_name", "team_name", "parallel", "print_run"]
DIM_CARD_COLUMNS = ["sku"] + CARD_ATTRIBUTES + ["last_updated_at"]
FCT_ORDERS_COLUMNS = ["order_id", "order_ts", "customer_id", "sku", "quantity", "unit_price",
                      "order_total", "status", "event_inserted_at"]
FCT_BATCH_COLUMNS = ["batch_id", "sku", "production_date", "quantity_produced",
                     "defect_rate_estimate", "estimated_defects", "estimated_good_units",
                     "event_inserted_at"]
HISTORY_COLUMNS = ["sku", "valid_from", "valid_to", "is_current"] + CARD_ATTRIBUTES


def dim_card(catalog: DataFrame) -> DataFrame:
    """Newest catalog entry per SKU (NULL SKUs form one row)."""
    latest = latest_per_key(catalog, ["sku"], "inserted_at", ["event_id"])
    return latest.select("sku", *CARD_ATTRIBUTES, F.col("inserted_at").alias("last_updated_at"))


def order_fact_columns() -> list:
    """The order fact's columns as expressions over silver order columns."""
    return [F.col(c) for c in ("order_id", "order_ts", "customer_id", "sku", "quantity")] + [
        F.col("price_amount").alias("unit_price"),
        exact_product(F.col("price_amount"), F.col("quantity")).alias("order_total"),
        F.col("status"), F.col("inserted_at").alias("event_inserted_at")]


def fct_orders(orders: DataFrame) -> DataFrame:
    """One row per silver order with unit price and exact order total."""
    return orders.select(*order_fact_columns())


def fct_batch_performance(batches: DataFrame) -> DataFrame:
    """One row per silver batch with estimated defects and good units, unrounded."""
    defects = exact_product(F.col("defect_rate_estimate"), F.col("quantity_produced"))
    return (batches
            .withColumn("estimated_defects", defects)
            .withColumn("estimated_good_units",
                        exact_difference(F.col("quantity_produced"), F.col("estimated_defects")))
            .select("batch_id", "sku", "production_date", "quantity_produced",
                    "defect_rate_estimate", "estimated_defects", "estimated_good_units",
                    F.col("inserted_at").alias("event_inserted_at")))


def dim_card_history(catalog: DataFrame) -> DataFrame:
    """Every catalog version per SKU with ``[valid_from, valid_to)`` intervals.

    Entries of one SKU with equal ``inserted_at`` are one version.  The
    intervals of a SKU chain without gaps; the newest is open (NULL
    ``valid_to``) and current.

    A version ends where the SKU's next version starts.  That next start is
    found per SKU and UTC day, so a SKU with a large share of all versions is
    spread over as many tasks as it has active days: within a day it is the
    following version of that day, and for a day's last version it is the
    first version of the SKU's next active day, taken from one row per SKU
    and day.  The versions keep their (SKU, day) partitioning through the
    day aggregate and the join back, so only the per-day rows move again.
    """
    dated = catalog.where(F.col("sku").isNotNull() & F.col("inserted_at").isNotNull())
    versions = (latest_per_key(dated, ["sku", "inserted_at"], "inserted_at", ["event_id"])
                .withColumn("__day", F.to_date("inserted_at")))
    within_day = Window.partitionBy("sku", "__day").orderBy("inserted_at")
    chained = versions.withColumn("__next_in_day", F.lead("inserted_at").over(within_day))
    day_starts = chained.groupBy("sku", "__day").agg(F.min("inserted_at").alias("__start"))
    next_day = day_starts.select(
        "sku", "__day", F.lead("__start").over(Window.partitionBy("sku").orderBy("__day")).alias("__next_day"))
    return (chained.join(next_day, ["sku", "__day"], "inner")
            .withColumn("valid_to", F.coalesce(F.col("__next_in_day"), F.col("__next_day")))
            .select("sku", F.col("inserted_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *CARD_ATTRIBUTES))


# Reference SQL (DuckDB) for the gold models, written over the silver models
# of ``cardlake.plans.silver``; ``with_models`` prefixes every model as a
# common table expression so report SQL can name them directly.
_DIM_CARD_BODY = """
SELECT sku, card_name, sport, player_name, team_name, parallel, print_run,
       inserted_at AS last_updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY inserted_at DESC NULLS FIRST,
                                   event_id DESC NULLS LAST) AS rn
      FROM stg_card_catalog_entry_inserted) WHERE rn = 1
"""

_FCT_ORDERS_BODY = """
SELECT order_id, order_ts, customer_id, sku, quantity, price_amount AS unit_price,
       CAST(CAST(price_amount AS DECIMAL(38,9)) * CAST(quantity AS DECIMAL(38,0)) AS DECIMAL(38,9))
         AS order_total,
       status, inserted_at AS event_inserted_at
FROM stg_order_created
"""

_FCT_BATCH_PERFORMANCE_BODY = """
SELECT batch_id, sku, production_date, quantity_produced, defect_rate_estimate,
       CAST(CAST(defect_rate_estimate AS DECIMAL(38,9)) * CAST(quantity_produced AS DECIMAL(38,0))
            AS DECIMAL(38,9)) AS estimated_defects,
       CAST(quantity_produced - CAST(defect_rate_estimate AS DECIMAL(38,9))
            * CAST(quantity_produced AS DECIMAL(38,0)) AS DECIMAL(38,9)) AS estimated_good_units,
       inserted_at AS event_inserted_at
FROM stg_manufacturing_batch
"""

_DIM_CARD_HISTORY_BODY = """
SELECT sku, inserted_at AS valid_from,
       lead(inserted_at) OVER (PARTITION BY sku ORDER BY inserted_at) AS valid_to,
       lead(inserted_at) OVER (PARTITION BY sku ORDER BY inserted_at) IS NULL AS is_current,
       card_name, sport, player_name, team_name, parallel, print_run
FROM (SELECT *, row_number() OVER (PARTITION BY sku, inserted_at ORDER BY event_id DESC NULLS LAST) AS rn
      FROM stg_card_catalog_entry_inserted WHERE sku IS NOT NULL AND inserted_at IS NOT NULL)
WHERE rn = 1
"""

MODELS_SQL = (
    "WITH stg_order_created AS (" + STG_ORDER_CREATED_SQL + "),\n"
    "stg_card_catalog_entry_inserted AS (" + STG_CARD_CATALOG_ENTRY_INSERTED_SQL + "),\n"
    "stg_manufacturing_batch AS (" + STG_MANUFACTURING_BATCH_SQL + "),\n"
    "dim_card AS (" + _DIM_CARD_BODY + "),\n"
    "fct_orders AS (" + _FCT_ORDERS_BODY + "),\n"
    "fct_batch_performance AS (" + _FCT_BATCH_PERFORMANCE_BODY + "),\n"
    "dim_card_history AS (" + _DIM_CARD_HISTORY_BODY + ")\n")


def with_models(select_sql: str) -> str:
    """Reference SQL that can name every silver and gold model."""
    return MODELS_SQL + select_sql


DIM_CARD_SQL = with_models("SELECT * FROM dim_card")
FCT_ORDERS_SQL = with_models("SELECT * FROM fct_orders")
FCT_BATCH_PERFORMANCE_SQL = with_models("SELECT * FROM fct_batch_performance")
DIM_CARD_HISTORY_SQL = with_models("SELECT * FROM dim_card_history")
