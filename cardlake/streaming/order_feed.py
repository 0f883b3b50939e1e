"""Live order feed: every order with its card, as far as the card is known.

The stream keeps the latest copy of each order and of each catalog entry, both
without a time horizon.  The feed joins the two when it is read.  An order thus shows
at once and waits for its card as long as it takes, and a new entry for a card with
millions of orders costs the stream one row instead of rewriting them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.numeric import exact_product
from cardlake.plans import gold
from cardlake.streaming.runner import run, start_foreach_batch
from cardlake.streaming.silver_refresh import IncrementalSilver

CARD_COLUMNS = ["sport", "player_name", "team_name"]


def with_cards(orders: DataFrame, cards: DataFrame) -> DataFrame:
    """Silver orders with the attributes of their SKU in the card dimension;
    orders of unknown cards, and without a SKU, have none."""
    known = cards.where("sku is not null").select("sku", *CARD_COLUMNS, F.lit(True).alias("known"))
    return orders.join(known, "sku", "left").select(
        "event_id", "order_id", "order_ts", "sku", "quantity",
        exact_product(F.col("price_amount"), F.col("quantity")).alias("order_total"), "status",
        F.coalesce("known", F.lit(False)).alias("card_known"), *CARD_COLUMNS)


def _tables(root: str) -> IncrementalSilver:
    return IncrementalSilver(root, ["orders", "catalog"])


def start_order_feed(raw_stream: DataFrame, root: str, checkpoint: str, trigger=None):
    """Keep the feed under ``root`` current from a raw event stream."""
    return run(start_foreach_batch(raw_stream, _tables(root).apply, checkpoint, trigger), trigger)


def order_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed as of the last finished micro-batch."""
    tables = _tables(root)
    return with_cards(tables.table(spark, "orders"), gold.dim_card(tables.table(spark, "catalog")))
