"""Lasting gold tables.

Tables are written to new folders.  A release names the folders of one or more
tables in a small manifest, and counts once Spark has committed it.  Readers look
a table up in the newest release that has it, so all tables of a release change at
the same moment, in every session, and a run that dies before its manifest changes
nothing.  Earlier releases stay readable for a rollback.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans.gold import FCT_ORDERS_COLUMNS, order_fact_columns
from cardlake.plans.models import GOLD_MODELS, Models
from cardlake.session import checkpoint_root
from cardlake.streaming.tables import VersionedTable

GOLD_DATABASE = "gold"
CHANGE_COLUMNS = ["event_id", "change", *FCT_ORDERS_COLUMNS, "quantity_before", "order_total_before"]
_MANIFEST = "table_name string, path string, columns array<string>"


class GoldTables:
    """The gold tables under ``root``; by default a folder that all sessions with
    the same ``spark.checkpoint.dir`` share."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/gold").rstrip("/")
        self._manifests = VersionedTable(f"{self.root}/releases")

    def publish(self, tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] | None = None) -> int:
        """Write the tables, make them current together and return the release's
        number.  ``columns`` names those that readers of a table see, if not all."""
        folder = f"{self.root}/tables/{uuid.uuid4().hex}"
        rows = []
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
            rows.append((name, f"{folder}/{name}", list((columns or {}).get(name, table.columns))))
        release = time.time_ns() // 1000
        self._manifests.write_version(self.spark.createDataFrame(rows, _MANIFEST).coalesce(1), release)
        self._name_in_catalog(rows)
        return release

    def _name_in_catalog(self, rows: list[tuple[str, str, list[str]]]) -> None:
        """For SQL users, views named ``gold.<table>``.  They last as long as the
        catalog does; the manifests decide."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {GOLD_DATABASE}")
        for name, path, columns in rows:
            names = ", ".join(f"`{column}`" for column in columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW {GOLD_DATABASE}.{name} AS SELECT {names} FROM parquet.`{path}`")

    def table(self, name: str, release: int | None = None, all_columns: bool = False) -> DataFrame:
        """The current table, or as it was at a release."""
        manifests = self._manifests.read(self.spark, _MANIFEST, release).where(F.col("table_name") == name)
        found = manifests.orderBy(F.desc("__version")).first()
        if found is None:
            raise LookupError(f"no release under {self.root} has the table {name}")
        rows = self.spark.read.parquet(found.path)
        return rows if all_columns else rows.select(*found.columns)


def publish_table(table: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Make ``table`` the current gold table ``name`` and read it back."""
    gold = GoldTables(table.sparkSession, root)
    return gold.table(name, gold.publish({name: table}))


def _keyed_orders(models: Models) -> DataFrame:
    return models.stg_order_created.select("event_id", *order_fact_columns())


def _compared(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both versions of each order event, and how the second changes the first.

    A version is newer if its event time is later, a missing time being the latest;
    other differences come from the choice between tied copies and are no change.
    """
    old = before.select(F.struct("*").alias("old"))
    both = after.select(F.struct("*").alias("new")).join(old, F.col("new.event_id").eqNullSafe(F.col("old.event_id")), "left")
    was, now = F.col("old.event_inserted_at"), F.col("new.event_inserted_at")
    newer = was.isNotNull() & (now.isNull() | (now > was))
    return both.withColumn("change", F.when(F.col("old").isNull(), "insert").when(newer, "update"))


def publish_release(models: Models, gold: GoldTables, previous: int | None = None) -> int:
    """Publish the three gold tables from ``models``.  Orders that did not change
    since the ``previous`` release keep their published row."""
    orders = _keyed_orders(models)
    if previous is not None:
        compared = _compared(gold.table("fct_orders", previous, all_columns=True), orders)
        orders = compared.select(F.when(F.col("change").isNull(), F.col("old")).otherwise(F.col("new")).alias("row")).select("row.*")
    tables = {name: orders if name == "fct_orders" else getattr(models, name) for name in GOLD_MODELS}
    return gold.publish(tables, {"fct_orders": FCT_ORDERS_COLUMNS})


def order_changes(gold: GoldTables, before: int, after: int) -> DataFrame:
    """What the release ``after`` changes in the order fact of ``before``: new and
    updated order events with their values, and the quantity and total they had."""
    compared = _compared(*[gold.table("fct_orders", release, all_columns=True) for release in (before, after)])
    return compared.where("change is not null").select(
        "new.*", "change", F.col("old.quantity").alias("quantity_before"),
        F.col("old.order_total").alias("order_total_before")).select(*CHANGE_COLUMNS)


def publish_gold_release(raw: DataFrame, root: str | None = None, since=None) -> DataFrame:
    """Publish gold as it was before ``since`` and then as it is, and return the
    changes to the order fact, for copies that are updated instead of reloaded.

    ``since`` defaults to seven days before the newest landing time.  Rows without a
    landing time count only in the second release.
    """
    gold = GoldTables(raw.sparkSession, root)
    if since is None:
        since = raw.agg(F.max("ingested_at") - F.expr("INTERVAL 7 DAYS")).first()[0]
    before = publish_release(Models(raw.where(F.col("ingested_at") < F.lit(since))).checkpointed(), gold)
    after = publish_release(Models(raw).checkpointed(), gold, before)
    return order_changes(gold, before, after)
