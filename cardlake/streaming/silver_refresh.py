"""Incremental refresh of the three silver tables.

Each arrival batch of raw events is typed and merged into the order, catalog
and batch silver tables, one new table version per batch.  A copy replaces
an event's row only when it ranks later (the dedupe rule), so after any
sequence of batches, in any order, the tables equal a full rebuild; applying
a batch whose version is already committed changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardlake.plans import silver
from cardlake.streaming.runner import run, start_foreach_batch
from cardlake.streaming.tables import KeyedChangelog

_ENVELOPE = [T.StructField("event_id", T.StringType()), T.StructField("source", T.StringType()),
             T.StructField("event_type", T.StringType()), T.StructField("inserted_at", T.TimestampType()),
             T.StructField("ingested_at", T.TimestampType()), T.StructField(silver.DIGEST, T.StringType())]
_S, _L, _D = T.StringType(), T.LongType(), T.DecimalType(24, 9)

SCHEMAS = {
    "orders": T.StructType(_ENVELOPE + [T.StructField(n, t) for n, t in (
        ("order_id", _S), ("order_ts", T.TimestampType()), ("customer_id", _S), ("sku", _S),
        ("quantity", _L), ("price_units", _L), ("price_scale", _L), ("price_amount", _D), ("status", _S))]),
    "catalog": T.StructType(_ENVELOPE + [T.StructField(n, t) for n, t in (
        ("sku", _S), ("card_name", _S), ("sport", _S), ("player_name", _S), ("team_name", _S),
        ("parallel", _S), ("print_run", _L))]),
    "batches": T.StructType(_ENVELOPE + [T.StructField(n, t) for n, t in (
        ("batch_id", _S), ("sku", _S), ("production_date", T.DateType()), ("quantity_produced", _L),
        ("defect_rate_units", _L), ("defect_rate_scale", _L), ("defect_rate_estimate", _D))]),
}
TYPERS = {"orders": silver.typed_orders, "catalog": silver.typed_catalog, "batches": silver.typed_batches}
COLUMNS = {"orders": silver.ORDER_COLUMNS, "catalog": silver.CATALOG_COLUMNS, "batches": silver.BATCH_COLUMNS}


class IncrementalSilver:
    """The silver tables under ``root``, or those of them that ``names`` lists."""

    def __init__(self, root: str, names: Sequence[str] = tuple(SCHEMAS)):
        self.root = root.rstrip("/")
        self.tables = {name: KeyedChangelog(f"{self.root}/{name}", ["event_id"], "inserted_at", silver.TIEBREAK)
                       for name in names}

    def apply(self, raw_batch: DataFrame, version: int) -> None:
        """Merge one arrival batch into all tables as ``version``."""
        for name, table in self.tables.items():
            rows = TYPERS[name](raw_batch).select(*[f.name for f in SCHEMAS[name].fields])
            table.merge(rows, version, SCHEMAS[name])

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """The current silver table (``orders``, ``catalog`` or ``batches``)."""
        return self.tables[name].current(spark, SCHEMAS[name]).select(*COLUMNS[name])


def start_silver_refresh(raw_stream: DataFrame, root: str, checkpoint: str, trigger=None):
    """Keep the silver tables current from a raw event stream."""
    target = IncrementalSilver(root)
    return run(start_foreach_batch(raw_stream, lambda batch, epoch: target.apply(batch, epoch),
                                   checkpoint, trigger), trigger)
