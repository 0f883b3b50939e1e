"""Silver and gold models built lazily from one raw event DataFrame.

``Models(raw)`` gives every model as a lazy plan; reports compose them and
Catalyst optimises the whole chain at once.  Nothing is computed until an
action runs.  ``tables`` substitutes already published tables for some
models (for instance the silver tables a run has just written), so later
models and checks read those instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardlake.plans import gold, silver
from cardlake.session import run_folder

SILVER_MODELS = ["stg_order_created", "stg_card_catalog_entry_inserted", "stg_manufacturing_batch"]
GOLD_MODELS = ["dim_card", "fct_orders", "fct_batch_performance"]


class Models:
    def __init__(self, raw: DataFrame, tables: dict[str, DataFrame] | None = None):
        self.raw = raw
        self._tables = dict(tables or {})

    def _model(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    @property
    def stg_order_created(self) -> DataFrame:
        return self._model("stg_order_created", lambda: silver.stg_order_created(self.raw))

    @property
    def stg_card_catalog_entry_inserted(self) -> DataFrame:
        return self._model("stg_card_catalog_entry_inserted",
                           lambda: silver.stg_card_catalog_entry_inserted(self.raw))

    @property
    def stg_manufacturing_batch(self) -> DataFrame:
        return self._model("stg_manufacturing_batch", lambda: silver.stg_manufacturing_batch(self.raw))

    @property
    def dim_card(self) -> DataFrame:
        return self._model("dim_card", lambda: gold.dim_card(self.stg_card_catalog_entry_inserted))

    @property
    def fct_orders(self) -> DataFrame:
        return self._model("fct_orders", lambda: gold.fct_orders(self.stg_order_created))

    @property
    def fct_batch_performance(self) -> DataFrame:
        return self._model("fct_batch_performance", lambda: gold.fct_batch_performance(self.stg_manufacturing_batch))

    @property
    def dim_card_history(self) -> DataFrame:
        return self._model("dim_card_history", lambda: gold.dim_card_history(self.stg_card_catalog_entry_inserted))

    def checkpointed(self, gold: bool = False) -> "Models":
        """The silver models (and with ``gold`` the gold models) computed once
        and written as Parquet under the checkpoint folder, for jobs that read a
        model many times: Spark does not share work between differently pruned
        copies of one plan, so each reader would otherwise rescan raw.  The three
        silver models come from one scan and one shuffle (``latest_routed``) and
        lie in a folder each, so a reader opens its own model's columns only."""
        spark = self.raw.sparkSession
        folder = run_folder(spark, "models")
        latest = silver.latest_routed(self.raw)
        latest.write.partitionBy("event_type").parquet(f"{folder}/silver")
        routed = spark.read.schema(latest.schema).parquet(f"{folder}/silver")
        tables = silver.split_routed(routed)
        if gold:
            built = Models(self.raw, dict(tables))
            for name in GOLD_MODELS:
                getattr(built, name).write.parquet(f"{folder}/{name}")
                tables[name] = spark.read.parquet(f"{folder}/{name}")
        return Models(self.raw, tables)
