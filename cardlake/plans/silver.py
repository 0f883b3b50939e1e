"""Silver: one typed, deduplicated table per routed event type.

Each model keeps raw rows of exactly one event type, reads the payload fields
it needs as text, converts them without ever failing the job (a value that
does not convert becomes NULL), and keeps the latest copy of every event id.

Fields are extracted *before* the dedupe shuffle and the payload itself is
dropped, so only the typed columns and a 32-character payload digest cross
the network.  The digest, together with ``ingested_at`` and ``source``,
breaks ties between copies with the same ``inserted_at`` deterministically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.json_fields import object_fields
from cardlake.functions.numeric import scaled_decimal, to_rounded_long
from cardlake.functions.times import parse_date, parse_zoned_instant
from cardlake.operators.dedupe import latest_per_key

# Event types routed to a silver model; matching is exact.
ORDER_CREATED = "OrderCreated"
CARD_CATALOG_ENTRY_INSERTED = "CardCatalogEntryInserted"
MANUFACTURING_BATCH = "ManufacturingBatch"
ROUTED_TYPES = (ORDER_CREATED, CARD_CATALOG_ENTRY_INSERTED, MANUFACTURING_BATCH)

ENVELOPE = ["event_id", "source", "event_type", "inserted_at"]
DIGEST = "payload_digest"
TIEBREAK = ["ingested_at", DIGEST, "source"]

ORDER_COLUMNS = ENVELOPE + ["order_id", "order_ts", "customer_id", "sku", "quantity",
                            "price_units", "price_scale", "price_amount", "status"]
CATALOG_COLUMNS = ENVELOPE + ["sku", "card_name", "sport", "player_name", "team_name",
                              "parallel", "print_run"]
BATCH_COLUMNS = ENVELOPE + ["batch_id", "sku", "production_date", "quantity_produced",
                            "defect_rate_units", "defect_rate_scale", "defect_rate_estimate"]
DEDUPE_COLUMNS = ["event_type", "event_id", "source", "payload", "inserted_at", "ingested_at"]


def with_landing_time(raw: DataFrame) -> DataFrame:
    """Raw events with ``ingested_at``; the five-column raw table has none, and
    it only breaks ties, so it is NULL there."""
    if "ingested_at" in raw.columns:
        return raw
    return raw.withColumn("ingested_at", F.lit(None).cast("timestamp"))


def dedupe_events(raw: DataFrame) -> DataFrame:
    """Latest copy of every (event_type, event_id); NULLs form their own groups."""
    keyed = with_landing_time(raw).select(*DEDUPE_COLUMNS, F.md5("payload").alias(DIGEST))
    latest = latest_per_key(keyed, ["event_type", "event_id"], "inserted_at", TIEBREAK)
    return latest.select(*DEDUPE_COLUMNS)


def route_events(raw: DataFrame, event_type: str) -> DataFrame:
    """Raw rows of exactly one event type (case and spelling must match);
    other types stay in raw and reach no model.

    A raw table written by ``cardlake.sources.bronze.write_raw`` carries the
    type again as its ``type`` partition column; filtering that too lets Spark
    skip the other types' folders entirely.
    """
    routed = F.col("event_type") == F.lit(event_type)
    if "type" in raw.columns:
        routed = routed & (F.col("type") == F.lit(event_type))
    return raw.where(routed)


def typed_rows(raw: DataFrame, event_type: str, fields: list[str], convert) -> DataFrame:
    """Rows of one type with the payload parsed once and converted; every copy
    is kept, with ``ingested_at`` and the payload digest for ranking."""
    rows = with_landing_time(route_events(raw, event_type))
    parsed = rows.select(*ENVELOPE, "ingested_at", F.md5("payload").alias(DIGEST),
                         object_fields(F.col("payload"), fields).alias("p"))
    fields = convert(F.col("p"))
    return parsed.select(*ENVELOPE, "ingested_at", DIGEST, *[c.alias(n) for n, c in fields.items()])


def latest_copies(typed: DataFrame) -> DataFrame:
    """The latest copy of every event id (rows of one type)."""
    return latest_per_key(typed, ["event_id"], "inserted_at", TIEBREAK)


def _order_fields(p: Column) -> dict[str, Column]:
    price = object_fields(p["price"], ["units", "scale"])
    return {"order_id": p["order_id"], "order_ts": parse_zoned_instant(p["order_ts"]),
            "customer_id": p["customer_id"], "sku": p["sku"],
            "quantity": to_rounded_long(p["quantity"]),
            "price_units": to_rounded_long(price["units"]),
            "price_scale": to_rounded_long(price["scale"]),
            "status": p["status"]}


def typed_orders(raw: DataFrame) -> DataFrame:
    typed = typed_rows(raw, ORDER_CREATED,
                       ["order_id", "order_ts", "customer_id", "sku", "quantity", "price", "status"],
                       _order_fields)
    return typed.withColumn("price_amount", scaled_decimal(F.col("price_units"), F.col("price_scale")))


def stg_order_created(raw: DataFrame) -> DataFrame:
    """Silver orders: latest copy per event id, typed, with an exact price."""
    return latest_copies(typed_orders(raw)).select(*ORDER_COLUMNS)


def _catalog_fields(p: Column) -> dict[str, Column]:
    text = ["sku", "card_name", "sport", "player_name", "team_name", "parallel"]
    return {**{c: p[c] for c in text}, "print_run": to_rounded_long(p["print_run"])}


def typed_catalog(raw: DataFrame) -> DataFrame:
    return typed_rows(raw, CARD_CATALOG_ENTRY_INSERTED,
                      ["sku", "card_name", "sport", "player_name", "team_name", "parallel", "print_run"],
                      _catalog_fields)


def stg_card_catalog_entry_inserted(raw: DataFrame) -> DataFrame:
    """Silver catalog entries: latest copy per event id with card attributes as given."""
    return latest_copies(typed_catalog(raw)).select(*CATALOG_COLUMNS)


def _batch_fields(p: Column) -> dict[str, Column]:
    rate = object_fields(p["defect_rate_estimate"], ["units", "scale"])
    return {"batch_id": p["batch_id"], "sku": p["sku"],
            "production_date": parse_date(p["production_date"]),
            "quantity_produced": to_rounded_long(p["quantity_produced"]),
            "defect_rate_units": to_rounded_long(rate["units"]),
            "defect_rate_scale": to_rounded_long(rate["scale"])}


def typed_batches(raw: DataFrame) -> DataFrame:
    typed = typed_rows(raw, MANUFACTURING_BATCH,
                       ["batch_id", "sku", "production_date", "quantity_produced", "defect_rate_estimate"],
                       _batch_fields)
    return typed.withColumn("defect_rate_estimate",
                            scaled_decimal(F.col("defect_rate_units"), F.col("defect_rate_scale")))


def stg_manufacturing_batch(raw: DataFrame) -> DataFrame:
    """Silver batches: latest copy per event id with an exact defect rate."""
    return latest_copies(typed_batches(raw)).select(*BATCH_COLUMNS)


# All three models in one pass ------------------------------------------------

SILVER_TYPES = {"stg_order_created": ORDER_CREATED,
                "stg_card_catalog_entry_inserted": CARD_CATALOG_ENTRY_INSERTED,
                "stg_manufacturing_batch": MANUFACTURING_BATCH}
SILVER_COLUMNS = {"stg_order_created": ORDER_COLUMNS,
                  "stg_card_catalog_entry_inserted": CATALOG_COLUMNS,
                  "stg_manufacturing_batch": BATCH_COLUMNS}
ROUTED_FIELDS = ["order_id", "order_ts", "customer_id", "sku", "quantity", "price", "status", "card_name",
                 "sport", "player_name", "team_name", "parallel", "print_run", "batch_id", "production_date",
                 "quantity_produced", "defect_rate_estimate"]


def _routed_fields(p: Column) -> list[Column]:
    columns = {**_order_fields(p), **_catalog_fields(p), **_batch_fields(p)}
    return [c.alias(n) for n, c in columns.items()]


def latest_routed(raw: DataFrame) -> DataFrame:
    """The latest copy of every routed event, all three types together: one
    scan of raw, one payload parse per row and one shuffle on (event_type,
    event_id), which is the same grouping as three per-type dedupes."""
    routed = F.col("event_type").isin(*ROUTED_TYPES)
    if "type" in raw.columns:
        routed = routed & F.col("type").isin(*ROUTED_TYPES)
    rows = with_landing_time(raw.where(routed))
    parsed = rows.select(*ENVELOPE, "ingested_at", F.md5("payload").alias(DIGEST),
                         object_fields(F.col("payload"), ROUTED_FIELDS).alias("p"))
    typed = parsed.select(*ENVELOPE, "ingested_at", DIGEST, *_routed_fields(F.col("p")))
    latest = latest_per_key(typed, ["event_type", "event_id"], "inserted_at", TIEBREAK)
    return (latest
            .withColumn("price_amount", scaled_decimal(F.col("price_units"), F.col("price_scale")))
            .withColumn("defect_rate_estimate",
                        scaled_decimal(F.col("defect_rate_units"), F.col("defect_rate_scale"))))


def split_routed(latest: DataFrame) -> dict[str, DataFrame]:
    """The three silver models from ``latest_routed`` (ideally materialised)."""
    return {name: latest.where(F.col("event_type") == F.lit(event_type)).select(*SILVER_COLUMNS[name])
            for name, event_type in SILVER_TYPES.items()}


# Reference SQL (DuckDB) stating what each silver model returns over a view
# named raw_events.  Used by the tests as an independent statement of the rules.
_LATEST_FIRST_SQL = ("inserted_at DESC NULLS FIRST, ingested_at DESC NULLS LAST, "
                     "md5(payload) DESC NULLS LAST, source DESC NULLS LAST")
_TS_SQL = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$"


def text_sql(path: str) -> str:
    return f"CASE WHEN json_valid(payload) THEN json_extract_string(payload, '{path}') END"


def long_sql(path: str) -> str:
    return f"TRY_CAST(ROUND(TRY_CAST({text_sql(path)} AS DECIMAL(38,18)), 0) AS BIGINT)"


def ts_sql(path: str) -> str:
    t = text_sql(path)
    return (f"timezone('UTC', CASE WHEN regexp_matches({t}, '{_TS_SQL}') "
            f"THEN TRY_CAST({t} AS TIMESTAMPTZ) END)")


def amount_sql(units: str, scale: str) -> str:
    return (f"TRY_CAST(CAST({units} AS VARCHAR) || 'E' || CAST(-{scale} AS VARCHAR) "
            f"AS DECIMAL(24,9))")


def _latest_sql(event_type: str, select: str) -> str:
    return f"""(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {_LATEST_FIRST_SQL}) AS rn
  FROM raw_events WHERE event_type = '{event_type}') WHERE rn = 1)"""


STG_ORDER_CREATED_SQL = f"""
SELECT event_id, source, event_type, inserted_at, order_id, order_ts, customer_id, sku,
       quantity, price_units, price_scale,
       {amount_sql('price_units', 'price_scale')} AS price_amount, status
FROM (
  SELECT event_id, source, event_type, timezone('UTC', inserted_at) AS inserted_at,
         {text_sql('$.order_id')} AS order_id, {ts_sql('$.order_ts')} AS order_ts,
         {text_sql('$.customer_id')} AS customer_id, {text_sql('$.sku')} AS sku,
         {long_sql('$.quantity')} AS quantity, {long_sql('$.price.units')} AS price_units,
         {long_sql('$.price.scale')} AS price_scale, {text_sql('$.status')} AS status
  FROM {_latest_sql(ORDER_CREATED, '*')})
"""

STG_CARD_CATALOG_ENTRY_INSERTED_SQL = f"""
SELECT event_id, source, event_type, timezone('UTC', inserted_at) AS inserted_at,
       {text_sql('$.sku')} AS sku, {text_sql('$.card_name')} AS card_name,
       {text_sql('$.sport')} AS sport, {text_sql('$.player_name')} AS player_name,
       {text_sql('$.team_name')} AS team_name, {text_sql('$.parallel')} AS parallel,
       {long_sql('$.print_run')} AS print_run
FROM {_latest_sql(CARD_CATALOG_ENTRY_INSERTED, '*')}
"""

STG_MANUFACTURING_BATCH_SQL = f"""
SELECT event_id, source, event_type, inserted_at, batch_id, sku, production_date,
       quantity_produced, defect_rate_units, defect_rate_scale,
       {amount_sql('defect_rate_units', 'defect_rate_scale')} AS defect_rate_estimate
FROM (
  SELECT event_id, source, event_type, timezone('UTC', inserted_at) AS inserted_at,
         {text_sql('$.batch_id')} AS batch_id, {text_sql('$.sku')} AS sku,
         CASE WHEN regexp_matches({text_sql('$.production_date')}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
              THEN TRY_CAST({text_sql('$.production_date')} AS DATE) END AS production_date,
         {long_sql('$.quantity_produced')} AS quantity_produced,
         {long_sql('$.defect_rate_estimate.units')} AS defect_rate_units,
         {long_sql('$.defect_rate_estimate.scale')} AS defect_rate_scale
  FROM {_latest_sql(MANUFACTURING_BATCH, '*')})
"""

DEDUPE_EVENTS_SQL = f"""
SELECT event_type, event_id, source, payload, timezone('UTC', inserted_at) AS inserted_at,
       timezone('UTC', ingested_at) AS ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_type, event_id
                                   ORDER BY {_LATEST_FIRST_SQL}) AS rn
      FROM raw_events) WHERE rn = 1
"""
