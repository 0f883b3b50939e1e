"""Data checks and models on small hand-made event sets with odd rows."""

import datetime as dt
import json
from decimal import Decimal

from cardlake.plans import gold, silver
from cardlake.plans.models import Models

RAW_DDL = ("event_id string, source string, event_type string, payload string, "
           "inserted_at timestamp, ingested_at timestamp")
T0 = dt.datetime(2026, 3, 2, 12, 0)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


def order(event_id, at, **fields):
    body = {"order_id": "o-" + event_id, "order_ts": "2026-03-02T10:00:00Z", "customer_id": "c", "sku": "s",
            "quantity": 1, "price": {"units": 1999, "scale": 2}, "status": "PAID"}
    body.update(fields)
    return (event_id, "orders-svc", "OrderCreated", json.dumps(body), at, at)


def batch(event_id, units, scale=3, quantity=1000, at=T0):
    body = {"batch_id": "b-" + event_id, "sku": "s", "production_date": "2026-03-02",
            "quantity_produced": quantity, "defect_rate_estimate": {"units": units, "scale": scale}}
    return (event_id, "mfg-svc", "ManufacturingBatch", json.dumps(body), at, at)


def test_latest_copy_wins_and_types_are_separate(spark):
    rows = [order("e1", T0, quantity=1), order("e1", T0 + dt.timedelta(hours=1), quantity=5),
            ("e1", "catalog-svc", "CardCatalogEntryInserted", '{"sku":"s","team_name":"T"}', T0, T0)]
    m = Models(raw(spark, rows))
    assert [r.quantity for r in m.stg_order_created.collect()] == [5]
    assert m.stg_card_catalog_entry_inserted.count() == 1


def test_null_inserted_at_counts_as_latest(spark):
    rows = [order("e1", T0, quantity=1), order("e1", None, quantity=9)]
    assert Models(raw(spark, rows)).stg_order_created.first().quantity == 9


def test_newer_catalog_entry_erases_team(spark):
    rows = [("c1", "catalog-svc", "CardCatalogEntryInserted", '{"sku":"s","team_name":"T"}', T0, T0),
            ("c2", "catalog-svc", "CardCatalogEntryInserted", '{"sku":"s"}', T0 + dt.timedelta(days=1), T0)]
    dim = Models(raw(spark, rows)).dim_card.collect()
    assert len(dim) == 1 and dim[0].team_name is None


def _daily(spark, counts):
    rows = []
    for day, n in counts:
        rows += [(f"{day}-{i}", "s", "X", "{}", dt.datetime(2026, 3, day, 1), None) for i in range(n)]
    return raw(spark, rows)


def test_models_keep_their_published_columns(spark, sf0001):
    from cardlake.plans import jobs
    m = jobs.models(spark, sf0001)
    assert m.stg_order_created.columns == silver.ORDER_COLUMNS
    assert m.fct_orders.columns == gold.FCT_ORDERS_COLUMNS
    assert m.dim_card.columns == gold.DIM_CARD_COLUMNS
    assert dict(m.fct_orders.dtypes)["order_total"] == "decimal(38,9)"


def test_one_pass_silver_equals_per_type_models(spark, odd_dir):
    from cardlake.plans import jobs
    from tests.helpers import normalized
    m = jobs.models(spark, odd_dir)
    together = silver.split_routed(silver.latest_routed(m.raw))
    for name in ("stg_order_created", "stg_card_catalog_entry_inserted", "stg_manufacturing_batch"):
        assert together[name].columns == getattr(m, name).columns
        assert normalized(map(tuple, together[name].collect())) == normalized(map(tuple, getattr(m, name).collect()))
