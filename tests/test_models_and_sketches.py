"""Predictions judged on held-out rows, sketches against exact answers."""

import datetime as dt
import math
import os

import pytest

from pyspark.sql import functions as F

from cardlake.plans.models import Models
from cardlake.plans import forecasting, jobs


def test_defect_prediction_beats_sku_mean(spark, sf001):
    batches = jobs.models(spark, sf001).stg_manufacturing_batch.where(F.col("production_date").isNotNull())
    cutoff = batches.agg(F.date_sub(F.max("production_date"), 14)).first()[0]
    rate = F.col("defect_rate_estimate").cast("double")
    train = batches.where((F.col("production_date") < F.lit(cutoff)) & rate.between(0, 1))
    held = batches.where((F.col("production_date") >= F.lit(cutoff)) & rate.between(0, 1))
    overall = train.agg(F.avg(rate)).first()[0]
    sku_mean = train.groupBy("sku").agg(F.avg(rate).alias("m"))
    base = held.join(sku_mean, "sku", "left").select(F.abs(rate - F.coalesce("m", F.lit(overall))).alias("e"))
    preds = forecasting.defect_rate_prediction(batches)
    assert preds.count() == batches.where(F.col("production_date") >= F.lit(cutoff)).count()
    assert preds.where((F.col("predicted_rate") < 0) | (F.col("predicted_rate") > 1)).count() == 0
    ours = held.join(preds.select("event_id", "predicted_rate"), "event_id").select(
        F.abs(rate - F.col("predicted_rate")).alias("e"))
    assert ours.agg(F.avg("e")).first()[0] <= base.agg(F.avg("e")).first()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_flat_forecast(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    m = jobs.models(spark, sf001)
    orders = m.fct_orders.where(F.col("order_ts").isNotNull())
    last = orders.agg(F.to_date(F.max("order_ts"))).first()[0]
    split = F.date_sub(F.lit(last), 14)
    history = orders.where(F.to_date("order_ts") <= split)
    actual = forecasting.daily_units_by_sport(orders, m.dim_card).where(F.col("order_date") > split)
    forecast = forecasting.demand_forecast(history, m.dim_card, horizon_days=14)
    days = history.agg(F.datediff(F.max(F.to_date("order_ts")), F.min(F.to_date("order_ts"))) + 1).first()[0]
    flat = (forecasting.daily_units_by_sport(history, m.dim_card).groupBy("sport")
            .agg((F.sum("units") / F.lit(days)).alias("flat")))
    forecast = forecast.withColumnRenamed("forecast_date", "order_date")
    actual = (forecast.select("sport", "order_date").join(actual, ["sport", "order_date"], "left")
              .withColumn("units", F.coalesce("units", F.lit(0))))
    joined = actual.join(forecast, ["sport", "order_date"]).join(flat, "sport")
    errors = joined.agg(F.avg(F.abs(F.col("units") - F.col("forecast_units"))).alias("ours"),
                        F.avg(F.abs(F.col("units") - F.col("flat"))).alias("flat")).first()
    assert errors.ours <= errors.flat


def test_statistical_anomalies_flag_large_deviations(spark, sf001):
    m = jobs.models(spark, sf001)
    scored = forecasting.statistical_anomalies(m.raw, m.fct_orders, m.fct_batch_performance).collect()
    assert {r.metric for r in scored} == {"event_volume", "revenue", "defect_rate"}
    for r in scored:
        if r.is_anomaly:
            assert abs(r.z_score) > 3


def test_statistical_anomalies_find_a_planted_spike(spark):
    """Forty quiet days of about 20 events, then one day with 400."""
    m = spark.sql("""
        SELECT concat(d, '-', i) AS event_id, 'orders-svc' AS source, 'Other' AS event_type, '{}' AS payload,
               timestamp'2024-01-01' + make_interval(0, 0, 0, d) AS inserted_at,
               timestamp'2024-01-01' + make_interval(0, 0, 0, d) AS ingested_at
        FROM (SELECT explode(sequence(0, 40)) AS d) LATERAL VIEW explode(sequence(1, if(d = 40, 400, 18 + d % 5))) e AS i
        """)
    built = Models(m)
    flagged = [r for r in forecasting.statistical_anomalies(m, built.fct_orders, built.fct_batch_performance).collect()
               if r.metric == "event_volume" and r.is_anomaly]
    assert [r.day for r in flagged] == [dt.date(2024, 2, 10)]


def test_approx_duration_percentiles_lie_between_exact_ranks(spark, sf001):
    rows = jobs.table(spark, sf001, "lambda_metrics").dropDuplicates(["request_id"]).where("duration_ms is not null")
    durations = {}
    for r in rows.select("function_name", F.to_date("ts").alias("day"), "duration_ms").collect():
        durations.setdefault((r.function_name, r.day), []).append(r.duration_ms)
    got = jobs.approx_duration_percentiles(spark, sf001).collect()
    assert len(got) == len(durations)
    for r in got:
        own = sorted(durations[r.function_name, r.day])
        for share, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            rank = share * len(own)
            assert own[max(0, int(rank * 0.99) - 2)] <= value <= own[min(len(own) - 1, int(rank * 1.01) + 1)]


def _rank_ok(values, value, q):
    values = sorted(values)
    positions = [i for i, v in enumerate(values) if v == value]
    if not positions:
        return False
    n = len(values)
    return any(abs((i + 1) / n - q) <= 0.01 or abs(i / n - q) <= 0.01 for i in positions) or \
        (positions[0] / n <= q <= (positions[-1] + 1) / n)


def test_demand_forecast_per_sku(spark, sf001):
    m = jobs.models(spark, sf001)
    forecast = forecasting.demand_forecast(m.fct_orders, m.dim_card, horizon_days=7, by="sku")
    assert forecast.columns == ["sku", "forecast_date", "forecast_units", "method"]
    skus = m.fct_orders.where(F.col("order_ts").isNotNull()).select("sku").distinct().count()
    assert forecast.count() == 7 * skus
    assert forecast.where(F.col("forecast_units") < 0).count() == 0
