"""Predictions and statistical monitoring over the gold tables.

* ``defect_rate_prediction``: each recent batch's defect rate from earlier
  batches.  Absolute error is minimised by a median, not a mean, and one SKU
  rarely has enough history, so the prediction is the SKU's median rate
  shrunk towards its card category's median (the category is the SKU's
  leading code, e.g. ``CRD-BSK``), falling back to the overall median.
* ``demand_forecast``: daily units per sport for the coming weeks; per
  sport the long-run mean, the recent level or the recent level times a
  weekday index (daily volume has a weekly cycle), chosen by backtest.
* ``statistical_anomalies``: z-scores of daily event volume, revenue and
  mean defect rate against the mean and standard deviation of the previous
  observed days, instead of a fixed fifty-percent rule.

All of it is grouped aggregation and windows over per-day or per-SKU
summaries; nothing gathers raw rows in one task.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.times import utc_date
from cardlake.session import checkpoint_root

SHRINKAGE = 50
METHODS = ["history", "level", "seasonal"]
SERIES = "series"
# A method replaces the long-run mean only when its backtest error is this
# much lower, so noise in a short backtest does not pick a worse method.
SWITCH_MARGIN = 0.10
MEDIAN_ACCURACY = 10000


def sku_category(sku):
    """The leading code of a SKU (``CRD-BSK`` of ``CRD-BSK-000000038``)."""
    return F.nullif(F.regexp_extract(sku, r"^([^-]+-[^-]+)-", 1), F.lit(""))


def defect_rate_prediction(batches_silver: DataFrame, cutoff=None, shrinkage: int = SHRINKAGE) -> DataFrame:
    """Predicted defect rate of every batch produced on or after ``cutoff``
    (default: 14 days before the latest production date), learned only from
    batches before it with a rate in [0, 1]."""
    checkpoint_root(batches_silver.sparkSession)
    # Read by every branch below (cutoff, medians, targets): computed once.
    dated = batches_silver.where(F.col("production_date").isNotNull()).select(
        "event_id", "batch_id", "sku", "production_date", "defect_rate_estimate").checkpoint()
    if cutoff is None:
        bound = dated.agg(F.date_sub(F.max("production_date"), 14)).scalar()
    else:
        bound = F.lit(cutoff).cast("date")
    flagged = dated.withColumn("cutoff", bound)
    rate = F.col("defect_rate_estimate").cast("double")
    training = flagged.where((F.col("production_date") < F.col("cutoff")) & rate.between(0, 1)) \
        .withColumn("rate", rate).withColumn("category", sku_category(F.col("sku")))
    median = F.percentile_approx("rate", 0.5, MEDIAN_ACCURACY)
    overall = training.agg(median).scalar()
    by_category = training.groupBy("category").agg(median.alias("category_median"))
    by_sku = training.groupBy("sku").agg(median.alias("sku_median"), F.count(F.lit(1)).alias("sku_rows"))
    targets = (flagged.where(F.col("production_date") >= F.col("cutoff"))
               .withColumn("category", sku_category(F.col("sku"))))
    joined = (targets.join(by_sku, on="sku", how="left")
              .join(by_category, on="category", how="left")
              .withColumn("overall_median", overall))
    prior = F.coalesce(F.col("category_median"), F.col("overall_median"))
    weight = F.coalesce(F.col("sku_rows"), F.lit(0)).cast("double")
    blended = F.when(F.col("sku_median").isNull(), prior).otherwise(
        (weight * F.col("sku_median") + F.lit(float(shrinkage)) * prior) / (weight + F.lit(float(shrinkage))))
    clipped = F.least(F.greatest(F.coalesce(blended, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    return joined.select("event_id", "batch_id", "sku", clipped.alias("predicted_rate"))


def daily_units(orders: DataFrame, dim: DataFrame, by: str = "sport") -> DataFrame:
    """Units ordered per UTC day and ``by`` (``sku`` or a card attribute such
    as ``sport``); orders are aggregated per SKU and day before any dimension
    join."""
    per_sku_day = (orders.where(F.col("order_ts").isNotNull())
                   .groupBy("sku", utc_date(F.col("order_ts")).alias("order_date"))
                   .agg(F.sum("quantity").alias("units")))
    if by == "sku":
        return per_sku_day.withColumn("units", F.col("units").cast("bigint"))
    cards = dim.where(F.col("sku").isNotNull()).select("sku", by)
    return (per_sku_day.join(cards, "sku", "left").groupBy(by, "order_date")
            .agg(F.sum("units").cast("bigint").alias("units")))


def daily_units_by_sport(orders: DataFrame, dim: DataFrame) -> DataFrame:
    return daily_units(orders, dim, "sport")


def _calendar(daily: DataFrame, first, last) -> DataFrame:
    """The days from ``first`` to ``last`` (one row per calendar day)."""
    return (daily.agg(F.min("order_date").alias("d")).select(F.explode(F.sequence(first, last)).alias("day"))
            .withColumn("weekday", F.dayofweek("day")))


def _method_forecasts(daily: DataFrame, first, last, horizon_days: int, weeks: int) -> DataFrame:
    """The candidate forecasts per series and day after ``last``, fitted on
    days from ``first`` (the first order day of the table) up to ``last``
    (a day without orders counts as zero):

    * ``history``: the mean daily units over all history;
    * ``level``: the mean daily units of the last ``weeks`` weeks;
    * ``seasonal``: that level times the series' weekday index over all
      history (mean units on that weekday over mean units per day).
    """
    history = daily.where(F.col("order_date") <= F.lit(last))
    days = _calendar(history, F.lit(first), F.lit(last))
    day_count = (last - first).days + 1 if first is not None and first <= last else 0
    weekday_days = days.groupBy("weekday").agg(F.count(F.lit(1)).alias("weekday_days"))
    recent_from = F.date_sub(F.lit(last), 7 * weeks)
    totals = history.groupBy(SERIES).agg(
        F.sum("units").alias("total"),
        F.sum(F.when(F.col("order_date") > recent_from, F.col("units"))).alias("recent"))
    by_weekday = (history.groupBy(SERIES, F.dayofweek("order_date").alias("weekday"))
                  .agg(F.sum("units").alias("weekday_units")))
    future = F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon_days))
    horizon = (totals.select("*", F.explode(future).alias("forecast_date"))
               .withColumn("weekday", F.dayofweek("forecast_date"))
               .join(weekday_days, "weekday"))
    level = F.coalesce(F.col("recent"), F.lit(0)) / F.lit(7.0 * weeks)
    index = F.try_divide(F.coalesce(F.col("weekday_units"), F.lit(0)) / F.col("weekday_days"),
                         F.col("total") / day_count)
    joined = _join_null_safe(horizon, by_weekday, [SERIES, "weekday"], "left")
    overall = F.col("total") / day_count
    return joined.select(SERIES, "forecast_date", level.alias("level"), overall.alias("history"),
                         (level * F.coalesce(index, F.lit(1.0))).alias("seasonal"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as a value (a NULL series is a group)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def demand_forecast(orders: DataFrame, dim: DataFrame, horizon_days: int = 14,
                    weeks: int = 4, folds: int = 3, by: str = "sport") -> DataFrame:
    """Forecast daily units per sport (or per ``by``: ``sku`` or another card
    attribute) for ``horizon_days`` after the last order day.

    Three methods are fitted (see ``_method_forecasts``).  Each sport keeps
    the long-run mean unless another method's mean absolute error is lower
    by ``SWITCH_MARGIN`` over ``folds`` rolling backtests, each fitted on the
    history before a ``horizon_days`` window and scored on that window.
    Sparse sports keep the steady long-run mean; busy ones with a weekly
    cycle get the seasonal forecast.  Output: ``sport, forecast_date,
    forecast_units, method`` (with ``by`` in place of ``sport``).
    """
    checkpoint_root(orders.sparkSession)
    # One row per series and day: small next to the orders, and read by every
    # backtest, so it is computed once and written to the checkpoint folder.
    daily = daily_units(orders, dim, by).withColumnRenamed(by, SERIES).checkpoint()
    first, last = daily.agg(F.min("order_date"), F.max("order_date")).first()
    if last is None:
        last = first = datetime.date(1970, 1, 1)
    actual = daily.select(SERIES, F.col("order_date").alias("forecast_date"), "units")
    trials = []
    for fold in range(1, folds + 1):
        end = last - datetime.timedelta(days=horizon_days * fold)
        fitted = daily.where(F.col("order_date") <= F.lit(end))
        trial = _method_forecasts(fitted, first, end, horizon_days, weeks)
        trials.append(_join_null_safe(trial, actual, [SERIES, "forecast_date"], "left"))
    scored = (reduce(DataFrame.unionByName, trials)
              .withColumn("units", F.coalesce("units", F.lit(0)))
              .groupBy(SERIES).agg(*[F.avg(F.abs(F.col("units") - F.col(m))).alias(m) for m in METHODS]))
    rivals = F.least(*[F.col(m) for m in METHODS[1:]])
    pick = F.when(~(rivals < F.col("history") * F.lit(1.0 - SWITCH_MARGIN)), "history")
    for m in METHODS[1:]:
        pick = pick.when(F.col(m) == rivals, m)
    choice = scored.select(SERIES, pick.alias("method"))
    final = _method_forecasts(daily, first, last, horizon_days, weeks)
    chosen = _join_null_safe(final, choice, [SERIES], "left").withColumn(
        "method", F.coalesce("method", F.lit("history")))
    value = F.when(F.col("method") == "seasonal", F.col("seasonal")).when(
        F.col("method") == "level", F.col("level")).otherwise(F.col("history"))
    return chosen.select(F.col(SERIES).alias(by), "forecast_date", value.alias("forecast_units"), "method")


def _zscores(series: DataFrame, metric: str, lookback: int, min_history: int, threshold: float) -> DataFrame:
    """Score a daily series (one row per observed day, so the unpartitioned
    window holds one row per day whatever the event volume)."""
    window = Window.orderBy("day").rowsBetween(-lookback, -1)
    scored = (series.withColumn("baseline", F.avg("value").over(window))
              .withColumn("spread", F.stddev_samp("value").over(window))
              .withColumn("history", F.count("value").over(window)))
    z = F.try_divide(F.col("value") - F.col("baseline"), F.nullif(F.col("spread"), F.lit(0.0)))
    return scored.select(F.lit(metric).alias("metric"), "day", "value", "baseline", "spread",
                         z.alias("z_score"),
                         F.coalesce((F.col("history") >= min_history) & (F.abs(z) > threshold),
                                    F.lit(False)).alias("is_anomaly"))


def statistical_anomalies(raw: DataFrame, orders: DataFrame, batches: DataFrame, lookback: int = 28,
                          min_history: int = 7, threshold: float = 3.0) -> DataFrame:
    """Daily event volume, revenue and mean defect rate scored against the
    previous ``lookback`` observed days; flagged beyond ``threshold`` standard
    deviations once ``min_history`` days exist."""
    volume = (raw.where(F.col("inserted_at").isNotNull())
              .groupBy(utc_date(F.col("inserted_at")).alias("day"))
              .agg(F.count(F.lit(1)).cast("double").alias("value")))
    revenue = (orders.where(F.col("order_ts").isNotNull())
               .groupBy(utc_date(F.col("order_ts")).alias("day"))
               .agg(F.sum("order_total").cast("double").alias("value")))
    defects = (batches.where(F.col("production_date").isNotNull())
               .groupBy(F.col("production_date").alias("day"))
               .agg(F.avg("defect_rate_estimate").cast("double").alias("value")))
    scored = [_zscores(s, m, lookback, min_history, threshold)
              for s, m in ((volume, "event_volume"), (revenue, "revenue"), (defects, "defect_rate"))]
    return reduce(DataFrame.unionByName, scored)
