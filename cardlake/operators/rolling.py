"""Trailing averages over observed rows and the fixed-threshold deviation test.

The lookback counts *rows* (observed days), not calendar days: a day with no
events has no row, is never flagged, and does not shorten the lookback.  The
window is ``rowsBetween(-n, -1)``: the current row is excluded, the first row
has no mean, and early rows average over fewer rows.

These windows run over already-aggregated series (one row per day, or per
key and day), so an unpartitioned window holds one row per day and a
partitioned one a handful of rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_mean(value: str, order: Column, partition: Sequence[str] = (), lookback: int = 7) -> Column:
    """Mean of ``value`` over the ``lookback`` preceding rows, current row excluded."""
    window = Window.orderBy(order).rowsBetween(-lookback, -1)
    if partition:
        window = Window.partitionBy(*partition).orderBy(order).rowsBetween(-lookback, -1)
    return F.avg(F.col(value).cast("double")).over(window)


def deviates(value: Column, mean: Column, threshold: float) -> Column:
    """True when ``mean > 0`` and ``|value - mean| / mean > threshold``."""
    ratio = F.try_divide(F.abs(value.cast("double") - mean), mean)
    return (mean > 0) & (ratio > F.lit(threshold))


def deviation_anomalies(series: DataFrame, value: str, order: Column, *,
                        partition: Sequence[str] = (), lookback: int = 7,
                        threshold: float = 0.5, mean_name: str = "rolling_avg") -> DataFrame:
    """Rows of ``series`` whose ``value`` deviates from its trailing mean."""
    with_mean = series.withColumn(mean_name, trailing_mean(value, order, partition, lookback))
    return with_mean.where(deviates(F.col(value), F.col(mean_name), threshold))
