"""Declarative data checks.  Each check returns the offending rows or their
counts as a DataFrame; an empty result (or a zero count) passes.

Row-level checks over one table are folded into a single aggregation with
``count_if`` so a table is scanned once however many columns are tested.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``model, column_name, null_rows``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.lit(model).alias("model"),
                         F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)"))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def unaccepted_values(df: DataFrame, column: str, accepted: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted``, with row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))


def below_zero(column: Column) -> Column:
    """Row predicate: the value is below zero (zero and NULL pass)."""
    return column < 0


def outside_range(column: Column, low, high) -> Column:
    """Row predicate: outside the closed range (bounds and NULL pass)."""
    return (column < low) | (column > high)


def rows_missing_parent(child: DataFrame, column: str, parent: DataFrame, field: str,
                        count_null_keys: bool = False) -> DataFrame:
    """Child key values absent from ``parent.field`` with their row counts.

    Child rows are first counted per key, so the anti join compares one row
    per key however skewed the child is.  NULL child keys are reported only
    when ``count_null_keys`` is set (they never match a parent).
    """
    per_key = child.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    if not count_null_keys:
        per_key = per_key.where(F.col(column).isNotNull())
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias(column)).distinct()
    return per_key.join(keys, on=column, how="left_anti")
