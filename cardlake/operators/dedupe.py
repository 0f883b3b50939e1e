"""Latest row per key.

At-least-once delivery repeats events, and corrections arrive as newer
copies.  ``latest_per_key`` keeps, per key, the row with the greatest
timestamp, a NULL timestamp counting as greatest, with further columns
breaking ties so the choice is deterministic.

Plan shape: ``row_number() == 1`` over a key window is planned by Spark with
a partial ``WindowGroupLimit`` before the shuffle, so each map task forwards
at most one row per key.  A key repeated millions of times therefore reaches
its reducer as one row per map task, which keeps hot keys from overloading a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "__rank"


def latest_order(ts: str, tiebreak: Sequence[str] = ()) -> list[Column]:
    """Sort order that puts the latest row first: timestamp descending with
    NULL first, then the tie-break columns descending with NULL last."""
    return [F.col(ts).desc_nulls_first()] + [F.col(c).desc_nulls_last() for c in tiebreak]


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys`` (NULL keys form one group): the latest by ``ts``."""
    window = Window.partitionBy(*keys).orderBy(*latest_order(ts, tiebreak))
    return (df.withColumn(RANK, F.row_number().over(window))
            .where(F.col(RANK) == 1)
            .drop(RANK))
