"""Numeric conversions with exact decimal arithmetic.

Counts and scales arrive as JSON numbers or numeric strings.  They are read
as decimals first, so ``2.5`` rounds half away from zero to ``3`` (a direct
cast to ``bigint`` would truncate), and anything that is not a number
(``"1,200"``, ``true``, an object) becomes NULL instead of failing the job.

Money and rates arrive as ``{units, scale}`` pairs meaning
``units * 10^-scale``.  They are built as ``decimal(24,9)`` from the decimal
text ``<units>E<-scale>``, which is exact for every scale up to nine; a
floating ``power()`` would turn 1999 at scale 2 into 19.990000000000002.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(24,9)"
TOTAL_TYPE = "decimal(38,9)"


def to_rounded_long(text: Column) -> Column:
    """A number or numeric string, rounded half away from zero, as bigint."""
    return F.round(text.try_cast("decimal(38,18)"), 0).try_cast("bigint")


def scaled_decimal(units: Column, scale: Column) -> Column:
    """``units * 10^-scale`` as an exact ``decimal(24,9)``; NULL if either is NULL
    or the value does not fit."""
    negated = F.when(scale == 0, F.lit("0")).otherwise(
        F.when(F.left(scale.cast("string"), F.lit(1)) == "-", F.substring(scale.cast("string"), 2, 40))
        .otherwise(F.concat(F.lit("-"), scale.cast("string"))))
    text = F.concat(units.cast("string"), F.lit("E"), negated)
    return text.try_cast(AMOUNT_TYPE)


def exact_product(amount: Column, count: Column) -> Column:
    """``amount * count`` for a ``decimal(24,9)`` amount and a bigint count,
    exact, as ``decimal(38,9)``; NULL when an input is NULL or the result
    does not fit.

    Counts below 10^13 take plain decimal arithmetic (``decimal(24,9) *
    decimal(13,0)`` keeps scale 9).  Larger counts multiply the unscaled
    integers and rescale, since Spark would otherwise drop to scale 6.
    """
    small = count.between(-(10 ** 13) + 1, 10 ** 13 - 1)
    fast = amount * count.try_cast("decimal(13,0)")
    unscaled = (amount * F.lit(10 ** 9)).try_cast("decimal(38,0)")
    product = F.try_multiply(unscaled, count.try_cast("decimal(38,0)"))
    slow = F.concat(product.cast("string"), F.lit("E-9")).try_cast(TOTAL_TYPE)
    return F.when(small, fast.cast(TOTAL_TYPE)).otherwise(slow)


def exact_difference(count: Column, amount: Column) -> Column:
    """``count - amount`` for a bigint count and a ``decimal(38,9)`` amount."""
    return F.try_subtract(count.try_cast("decimal(29,0)"), amount).try_cast(TOTAL_TYPE)
