"""Column functions on small hand-made rows, including odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardlake.functions.json_values import is_single_json_value, single_json_value, variant_text, variant_truthy
from cardlake.functions.numeric import exact_product, scaled_decimal, to_rounded_long
from cardlake.functions.text import path_segment
from cardlake.functions.times import hour_boundaries_between, parse_date, parse_instant


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_rounded_long(spark):
    values = ["3", "2.5", "-2.5", "2.4999999999", "1,200", "true", " 7 ", "1e3", "{}", None, "99999999999999999999"]
    got = [r[0] for r in one_column(spark, values, "string").select(to_rounded_long(F.col("v"))).collect()]
    assert got == [3, 3, -3, 2, None, None, 7, 1000, None, None, None]


def test_scaled_decimal_is_exact(spark):
    df = spark.createDataFrame([(1999, 2), (35, 3), (5, 0), (7, -2), (1, 12), (None, 2), (3, None)],
                               "units bigint, scale bigint")
    got = [r[0] for r in df.select(scaled_decimal(F.col("units"), F.col("scale"))).collect()]
    assert got == [Decimal("19.99"), Decimal("0.035"), Decimal("5"), Decimal("700"), Decimal("0"), None, None]


def test_exact_product_keeps_nine_places(spark):
    df = spark.createDataFrame([(Decimal("0.035000000"), 1000), (Decimal("19.990000000"), 2),
                                (Decimal("0.123456789"), 10 ** 15), (None, 3), (Decimal("1.5"), None)],
                               "amount decimal(24,9), n bigint")
    got = [r[0] for r in df.select(exact_product(F.col("amount"), F.col("n"))).collect()]
    assert got == [Decimal("35"), Decimal("39.98"), Decimal("123456789000000"), None, None]


def test_instants_and_dates(spark):
    texts = ["2026-03-30T12:08:57.922272-05:00", "2026-03-30T21:22:08+02:00", "2026-03-30T13:00:53.036Z",
             "not a time", "2026-03-30", None]
    got = [r[0] for r in one_column(spark, texts, "string").select(parse_instant(F.col("v"))).collect()]
    assert got[0] == dt.datetime(2026, 3, 30, 17, 8, 57, 922272)
    assert got[1] == dt.datetime(2026, 3, 30, 19, 22, 8)
    assert got[2] == dt.datetime(2026, 3, 30, 13, 0, 53, 36000)
    assert got[3:] == [None, None, None]
    dates = ["2026-04-31", "2026-02-28", "2026-4-3", "2026-03-32", None]
    got = [r[0] for r in one_column(spark, dates, "string").select(parse_date(F.col("v"))).collect()]
    assert got == [None, dt.date(2026, 2, 28), None, None, None]


def test_hour_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 59), dt.datetime(2026, 1, 1, 1, 1)),
                                (dt.datetime(2026, 1, 1, 1, 1), dt.datetime(2026, 1, 1, 0, 59))], "a timestamp, b timestamp")
    got = [r[0] for r in df.select(hour_boundaries_between(F.col("a"), F.col("b"))).collect()]
    assert got == [1, -1]


def test_path_segment(spark):
    values = [" a/b c ", "\tx\n", "", None, "orders-svc"]
    got = [r[0] for r in one_column(spark, values, "string").select(path_segment(F.col("v"))).collect()]
    assert got == ["a_b_c", "x", "unknown", "unknown", "orders-svc"]


def test_single_json_value(spark):
    texts = ['{"a":1}', '{"a":1} x', "null", "  ", "", "[1]", '"s"', "{'a':1}", "NaN", '{"a":1,"a":2}', "1],[2"]
    rows = one_column(spark, texts, "string").select(
        is_single_json_value(F.col("v")).alias("ok"), F.to_json(single_json_value(F.col("v"))).alias("j")).collect()
    assert [r.ok for r in rows] == [True, False, True, False, False, True, True, False, False, True, False]
    assert [r.j for r in rows] == ['{"a":1}', None, None, None, None, "[1]", '"s"', None, None, '{"a":2}', None]


def test_truthiness(spark):
    texts = ['""', "0", "0.0", "false", "null", "[]", "{}", '"0"', '"false"', "1", "[0]", '{"a":null}', "true"]
    df = one_column(spark, texts, "string").select(F.parse_json("v").alias("v"))
    got = [r[0] for r in df.select(variant_truthy(F.col("v"))).collect()]
    assert got == [False, False, False, False, False, False, False, True, True, True, True, True, True]
    text = [r[0] for r in df.select(variant_text(F.col("v"))).collect()]
    assert text[7] == "0" and text[9] == "1" and text[10] == "[0]"
