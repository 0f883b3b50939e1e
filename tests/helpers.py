"""Comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the reference SQL give the same rows."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    duck_cols, rows = duck_rows(sql, tables_dir)
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    if ordered:
        left = [tuple(_norm(v) for v in r) for r in spark_rows]
        right = [tuple(_norm(v) for v in r) for r in rows]
        assert left == right
    else:
        left, right = normalized(spark_rows), normalized(rows)
        if left != right:
            only_spark = list((left - right).items())[:5]
            only_duck = list((right - left).items())[:5]
            raise AssertionError(f"rows differ ({sum(left.values())} vs {sum(right.values())});"
                                 f"\nonly in Spark: {only_spark}\nonly in reference: {only_duck}")
    return len(spark_rows)
