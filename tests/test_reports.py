"""Reports on small hand-built rows, checked against plain-Python statements
of what they compute, including boundary times and odd rows."""

import datetime as dt
from decimal import Decimal

from cardlake.plans import reports

T = dt.datetime


def _brute_repeat_rate(rows, days=30):
    first = {}
    for customer, ts in rows:
        if customer is not None and ts is not None:
            first[customer] = min(ts, first.get(customer, ts))
    repeated = {c: any(cu == c and ts is not None and f < ts <= f + dt.timedelta(days=days)
                       for cu, ts in rows) for c, f in first.items()}
    cohorts = {}
    for c, f in first.items():
        week = (f - dt.timedelta(days=f.weekday())).date()
        n, r = cohorts.get(week, (0, 0))
        cohorts[week] = (n + 1, r + int(repeated[c]))
    return {w: (n, r, r / n) for w, (n, r) in cohorts.items()}


def test_customer_repeat_rate_boundaries(spark):
    rows = [
        ("a", T(2024, 1, 1, 10)), ("a", T(2024, 1, 31, 10)),                 # exactly 30 days later: repeats
        ("b", T(2024, 1, 1, 10)), ("b", T(2024, 1, 31, 10, 0, 1)),           # one second too late
        ("c", T(2024, 1, 2, 23, 59)), ("c", T(2024, 1, 2, 23, 59)),          # same instant twice: no repeat
        ("d", T(2024, 1, 3, 8)), ("d", T(2024, 1, 3, 9)),                    # same day, later: repeats
        ("e", T(2024, 1, 5, 23, 30)), ("e", T(2024, 1, 6, 0, 10)),           # across midnight: repeats
        ("f", T(2024, 1, 9, 12)), ("f", T(2024, 3, 1)), ("f", T(2024, 1, 9, 13)),
        ("g", T(2024, 1, 10, 12)),                                             # one order only
        ("h", None), (None, T(2024, 1, 1)),                                   # unplaceable rows
    ] + [("hot", T(2024, 1, 8) + dt.timedelta(hours=h)) for h in range(0, 24 * 60, 7)]
    orders = spark.createDataFrame(rows, "customer_id string, order_ts timestamp")
    got = {r["cohort_week"]: (r["customers"], r["repeat_customers"], r["repeat_rate"])
           for r in reports.customer_repeat_rate(orders).collect()}
    assert got == _brute_repeat_rate(rows)


def test_sku_inventory_position(spark):
    orders = spark.createDataFrame([
        ("o1", 1, "s1", T(2024, 1, 1, 5), 5, "CREATED"),     # updated later: counts once, with 2 units
        ("o1", 2, "s1", T(2024, 1, 1, 5), 2, "PAID"),
        ("o2", 1, "s1", T(2024, 1, 1, 23), 1, None),
        ("o3", 1, "s1", T(2024, 1, 3, 1), 4, "CREATED"),     # cancelled later: ships nothing
        ("o3", 2, "s1", T(2024, 1, 3, 1), 4, "CANCELLED"),
        ("o4", 1, "s1", T(2024, 1, 3, 2), 3, "SHIPPED"),
        ("o5", 1, "s1", T(2024, 1, 4, 0), None, "CREATED"),  # no quantity: a day with no units
        ("o6", 1, None, T(2024, 1, 1), 9, "PAID"),           # no SKU: left out
        ("o7", 1, "s2", None, 9, "PAID"),                    # no time: left out
        ("o8", 1, "s2", T(2024, 1, 2), 1, "PAID"),
    ], "order_id string, version int, sku string, order_ts timestamp, quantity int, status string")
    orders = orders.selectExpr("*", "concat(order_id, version) event_id",
                               "timestamp'2024-02-01' + make_interval(0, 0, 0, version) inserted_at")
    batches = spark.createDataFrame([
        ("s1", dt.date(2024, 1, 1), Decimal("5.5")),
        ("s1", dt.date(2024, 1, 2), Decimal("1.25")),
        ("s1", dt.date(2024, 1, 2), None),
        ("s3", dt.date(2024, 1, 2), Decimal("7")),
        ("s3", None, Decimal("100")),
    ], "sku string, production_date date, estimated_good_units decimal(38,9)")
    got = sorted((r["sku"], r["day"], r["good_units"], r["units_ordered"], r["position"])
                 for r in reports.sku_inventory_position(orders, batches).collect())
    d = dt.date
    assert got == [
        ("s1", d(2024, 1, 1), Decimal("5.5"), 3, Decimal("2.5")),
        ("s1", d(2024, 1, 2), Decimal("1.25"), 0, Decimal("3.75")),
        ("s1", d(2024, 1, 3), Decimal("0"), 3, Decimal("0.75")),
        ("s1", d(2024, 1, 4), Decimal("0"), 0, Decimal("0.75")),
        ("s2", d(2024, 1, 2), Decimal("0"), 1, Decimal("-1")),
        ("s3", d(2024, 1, 2), Decimal("7"), 0, Decimal("7")),
    ]


def test_card_history_chains_versions_across_days(spark):
    from cardlake.plans import gold
    base = T(2024, 1, 1, 22)
    times = [base + dt.timedelta(hours=h) for h in (0, 1, 1.5, 3, 30, 30.5, 100)]
    rows = [(f"e{i}", "hot", ts, f"v{i}") for i, ts in enumerate(times)]
    rows += [("x1", "hot", times[3], "tie-low"), ("zz", "hot", times[3], "tie-high")]   # same instant: one version
    rows += [("c1", "cold", T(2024, 2, 1), "only"), ("n1", None, T(2024, 2, 1), "no sku"),
             ("n2", "cold", None, "no time")]
    catalog = spark.createDataFrame(
        [(e, s, ts, name, None, None, None, None, None) for e, s, ts, name in rows],
        "event_id string, sku string, inserted_at timestamp, card_name string, sport string, "
        "player_name string, team_name string, parallel string, print_run bigint")
    got = sorted((r["sku"], r["valid_from"], r["valid_to"], r["is_current"], r["card_name"])
                 for r in gold.dim_card_history(catalog).collect())
    expected = []
    for sku in ("cold", "hot"):
        chosen = {}
        for e, s, ts, name in rows:
            if s == sku and ts is not None and (ts not in chosen or e > chosen[ts][0]):
                chosen[ts] = (e, name)
        starts = sorted(chosen)
        for i, ts in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else None
            expected.append((sku, ts, end, end is None, chosen[ts][1]))
    assert got == sorted(expected)
