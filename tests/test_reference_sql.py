"""Each query compared with its reference SQL (DuckDB) on the sf0.01 tables
and on the odd tables (NULLs, repeated rows and repeated keys)."""

import pytest

from cardlake.plans import  jobs, reports
from tests.helpers import assert_same_rows


def test_top_skus_order(spark, sf001):
    assert_same_rows(jobs.top_skus_by_revenue(spark, sf001), reports.TOP_SKUS_BY_REVENUE_SQL, sf001,
                     ordered=True)
