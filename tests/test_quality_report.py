"""The declared tests in one pass."""

import re

from cardlake.plans import jobs
from tests.test_plans import plan


def test_every_table_is_read_once(spark, sf0001):
    text = plan(jobs.quality_report(spark, sf0001))
    scans = re.findall(r"^\(\d+\) Scan parquet", text, re.MULTILINE)
    assert len(scans) == 7  # six models and the raw table
