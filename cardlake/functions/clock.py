"""The job clock: an explicit instant when given, else the query's start time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def now_column(now: dt.datetime | str | Column | None = None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, str):
        return F.lit(now).cast("timestamp")
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")
