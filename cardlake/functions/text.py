"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_segment(value: Column) -> Column:
    """A value made safe for one folder name.

    Surrounding white space (spaces, tabs, line breaks) is removed, each '/'
    and space becomes '_', and an empty or NULL value becomes 'unknown'.
    """
    stripped = F.regexp_replace(value, r"^\s+|\s+$", "")
    replaced = F.translate(stripped, "/ ", "__")
    return F.coalesce(F.nullif(replaced, F.lit("")), F.lit("unknown"))
