"""Reading fields out of JSON text columns.

Payloads are schema-on-read: a job names the fields it wants and receives
each one as *text*.  Parsing with ``from_json`` against an all-string schema
reads every wanted field in one pass over the text; a JSON string yields its
unescaped value, any other JSON value (number, boolean, object, array) yields
its JSON text, and a JSON ``null`` or a missing key yields NULL.  Repeated
keys keep the last value.  Text that is not a JSON object yields NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_schema(names: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def object_fields(text: Column, names: Iterable[str]) -> Column:
    """A struct holding the named top-level fields of a JSON object as text."""
    return F.from_json(text, text_schema(names))
