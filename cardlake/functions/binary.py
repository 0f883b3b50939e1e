"""Base64 and UTF-8 handling for message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64 alphabet with optional trailing padding; nothing else, not
# even a line break at the end.
BASE64_PATTERN = r"\A[A-Za-z0-9+/]*={0,2}\z"


def decode_base64(text: Column) -> Column:
    """Bytes of standard base64 text, missing padding accepted; NULL when the
    text has characters outside the alphabet or cannot be decoded."""
    bare = F.rtrim(text, F.lit("="))
    padded = F.concat(bare, F.substring(F.lit("==="), F.lit(1), F.pmod(-F.length(bare), F.lit(4))))
    return F.when(text.rlike(BASE64_PATTERN), F.try_to_binary(padded, F.lit("base64")))


def encode_base64(data: Column) -> Column:
    """Padded standard base64 without line breaks."""
    return F.regexp_replace(F.base64(data), r"[\r\n]", "")


def utf8_text(data: Column) -> Column:
    """The bytes as text when they are valid UTF-8, else NULL."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)
