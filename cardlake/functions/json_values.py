"""Typed access to JSON values through Spark's VARIANT type.

Where a rule depends on the JSON type of a value (``0`` versus ``"0"``,
``false`` versus ``"false"``), the text is parsed into a VARIANT, whose
``schema_of_variant`` tells the type.  Parse only text already known to be
one well-formed JSON value (see ``single_json_value``): the VARIANT parser
tolerates trailing characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel appended after a value to detect trailing content.
_END = "~end-of-value~"
# Parser options that reject JSON extensions (single quotes, NaN, comments).
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowComments": "false", "allowUnquotedFieldNames": "false"}


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value with only white space
    around it (the literal ``null`` included).

    The text is parsed as the first element of ``[text, sentinel]``: trailing
    content or a second value makes the array malformed or moves the
    sentinel.  Lenient parser options are switched off.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit('\n,"' + _END + '"]')), "array<string>",
                          STRICT_JSON)
    return F.coalesce((F.size(wrapped) == 2) & (F.element_at(wrapped, 2) == F.lit(_END)), F.lit(False))


def single_json_value(text: Column) -> Column:
    """A VARIANT of ``text`` when it holds exactly one JSON value other than
    ``null``; NULL otherwise."""
    value = F.when(is_single_json_value(text), F.try_parse_json(text))
    return F.when(variant_type(value) != F.lit("VOID"), value)


def as_object(value: Column) -> Column:
    """The top-level fields of a VARIANT object as a map; NULL for non-objects."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def variant_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def variant_truthy(value: Column) -> Column:
    """A JSON value counts unless it is null, "", 0, false, [] or {}."""
    kind = variant_type(value)
    as_text = F.try_variant_get(value, "$", "string")
    is_number = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    return (F.when(value.isNull() | (kind == "VOID"), F.lit(False))
            .when(kind == "STRING", as_text != F.lit(""))
            .when(kind == "BOOLEAN", as_text == F.lit("true"))
            .when(is_number, F.try_variant_get(value, "$", "double") != F.lit(0.0))
            .when(kind.startswith("ARRAY"), F.to_json(value) != F.lit("[]"))
            .when(kind.startswith("OBJECT"), F.to_json(value) != F.lit("{}"))
            .otherwise(F.lit(True)))


def variant_text(value: Column) -> Column:
    """Strings as their value, every other JSON value as its JSON text."""
    return F.when(variant_type(value) == "STRING", F.try_variant_get(value, "$", "string")) \
        .otherwise(F.to_json(value))
