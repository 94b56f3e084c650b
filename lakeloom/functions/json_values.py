"""Typed access to JSON values held as variants.

Feed payloads are parsed with ``try_parse_json``; each record becomes a
``map<string, variant>`` so that an absent key, a JSON null, a number and a string are all
told apart, which a struct schema cannot do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.missing import col_of
from lakeloom.functions.numbers import INTEGER_TEXT

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def variant_type(v: str | Column) -> Column:
    """Type name of a scalar variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID..."""
    return F.schema_of_variant(col_of(v))


def variant_is_number(v: str | Column) -> Column:
    t = variant_type(v)
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def variant_integer(v: str | Column) -> Column:
    """64-bit integer value of a JSON integer, a JSON number with a fraction (truncated
    toward zero) or text of an optional minus sign and digits; null otherwise."""
    v = col_of(v)
    as_text = F.try_variant_get(v, "$", "string")
    # Whole numbers read the same as text, which is far cheaper than asking for the type.
    return (
        F.when(as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint"))
        .when(variant_is_number(v), F.try_variant_get(v, "$", "bigint"))
    )


def variant_text(v: str | Column) -> Column:
    """A JSON string as is, a number in its decimal form; null for null or absent."""
    return F.try_variant_get(col_of(v), "$", "string")


# Text values that count as false for a station flag.
FALSE_TEXTS = ("0", "0.0", "false", "")


def variant_flag(v: str | Column) -> Column:
    """Flag truth: absent, null, false, a zero number and the texts in FALSE_TEXTS are
    false; true, any other number and any other text are true. Never null."""
    v = col_of(v)
    as_text = F.try_variant_get(v, "$", "string")
    # The usual values are told by their text; only others, such as -0.0, need their type.
    return (
        F.when(as_text.isNull() | as_text.isin(*FALSE_TEXTS), F.lit(False))
        .when(as_text.isin("1", "true"), F.lit(True))
        .when(variant_is_number(v), F.try_variant_get(v, "$", "double") != 0)
        .otherwise(F.lit(True))
    )
