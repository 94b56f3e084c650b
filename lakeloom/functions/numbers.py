"""Strict numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.missing import col_of

# Whole text: optional sign, digits with an optional point and fraction (or a point and
# fraction), optional exponent. No blanks, separators or currency.
NUMERIC_TEXT = r"\A[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"\A-?[0-9]+\z"


def strict_double(c: str | Column) -> Column:
    """The double value of numeric text; null if the text is not numeric or not finite."""
    c = col_of(c)
    d = c.try_cast("double")
    return F.when(c.rlike(NUMERIC_TEXT) & (F.abs(d) < F.lit(float("inf"))), d)


def is_numeric_text(c: str | Column) -> Column:
    """True when the text parses as a finite number (null text gives false)."""
    return F.coalesce(strict_double(c).isNotNull(), F.lit(False))
