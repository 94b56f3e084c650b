"""Text normalization for contact and catalog matching.

Spark has no Unicode normalization function, so NFC and accent stripping are small
Arrow-batched pandas UDFs; everything else is built-in."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from lakeloom.functions.missing import col_of


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


@pandas_udf(StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """NFD decomposition with combining marks dropped."""

    def one(x):
        if x is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFD", x) if not unicodedata.combining(ch))

    return s.map(one)


def trim_space(c: str | Column) -> Column:
    """Trim all white space (not only blanks) at both ends."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def collapse_space(c: str | Column) -> Column:
    """Inner white-space runs to one blank, ends trimmed."""
    return trim_space(F.regexp_replace(col_of(c), r"\s+", " "))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def normalize_email(c: str | Column) -> Column:
    """NFC, trimmed, lower-case; null if empty."""
    return empty_to_null(F.lower(trim_space(nfc(col_of(c)))))


def normalize_phone(c: str | Column, country_prefix: str = "52", digits: int = 10) -> Column:
    """Digits only; a national number with the country prefix loses it; null unless
    exactly ``digits`` digits remain."""
    d = F.regexp_replace(col_of(c), r"[^0-9]", "")
    n = len(country_prefix) + digits
    d = F.when((F.length(d) == n) & d.startswith(country_prefix), F.substring(d, len(country_prefix) + 1, digits)).otherwise(d)
    return F.when(F.length(d) == digits, d)


def normalize_person_name(c: str | Column) -> Column:
    """``LAST, FIRST`` becomes ``FIRST LAST``; accents removed, lower-case, white space
    collapsed; null if empty."""
    c = col_of(c)
    swapped = F.when(
        c.contains(","),
        F.concat(F.regexp_extract(c, r"(?s)^[^,]*,(.*)$", 1), F.lit(" "), F.substring_index(c, ",", 1)),
    ).otherwise(c)
    return empty_to_null(collapse_space(F.lower(strip_accents(swapped))))


def normalize_label(c: str | Column) -> Column:
    """Catalog text: NFC, trimmed, inner white space collapsed, lower-case; null if empty."""
    return empty_to_null(F.lower(collapse_space(nfc(col_of(c)))))


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(c, 256)
