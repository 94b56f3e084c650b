"""Missing-value tokens of landed CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the landing CSV reader treats as a missing value (exact, case-sensitive,
# untrimmed). The empty string is one of them; a lone space is not.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the text is null or one of MISSING_TOKENS; never null itself."""
    c = col_of(c)
    return c.isNull() | F.coalesce(c.isin(*MISSING_TOKENS), F.lit(False))


def null_if_missing(c: str | Column) -> Column:
    """The text itself, or null when it is missing."""
    c = col_of(c)
    return F.when(~is_missing(c), c)
