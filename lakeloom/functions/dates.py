"""Strict date/time parsing and UTC calendar helpers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.missing import col_of

DEFAULT_DATE_FORMATS = ("yyyy-M-d",)

_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|.")
_WIDTH = {"y": None, "M": None, "d": None, "H": None, "h": None, "m": None, "s": None, "S": None}


def format_regex(fmt: str) -> str:
    """A whole-text regex for a datetime pattern: the parser alone accepts too much
    (``yyyy-M-d`` takes a three-digit month), so each value is gated by this first."""
    out = []
    for m in _TOKEN.finditer(fmt):
        tok = m.group(0)
        if tok.startswith("'"):
            out.append(re.escape(tok[1:-1]))
        elif tok[0] in _WIDTH:
            n = len(tok)
            if tok[0] == "y":
                out.append(r"[0-9]{4}" if n in (1, 4) else f"[0-9]{{{n}}}")
            elif tok[0] == "S":
                out.append(f"[0-9]{{{n}}}")
            else:
                out.append(r"[0-9]{1,2}" if n == 1 else f"[0-9]{{{n}}}")
        elif tok[0].isalpha():
            out.append(r"\S+")
        else:
            out.append(re.escape(tok))
    return r"\A" + "".join(out) + r"\z"


def parse_local_timestamp(c: str | Column, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Text to ``timestamp_ntz`` by the first format whose whole pattern matches and that
    names a real calendar date; anything else is null. The session zone has no part in it."""
    c = col_of(c)
    parsed = [utc_wall_clock(parse_utc_instant(c, f)) for f in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_utc_instant(c: str | Column, fmt: str) -> Column:
    """Wall-clock text read as a UTC instant (``timestamp``), whatever the session zone."""
    c = col_of(c)
    return F.when(
        c.rlike(format_regex(fmt)),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(fmt + "X")),
    )


def utc_wall_clock(ts: str | Column) -> Column:
    """An instant as ``timestamp_ntz`` in UTC, independent of the session zone."""
    seconds = F.unix_micros(col_of(ts)).cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(6,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """``yyyy-MM`` of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour(ts: str | Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(col_of(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    )


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyymmdd."""
    return F.date_format(col_of(d), "yyyyMMdd").cast("int")


# Bounds of epoch seconds that render as years 1 to 9999.
EPOCH_MIN = -62135596800
EPOCH_MAX = 253402300799


def epoch_to_local(seconds: str | Column, zone: str = "UTC") -> Column:
    """Epoch seconds to the ``timestamp_ntz`` wall clock in ``zone``; null out of range."""
    s = col_of(seconds)
    utc_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=s)
    local = utc_wall if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.when(s.between(EPOCH_MIN, EPOCH_MAX), local)
