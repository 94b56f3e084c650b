"""JSON-record export of tables for hand-off to other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def json_records(df: DataFrame, keys: list[str] | None = None, digits: int = 10) -> DataFrame:
    """A ``json`` column with one object per row, keys in column order. Doubles are
    rounded to ``digits`` places, timestamps written as ISO 8601 with milliseconds and
    null values written as null rather than omitted."""
    fields = [
        (F.round(f.name, digits) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)).alias(f.name)
        for f in df.schema.fields
    ]
    js = F.to_json(F.struct(*fields), {
        "ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": ISO_MILLIS, "timestampNTZFormat": ISO_MILLIS,
    })
    keep = [F.col(k) for k in (keys or [])]
    return df.select(*keep, js.alias("json"))
