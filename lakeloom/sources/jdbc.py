"""Parallel extraction from a read-only database replica."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def extract_ranges(spark: SparkSession, url: str, table: str, columns: Sequence[str], split_column: str,
                   n: int, lower: int | None = None, upper: int | None = None,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Chosen columns of ``table`` read in ``n`` parallel ranges of a numeric split column.
    Without bounds, one small query asks the replica for the column's minimum and maximum."""
    props = dict(properties or {})
    if lower is None or upper is None:
        b = spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
                            properties=props).first()
        lower, upper = int(b["lo"] or 0), int(b["hi"] or 0)
    cols = ", ".join(dict.fromkeys([*columns, split_column]))
    return spark.read.jdbc(url, f"(SELECT {cols} FROM {table}) t", column=split_column, lowerBound=lower,
                           upperBound=upper + 1, numPartitions=n, properties=props).select(*columns)
