"""Pulling a table in ranges of a numeric column, each on its own, so that a failed one is pulled alone."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sinks.files import path_exists

#: Pulls the rows with a value from the first bound up to, and without, the second.
Pull = Callable[[int, int], DataFrame]

PLAN = "range_no int, start long, stop long"


class RangesFailed(RuntimeError):
    """Some ranges could not be pulled; the others are stored, and a rerun pulls only these."""


def split_range(low: int, high: int, n: int) -> list[tuple[int, int]]:
    """``n`` ranges of equal width over all whole values from ``low`` to ``high``, as start and stop. The width
    needn't be whole, so ranges may differ by one value, and be empty if there are fewer values."""
    span = high - low + 1
    bounds = [low - (-i * span // n) for i in range(n + 1)]
    return list(zip(bounds, bounds[1:]))


def table_pull(table: DataFrame, column: str) -> Pull:
    """Pull from a table whose scan can skip rows out of range."""
    return lambda start, stop: table.where((table[column] >= start) & (table[column] < stop))


def jdbc_pull(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None) -> Pull:
    """Pull from a database, one query per range."""
    return lambda start, stop: spark.read.jdbc(
        url, f"(SELECT * FROM {table} WHERE {column} >= {start} AND {column} < {stop}) r", properties=dict(properties or {}))


def pull_ranges(spark: SparkSession, pull: Pull, low: int, high: int, n: int, path: str, at_once: int = 4) -> DataFrame:
    """Store the rows with values from ``low`` to ``high`` in ``n`` ranges, ``at_once`` at a time, and read them back with
    their ``range_no``.

    The first run fixes the ranges under ``path``. A range counts as pulled once its write is committed; running
    again after a failure pulls only the others and doubles nothing. Raises ``RangesFailed`` after all have been tried."""
    plan = f"{path}/plan"
    if not path_exists(spark, f"{plan}/_SUCCESS"):
        rows = [(i, *r) for i, r in enumerate(split_range(low, high, n))]
        spark.createDataFrame(rows, PLAN).coalesce(1).write.mode("overwrite").parquet(plan)
    missing = [r for r in spark.read.schema(PLAN).parquet(plan).orderBy("range_no").collect()
               if not path_exists(spark, f"{path}/rows/range_no={r.range_no}/_SUCCESS")]

    def store(r) -> str | None:
        try:
            pull(r.start, r.stop).write.mode("overwrite").parquet(f"{path}/rows/range_no={r.range_no}")
        except Exception as failure:
            return f"range {r.range_no}, from {r.start} up to {r.stop}: {failure}"

    with ThreadPoolExecutor(at_once) as pool:
        failures = [f for f in pool.map(store, missing) if f]
    if failures:
        raise RangesFailed("\n".join(failures))
    return spark.read.parquet(f"{path}/rows")


def pulled_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The ranges under ``path``, those without rows included."""
    return spark.read.schema(PLAN).parquet(f"{path}/plan")
