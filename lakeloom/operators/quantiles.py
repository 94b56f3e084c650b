"""Exact quantiles with linear interpolation, computed without holding a group's values
in one buffer.

Rows are first reduced to (group, value, count) with a map-side combine, so the work grows
with distinct values, not rows. Cumulative counts then give each distinct value the range
of 0-based ranks it covers, and the order statistics at floor/ceil of q*(n-1) are picked
by a second aggregate. For a global quantile the distinct values are split into ranges by
approximate boundaries, ranked within each range, and shifted by the counts of earlier
ranges, so no single task sees all values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(counts: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_hi", F.sum("_w").over(w)).withColumn("_n", F.sum("_w").over(Window.partitionBy(*by)))


def _ranked_global(counts: DataFrame, value: str, n_ranges: int) -> DataFrame:
    bounds = counts.agg(
        F.percentile_approx(value, [i / n_ranges for i in range(1, n_ranges)], 1000).alias("b")
    ).first()["b"]
    cuts = sorted(set(bounds or []))
    rng = F.size(F.filter(F.array(*[F.lit(b) for b in cuts]), lambda x: x < F.col(value))) if cuts else F.lit(0)
    counts = counts.withColumn("_r", rng)
    within = Window.partitionBy("_r").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_hi_in", F.sum("_w").over(within))
    totals = counts.groupBy("_r").agg(F.sum("_w").alias("_t"))
    # One row per range: bounded by n_ranges, so a single ordered window and a broadcast are safe.
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_r",
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy()).alias("_n"),
    )
    return (
        ranked.join(F.broadcast(offsets), "_r")
        .withColumn("_hi", F.col("_hi_in") + F.col("_off"))
        .drop("_hi_in", "_off", "_r")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    n_ranges: int = 64,
) -> DataFrame:
    """Per group of ``by`` (or globally), the value at position q*(n-1) of the sorted
    non-null values, linearly interpolated between neighbours. One column per q."""
    names = list(names or [f"q{int(round(q * 100))}" for q in qs])
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_w"))
    ranked = _ranked(counts, by, value) if by else _ranked_global(counts, value, n_ranges)
    lo = F.col("_hi") - F.col("_w")
    aggs = []
    for q, name in zip(qs, names):
        pos = F.lit(q) * (F.col("_n") - 1)
        k0, k1 = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when((lo <= k0) & (k0 < F.col("_hi")), F.col(value))).alias(f"_{name}_a"),
            F.max(F.when((lo <= k1) & (k1 < F.col("_hi")), F.col(value))).alias(f"_{name}_b"),
            F.max(pos - k0).alias(f"_{name}_f"),
        ]
    picked = ranked.groupBy(*by).agg(*aggs)
    out = [F.col(b) for b in by]
    for name in names:
        a, b, f = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_f")
        out.append((a + (b - a) * f).cast("double").alias(name))
    return picked.select(*out)
