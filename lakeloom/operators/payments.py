"""Cleaning, profiling and aggregation of landed payment rows.

Input is the landed CSV as text: ``id, name, company_id, amount, status, created_at,
paid_at`` plus lineage (``source_object``, ``line_number``) when known. Every step is a
column expression or a grouped aggregate, so one plan runs from scan to result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.dates import DEFAULT_DATE_FORMATS, parse_local_timestamp
from lakeloom.functions.missing import is_missing, null_if_missing
from lakeloom.functions.numbers import strict_double
from lakeloom.operators.quantiles import exact_quantiles

CSV_FIELDS = ("id", "name", "company_id", "amount", "status", "created_at", "paid_at")
LINEAGE = ("source_object", "line_number")
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_FIELDS])

# Label written for junk or empty payment status values.
UNKNOWN_STATUS = "desconocido"
# Status values replaced by the label besides missing ones: exactly one blank, and 0xFFFF.
JUNK_STATUS = (" ", "0xFFFF")
REJECT_AMOUNT = "amount_not_numeric"

TOTALS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("conteo_transacciones", T.LongType()),
    T.StructField("promedio", T.DoubleType()),
])


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in LINEAGE if c in df.columns]


# ---------------------------------------------------------------- rejects and cleaning

def amount_rejected(amount: str = "amount"):
    """True when the amount text is present but not a finite number."""
    return ~is_missing(amount) & strict_double(amount).isNull()


def split_rejects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected rows). Kept plus rejected equals the input."""
    bad = amount_rejected()
    kept = raw.where(~bad)
    rejects = raw.where(bad).select(
        *_lineage(raw), F.col("amount").alias("amount_text"), F.lit(REJECT_AMOUNT).alias("reason")
    )
    return kept, rejects


def filled_amount(amount: str = "amount"):
    """Numeric amount, with a missing amount counted as 0.0; never null or NaN."""
    return F.coalesce(strict_double(amount), F.lit(0.0))


def normalize_status(status: str = "status", label: str = UNKNOWN_STATUS):
    """Missing, one blank or 0xFFFF become ``label``; other text is kept byte for byte."""
    c = F.col(status)
    return F.when(is_missing(c) | c.isin(*JUNK_STATUS), F.lit(label)).otherwise(c)


def parse_payment_dates(df: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """``created_at`` and ``paid_at`` parsed to ``timestamp_ntz``; unparseable text is null."""
    return df.withColumns({
        "created_at": parse_local_timestamp("created_at", formats),
        "paid_at": parse_local_timestamp("paid_at", formats),
    })


def clean_detail(kept: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS, keep_lineage: bool = False) -> DataFrame:
    """The seven cleaned detail columns of kept rows (lineage first when asked)."""
    cols = [
        null_if_missing("id").alias("id"),
        null_if_missing("name").alias("name"),
        null_if_missing("company_id").alias("company_id"),
        filled_amount().alias("amount"),
        normalize_status().alias("status"),
        parse_local_timestamp("created_at", formats).alias("created_at"),
        parse_local_timestamp("paid_at", formats).alias("paid_at"),
    ]
    lineage = [F.col(c) for c in _lineage(kept)] if keep_lineage else []
    return kept.select(*lineage, *cols)


def groupable(detail: DataFrame) -> DataFrame:
    """Rows with a merchant name and a parsed creation date: null group keys would
    otherwise form a group of their own."""
    return detail.where(F.col("name").isNotNull() & F.col("created_at").isNotNull())


def conform_types(df: DataFrame, targets: Mapping[str, str] | None = None,
                  formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Recast the listed columns that exist; absent ones are skipped, others untouched.
    Numbers are strict (no zero fill); timestamps use the date formats."""
    targets = dict(targets or {"amount": "double", "created_at": "timestamp_ntz", "paid_at": "timestamp_ntz"})
    changes = {}
    for name, kind in targets.items():
        if name not in df.columns:
            continue
        if kind in ("double", "float"):
            changes[name] = strict_double(name).cast(kind)
        elif kind in ("timestamp_ntz", "timestamp", "date"):
            changes[name] = parse_local_timestamp(name, formats).cast(kind)
        else:
            changes[name] = F.col(name).try_cast(kind)
    return df.withColumns(changes) if changes else df


# ---------------------------------------------------------------- aggregates

def daily_totals(detail: DataFrame, ordered: bool = True) -> DataFrame:
    """Sum, id count and mean of amount per (name, created_at), keys untruncated.
    The count skips rows without id while sum and mean include them."""
    out = groupable(detail).groupBy("name", "created_at").agg(
        F.sum("amount").alias("total_amount"),
        F.count("id").alias("conteo_transacciones"),
        F.avg("amount").alias("promedio"),
    )
    return out.orderBy("name", "created_at") if ordered else out


def distinct_ids_by_status(detail: DataFrame) -> DataFrame:
    """Distinct non-null ids per (name, status); a null name is a group of its own."""
    return detail.groupBy("name", "status").agg(F.countDistinct("id").alias("cantidad"))


def monthly_rollup(detail: DataFrame) -> DataFrame:
    """Totals per (name, month), per name and overall, labelled by level."""
    g = groupable(detail).withColumn("month", F.date_format("created_at", "yyyy-MM"))
    agg = g.rollup("name", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("id").alias("n_ids"),
        F.sum("amount").alias("total_amount"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "merchant_month").when(F.col("_gid") == 1, "merchant").otherwise("all")
    return agg.select(level.alias("level"), "name", "month", "n_rows", "n_ids", "total_amount")


def settlement_delay(detail: DataFrame, paid_status: str = "paid") -> DataFrame:
    """Whole days from creation to payment per merchant for paid payments."""
    paid = detail.where(
        (F.col("status") == paid_status) & F.col("name").isNotNull()
        & F.col("created_at").isNotNull() & F.col("paid_at").isNotNull()
    ).select("name", F.datediff(F.to_date("paid_at"), F.to_date("created_at")).alias("delay_days"))
    stats = paid.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_paid"),
        F.min("delay_days").alias("min_days"),
        F.max("delay_days").alias("max_days"),
        F.count_if(F.col("delay_days") < 0).alias("n_negative"),
    )
    median = exact_quantiles(paid, "delay_days", [0.5], by=["name"], names=["median_days"])
    return stats.join(median, "name").select(
        "name", "n_paid", "median_days", F.col("min_days").cast("int"), F.col("max_days").cast("int"), "n_negative"
    )


def merchant_registry(detail: DataFrame) -> DataFrame:
    """One row per company id: its most frequent name, every spelling, payments and total amount.

    Rows without a company id are left out. Names are compared exactly; ties go to the smallest.
    Payments are counted per spelling first, so a large merchant is combined before rows move."""
    spelled = detail.where(F.col("company_id").isNotNull()).groupBy("company_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))
    return spelled.groupBy("company_id").agg(
        usual["name"].alias("merchant_name"),
        F.sort_array(F.collect_set("name")).alias("names"),
        F.sum("n").alias("n_payments"),
        F.sum("amount").alias("total_amount"),
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more landed rows, with their number of distinct versions and objects.

    Most ids occur once, so repeated ones are found first, and only their rows are compared."""
    rows = raw.where(~is_missing("id"))
    repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(repeated, "id", "left_semi")
    version = F.struct(*[F.col(c) for c in CSV_FIELDS])
    return (
        rows.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(version).alias("n_versions"),
            F.countDistinct("source_object").alias("n_objects"),
        )
    )


def amount_quantiles_approx(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of amount per merchant (rank error about n/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        groupable(detail).groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select("name", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in object and line order (a top-n, not a full sort)."""
    return raw.orderBy("source_object", "line_number").limit(n)


# ---------------------------------------------------------------- profiles

def profile_shape(raw: DataFrame, fields: Sequence[str] = CSV_FIELDS) -> DataFrame:
    """Row count and number of data columns."""
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(fields)).cast("int"))


def profile_nulls(raw: DataFrame, fields: Sequence[str] = CSV_FIELDS) -> DataFrame:
    """Missing-value count per field, one pass over the data."""
    wide = raw.agg(*[F.count_if(is_missing(c)).alias(c) for c in fields])
    return wide.unpivot([], list(fields), "column_name", "null_count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of each column, one pass over the data."""
    spark = df.sparkSession
    counts = df.agg(*[F.count(c).alias(c) for c in df.columns]).unpivot([], df.columns, "column_name", "non_null")
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    return meta.join(F.broadcast(counts), "column_name").select("position", "column_name", "data_type", "non_null").orderBy("position")


STAT_ORDER = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def profile_numeric(raw: DataFrame, column: str = "amount") -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of the numeric values."""
    vals = raw.select(strict_double(column).alias("v")).where(F.col("v").isNotNull())
    basic = vals.agg(
        F.count("v").cast("double").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quart = exact_quantiles(vals, "v", [0.25, 0.5, 0.75], names=["25%", "50%", "75%"])
    pos = {s: i for i, s in enumerate(STAT_ORDER)}
    stats = basic.unpivot([], ["count", "mean", "std", "min", "max"], "statistic", column).unionByName(
        quart.unpivot([], ["25%", "50%", "75%"], "statistic", column)
    )
    order = F.create_map(*[x for s, i in pos.items() for x in (F.lit(s), F.lit(i))])
    return stats.orderBy(order[F.col("statistic")]).select("statistic", column)
