"""Payments jobs: landed payment rows to profiles, cleaned detail, totals per merchant
and date, exports and registered tables.

Each ``*_query(spark, folder)`` reads ``payment_records`` from ``folder`` and returns a
DataFrame; the ``*_job`` functions take explicit output paths. SQL constants beside a query
state the same result for DuckDB over the raw table and are used as test oracles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.missing import MISSING_TOKENS
from lakeloom.operators import payments as P
from lakeloom.operators import running_profile
from lakeloom.operators.exports import json_records
from lakeloom.session import job_dir
from lakeloom.sinks import catalog
from lakeloom.sinks.batches import BatchStore
from lakeloom.sinks.files import overwrite_parquet, write_json_lines
from lakeloom.sinks.versioned import VersionedTable
from lakeloom.sources.landing import read_json_records
from lakeloom.sources.tables import read_table

TABLE = "payment_records"


def raw_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def detail_with_lineage(spark: SparkSession, folder: str) -> DataFrame:
    kept, _ = P.split_rejects(raw_payments(spark, folder))
    return P.clean_detail(kept, keep_lineage=True)


def detail(spark: SparkSession, folder: str) -> DataFrame:
    kept, _ = P.split_rejects(raw_payments(spark, folder))
    return P.clean_detail(kept)


# ------------------------------------------------------------------ DuckDB statements

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


_NUM = r"regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
_AMOUNT = f"CASE WHEN {_NUM} AND isfinite(TRY_CAST(amount AS DOUBLE)) THEN TRY_CAST(amount AS DOUBLE) END"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({c}, '%Y-%m-%d') END"


# Kept rows (amount missing or numeric) cleaned to the seven detail columns, with lineage.
PAYMENTS_DETAIL_CTE = f"""
WITH kept AS (
  SELECT * FROM payment_records WHERE {_missing('amount')} OR ({_AMOUNT}) IS NOT NULL
), detail AS (
  SELECT source_object, line_number,
    CASE WHEN NOT {_missing('id')} THEN id END AS id,
    CASE WHEN NOT {_missing('name')} THEN name END AS name,
    CASE WHEN NOT {_missing('company_id')} THEN company_id END AS company_id,
    COALESCE({_AMOUNT}, 0.0) AS amount,
    CASE WHEN {_missing('status')} OR status IN (' ', '0xFFFF') THEN 'desconocido' ELSE status END AS status,
    {_date('created_at')} AS created_at,
    {_date('paid_at')} AS paid_at
  FROM kept
)"""

DAILY_TOTALS_SQL = PAYMENTS_DETAIL_CTE + """
SELECT name, created_at, SUM(amount) AS total_amount, COUNT(id) AS conteo_transacciones, AVG(amount) AS promedio
FROM detail WHERE name IS NOT NULL AND created_at IS NOT NULL
GROUP BY name, created_at ORDER BY name, created_at"""

DISTINCT_IDS_BY_STATUS_SQL = PAYMENTS_DETAIL_CTE + """
SELECT name, status, COUNT(DISTINCT id) AS cantidad FROM detail GROUP BY name, status"""

PAYMENTS_PREVIEW_SQL = """
SELECT * FROM payment_records ORDER BY source_object, line_number LIMIT 5"""

MERCHANT_MONTHLY_ROLLUP_SQL = PAYMENTS_DETAIL_CTE + """
, g AS (SELECT *, strftime(created_at, '%Y-%m') AS month FROM detail WHERE name IS NOT NULL AND created_at IS NOT NULL)
SELECT CASE GROUPING(name, month) WHEN 0 THEN 'merchant_month' WHEN 1 THEN 'merchant' ELSE 'all' END AS level,
  name, month, COUNT(*) AS n_rows, COUNT(id) AS n_ids, SUM(amount) AS total_amount
FROM g GROUP BY GROUPING SETS ((name, month), (name), ())"""

PAYMENT_SETTLEMENT_DELAY_SQL = PAYMENTS_DETAIL_CTE + """
, p AS (SELECT name, date_diff('day', created_at::DATE, paid_at::DATE) AS d FROM detail
        WHERE status = 'paid' AND name IS NOT NULL AND created_at IS NOT NULL AND paid_at IS NOT NULL)
SELECT name, COUNT(*) AS n_paid, quantile_cont(d, 0.5) AS median_days, MIN(d)::INT AS min_days,
  MAX(d)::INT AS max_days, COUNT(*) FILTER (WHERE d < 0) AS n_negative
FROM p GROUP BY name"""

DUPLICATE_PAYMENT_IDS_SQL = f"""
SELECT id, COUNT(*) AS n_rows,
  COUNT(DISTINCT (id, name, company_id, amount, status, created_at, paid_at)) AS n_versions,
  COUNT(DISTINCT source_object) AS n_objects
FROM payment_records WHERE NOT {_missing('id')} GROUP BY id HAVING COUNT(*) >= 2"""

PAYMENTS_PROFILE_SHAPE_SQL = "SELECT COUNT(*) AS n_rows, 7 AS n_columns FROM payment_records"

PAYMENTS_PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {_missing(c)}) AS null_count FROM payment_records"
    for c in P.CSV_FIELDS
)

PAYMENTS_REJECTS_SQL = f"""
SELECT source_object, line_number, amount AS amount_text, 'amount_not_numeric' AS reason
FROM payment_records WHERE NOT {_missing('amount')} AND ({_AMOUNT}) IS NULL"""

PAYMENTS_FILL_AMOUNT_SQL = PAYMENTS_DETAIL_CTE + "\nSELECT source_object, line_number, amount FROM detail"

PAYMENTS_PARSE_TIMESTAMPS_SQL = f"""
SELECT source_object, line_number, {_date('created_at')} AS created_at, {_date('paid_at')} AS paid_at
FROM payment_records"""

PAYMENTS_STATUS_NORMALIZED_SQL = PAYMENTS_DETAIL_CTE + "\nSELECT source_object, line_number, status FROM detail"

PAYMENTS_DROP_NULL_KEYS_SQL = PAYMENTS_DETAIL_CTE + """
SELECT source_object, line_number, name, created_at FROM detail WHERE name IS NOT NULL AND created_at IS NOT NULL"""

PAYMENTS_CONFORM_TYPES_SQL = f"""
SELECT id, name, company_id, {_AMOUNT} AS amount, status, {_date('created_at')} AS created_at,
  {_date('paid_at')} AS paid_at, source_object, line_number
FROM payment_records"""

PAYMENTS_DETAIL_JOB_SQL = PAYMENTS_DETAIL_CTE + """
SELECT id, name, company_id, amount, status, created_at, paid_at FROM detail"""

PAYMENTS_PROFILE_COLUMNS_SQL = PAYMENTS_DETAIL_CTE + """
SELECT m.position, m.column_name, m.data_type, n.non_null FROM (VALUES (1, 'id', 'string'), (2, 'name', 'string'), (3, 'company_id', 'string'),
  (4, 'amount', 'double'), (5, 'status', 'string'), (6, 'created_at', 'timestamp_ntz'),
  (7, 'paid_at', 'timestamp_ntz')) AS m(position, column_name, data_type)
JOIN (SELECT 'id' AS c, COUNT(id) AS non_null FROM detail UNION ALL SELECT 'name', COUNT(name) FROM detail
  UNION ALL SELECT 'company_id', COUNT(company_id) FROM detail UNION ALL SELECT 'amount', COUNT(amount) FROM detail
  UNION ALL SELECT 'status', COUNT(status) FROM detail UNION ALL SELECT 'created_at', COUNT(created_at) FROM detail
  UNION ALL SELECT 'paid_at', COUNT(paid_at) FROM detail) AS n ON n.c = m.column_name
ORDER BY position"""

PAYMENTS_PROFILE_NUMERIC_SQL = f"""
WITH v AS (SELECT {_AMOUNT} AS a FROM payment_records), s AS (
  SELECT COUNT(a)::DOUBLE AS c, AVG(a) AS m, STDDEV_SAMP(a) AS sd, MIN(a) AS lo,
    quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS q2, quantile_cont(a, 0.75) AS q3, MAX(a) AS hi FROM v)
SELECT statistic, amount FROM (
  SELECT 0 AS o, 'count' AS statistic, c AS amount FROM s UNION ALL SELECT 1, 'mean', m FROM s
  UNION ALL SELECT 2, 'std', sd FROM s UNION ALL SELECT 3, 'min', lo FROM s UNION ALL SELECT 4, '25%', q1 FROM s
  UNION ALL SELECT 5, '50%', q2 FROM s UNION ALL SELECT 6, '75%', q3 FROM s UNION ALL SELECT 7, 'max', hi FROM s)
ORDER BY o"""


# ------------------------------------------------------------------ queries

def daily_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Total, id count and mean of payments per merchant name and creation date."""
    return P.daily_totals(detail(spark, folder))


def distinct_ids_by_status_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_ids_by_status(detail(spark, folder))


def preview_query(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return P.preview(raw_payments(spark, folder), n)


def monthly_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.monthly_rollup(detail(spark, folder))


def settlement_delay_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.settlement_delay(detail(spark, folder))


def duplicate_ids_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_ids(raw_payments(spark, folder))


def amount_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.amount_quantiles_approx(detail(spark, folder))


def profile_shape_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_shape(raw_payments(spark, folder))


def profile_nulls_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_nulls(raw_payments(spark, folder))


def profile_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_columns(detail(spark, folder))


def profile_numeric_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_numeric(raw_payments(spark, folder))


def rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.split_rejects(raw_payments(spark, folder))[1]


def fill_amount_query(spark: SparkSession, folder: str) -> DataFrame:
    kept, _ = P.split_rejects(raw_payments(spark, folder))
    return kept.select("source_object", "line_number", P.filled_amount().alias("amount"))


def parse_timestamps_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_payments(spark, folder)
    return P.parse_payment_dates(raw).select("source_object", "line_number", "created_at", "paid_at")


def status_normalized_query(spark: SparkSession, folder: str) -> DataFrame:
    kept, _ = P.split_rejects(raw_payments(spark, folder))
    return kept.select("source_object", "line_number", P.normalize_status().alias("status"))


def drop_null_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.groupable(detail_with_lineage(spark, folder)).select("source_object", "line_number", "name", "created_at")


def conform_types_query(spark: SparkSession, folder: str) -> DataFrame:
    return P.conform_types(raw_payments(spark, folder))


# ------------------------------------------------------------------ jobs

def publish_totals(spark: SparkSession, totals: DataFrame, path: str, schema: str = "payments",
                   table: str = "totals", schema_location: str | None = None) -> DataFrame:
    """Replace the registered totals (schema and table are made if absent, a differing definition
    fails) and select the five columns back by name."""
    catalog.create_schema(spark, schema, schema_location or path.rsplit("/", 1)[0])
    return catalog.publish_table(spark, totals, schema, table, path).select(
        "name", "created_at", "total_amount", "conteo_transacciones", "promedio"
    )


def payments_totals_job(spark: SparkSession, landed: DataFrame, out_dir: str, schema: str = "payments") -> DataFrame:
    """Landed rows (all-text CSV fields) to a registered totals table, read back by SQL.
    Non-numeric amounts are quarantined beside the table."""
    kept, rejects = P.split_rejects(landed)
    overwrite_parquet(rejects, f"{out_dir}/rejects")
    totals = P.daily_totals(P.clean_detail(kept), ordered=False)
    return publish_totals(spark, totals, f"{out_dir}/totals", schema, "totals", out_dir)


def payments_detail_job(spark: SparkSession, landed: DataFrame, out_dir: str, schema: str = "payments",
                        table: str = "detail") -> DataFrame:
    """Cleaned seven-column rows as a registered table that replaces an earlier run's;
    rejects written beside it. Returns the table read back."""
    kept, rejects = P.split_rejects(landed)
    overwrite_parquet(rejects, f"{out_dir}/detail_rejects")
    catalog.create_schema(spark, schema, out_dir)
    return catalog.publish_table(spark, P.clean_detail(kept), schema, table, f"{out_dir}/{table}")


def merchant_registry_job(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """Write the registry of merchants, replacing an earlier run's, and read it back."""
    kept, _ = P.split_rejects(landed)
    overwrite_parquet(P.merchant_registry(P.clean_detail(kept)), path)
    return spark.read.parquet(path)


def merchant_registry_query(spark: SparkSession, folder: str) -> DataFrame:
    return merchant_registry_job(spark, raw_payments(spark, folder), job_dir(spark, "merchant_registry", fresh=True))


def detail_job_query(spark: SparkSession, folder: str) -> DataFrame:
    return payments_detail_job(spark, raw_payments(spark, folder), job_dir(spark, "payments_detail"))


def totals_json_export_query(spark: SparkSession, folder: str) -> DataFrame:
    totals = P.daily_totals(detail(spark, folder), ordered=False)
    return json_records(totals, keys=["name", "created_at"])


def totals_json_read_query(spark: SparkSession, folder: str) -> DataFrame:
    """Export the totals as JSON lines, then read them back with the explicit schema."""
    path = job_dir(spark, "totals_json", fresh=True)
    write_json_lines(totals_json_export_query(spark, folder), path)
    return read_json_records(spark, path, P.TOTALS_SCHEMA)


def totals_parquet_overwrite_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the totals twice in replace mode to one directory and read them back."""
    path = job_dir(spark, "totals_overwrite", fresh=True) + "/totals"
    totals = P.daily_totals(detail(spark, folder), ordered=False)
    overwrite_parquet(totals, path)
    overwrite_parquet(totals, path)
    return spark.read.schema(P.TOTALS_SCHEMA).parquet(path)


def _registered_totals(spark: SparkSession, folder: str) -> tuple[str, str]:
    out = job_dir(spark, "payments_registered")
    totals = P.daily_totals(detail(spark, folder), ordered=False)
    publish_totals(spark, totals, f"{out}/totals", "payments_registered", "totals", out)
    return "payments_registered", "totals"


def totals_table_register_query(spark: SparkSession, folder: str) -> DataFrame:
    """Register the totals twice (the second run replaces the first) and return the table's columns."""
    _registered_totals(spark, folder)
    schema, table = _registered_totals(spark, folder)
    return catalog.table_columns(spark, schema, table)


def totals_table_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    schema, table = _registered_totals(spark, folder)
    return spark.sql(
        f"SELECT name, created_at, total_amount, conteo_transacciones, promedio FROM {catalog.qualified(schema, table)}"
    )


# ------------------------------------------------------------------ incremental merge

PARTIALS_SCHEMA = T.StructType(P.TOTALS_SCHEMA.fields[:4] + [T.StructField("n_rows", T.LongType())])
LEDGER_SCHEMA = T.StructType([T.StructField("source_object", T.StringType())])


class TotalsStore:
    """Totals kept as mergeable partial aggregates (sum, id count, row count) per key, with
    a ledger of the landing objects already merged. Both are versioned tables; a version
    counts only when both were committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.state = VersionedTable(spark, f"{path}/state", PARTIALS_SCHEMA)
        self.ledger = VersionedTable(spark, f"{path}/ledger", LEDGER_SCHEMA)

    def _version(self) -> int | None:
        a, b = self.state._versions()[1], self.ledger._versions()[1]
        both = sorted(set(a) & set(b))
        return both[-1] if both else None

    def _read(self) -> tuple[DataFrame, DataFrame]:
        n = self._version()
        if n is None:
            return (self.spark.createDataFrame([], PARTIALS_SCHEMA), self.spark.createDataFrame([], LEDGER_SCHEMA))
        return (self.spark.read.schema(PARTIALS_SCHEMA).parquet(self.state.version_path(n)),
                self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger.version_path(n)))

    def totals(self) -> DataFrame:
        state, _ = self._read()
        return state.select(
            "name", "created_at", "total_amount", "conteo_transacciones",
            (F.col("total_amount") / F.col("n_rows")).alias("promedio"),
        )

    def merge(self, landed: DataFrame) -> None:
        """Merge the rows of landing objects not merged before. Only keys the new rows
        touch change; merging an object twice changes nothing."""
        state, ledger = self._read()
        fresh = landed.join(ledger, "source_object", "left_anti")
        kept, _ = P.split_rejects(fresh)
        batch = P.groupable(P.clean_detail(kept)).groupBy("name", "created_at").agg(
            F.sum("amount").alias("total_amount"),
            F.count("id").alias("conteo_transacciones"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        merged = state.unionByName(batch).groupBy("name", "created_at").agg(
            F.sum("total_amount").alias("total_amount"),
            F.sum("conteo_transacciones").alias("conteo_transacciones"),
            F.sum("n_rows").alias("n_rows"),
        )
        objects = ledger.unionByName(fresh.select("source_object").distinct()).distinct()
        n = max(self.state._versions()[0] + self.ledger._versions()[0] + [-1]) + 1
        merged.write.parquet(self.state.version_path(n))
        objects.write.parquet(self.ledger.version_path(n))


def landing_date(source_object: str = "source_object"):
    """The dt=YYYY-MM-DD date of a landing object key."""
    return F.to_date(F.regexp_extract(F.col(source_object), r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))


def totals_merge_query(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Totals of objects dated before the cutoff, then the later objects merged as one
    batch, twice; the result equals the totals of the whole input."""
    raw = raw_payments(spark, folder)
    store = TotalsStore(spark, job_dir(spark, "totals_merge", fresh=True))
    d = landing_date()
    store.merge(raw.where(d < F.lit(cutoff)))
    later = raw.where(~(d < F.lit(cutoff)) | d.isNull())
    store.merge(later)
    store.merge(later)
    return store.totals()


# ------------------------------------------------------------------ running profile

def update_profile_job(spark: SparkSession, landed: DataFrame, path: str) -> DataFrame:
    """Add newly landed objects to the stored profile, without rereading earlier ones, and return the profile after each
    object so far. Objects that are stored already are left as they are, so a rerun changes nothing.

    Objects land in order of their names; one that sorts before a stored one follows it all the same."""
    store = BatchStore(spark, path)
    before = store.read()
    parts = running_profile.summarize_objects(landed)
    if before is not None:
        parts = parts.join(before.select("source_object"), "source_object", "left_anti")
        # The last stored state stands in for everything before it.
        last = before.orderBy(F.desc("n_rows"), F.desc("source_object")).limit(1).withColumn("source_object", F.lit(""))
        parts = parts.unionByName(last)
    store.add(running_profile.running(parts).where("source_object <> ''"), f"{0 if before is None else len(store.batches()):010}")
    return running_profile.statistics(store.read())


def profile_by_object_query(spark: SparkSession, folder: str) -> DataFrame:
    return update_profile_job(spark, raw_payments(spark, folder), job_dir(spark, "payments_profile", fresh=True))
