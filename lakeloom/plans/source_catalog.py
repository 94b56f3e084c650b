"""Metadata catalog of source tables: what every column holds, and how schemas change from run to run.

Distinct values are counted in sketches that are stored with the catalog. They merge, so rows
that arrive later are profiled on their own."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.operators.privacy import scan_personal_data
from lakeloom.session import job_dir
from lakeloom.sinks.versioned import VersionedTable
from lakeloom.sources.tables import read_table

TABLES = ("payment_records", "station_snapshots", "crm_contacts", "shop_a_customers", "shop_b_customers",
          "shop_a_products", "shop_b_products", "shop_a_changes", "shop_b_changes")

#: Size of a sketch as a power of two; at 14 its error is under 1% (one standard deviation), and it takes 16 KB at most.
SKETCH_SIZE = 14

CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("data_type", T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_nulls", T.LongType()), T.StructField("sketch", T.BinaryType()),
])
CHANGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("table_name", "column_name", "change", "old_type", "new_type")])


def _hashed(field: T.StructField) -> Column:
    """One number per different value. Texts count with every blank and letter case, and nested values as a whole."""
    c = F.col(f"`{field.name}`")
    nested = isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType))
    return F.when(c.isNotNull(), F.xxhash64(F.to_json(F.struct(c)) if nested else c))


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row of ``CATALOG_SCHEMA`` per column of ``table``, from a single pass over its rows."""
    fields = table.schema.fields
    found = table.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"filled_{i}") for i, f in enumerate(fields)],
        *[F.hll_sketch_agg(_hashed(f), F.lit(SKETCH_SIZE)).alias(f"sketch_{i}") for i, f in enumerate(fields)],
    )
    columns = [F.struct(
        F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
        F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows").alias("n_rows"),
        (F.col("rows") - F.col(f"filled_{i}")).alias("n_nulls"), F.col(f"sketch_{i}").alias("sketch"),
    ) for i, f in enumerate(fields)]
    return found.select(F.inline(F.array(*columns)))


def merge_profiles(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Profiles of stored and newly arrived rows as one; types and positions are the new ones."""
    key = ["table_name", "column_name"]
    old = stored.select(*key, *[F.col(c).alias(f"old_{c}") for c in ("n_rows", "n_nulls", "sketch")])
    zero = F.lit(0).cast("long")
    return new.join(old, key, "left").select(
        *key, "position", "data_type", (F.col("n_rows") + F.coalesce("old_n_rows", zero)).alias("n_rows"),
        (F.col("n_nulls") + F.coalesce("old_n_nulls", zero)).alias("n_nulls"),
        F.when(F.col("old_sketch").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "old_sketch")).alias("sketch"))


def schema_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Columns that were ``added``, ``dropped`` or ``retyped`` between two catalogs."""
    key = ["table_name", "column_name"]
    old, new = before.select(*key, F.col("data_type").alias("old_type")), now.select(*key, F.col("data_type").alias("new_type"))
    change = F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "dropped").when(
        F.col("old_type") != F.col("new_type"), "retyped")
    return old.join(new, key, "full").withColumn("change", change).where("change is not null").select(*CHANGE_SCHEMA.fieldNames())


def refresh_catalog(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Profile all ``tables``, store the catalog as the next version and record what changed since the last one.

    Returns the catalog with ``n_distinct`` in place of sketches. The first run has nothing to compare with and
    records no change. ``read_changes`` gives the changes of all runs."""
    store = VersionedTable(spark, f"{path}/columns", CATALOG_SCHEMA)
    before = store.read()
    profiles = None
    for name, table in tables.items():
        rows = profile_columns(table, name)
        profiles = rows if profiles is None else profiles.unionByName(rows)
    version = store.write(profiles.coalesce(1))
    now = store.read()
    if before is not None:
        schema_changes(before, now).coalesce(1).write.mode("overwrite").parquet(f"{path}/changes/run={version}")
    distinct = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long")
    return now.select(*[c for c in now.columns if c != "sketch"], distinct.alias("n_distinct"))


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Schema changes of every run but the first, with the ``run`` that found them."""
    return spark.read.schema(T.StructType([*CHANGE_SCHEMA.fields, T.StructField("run", T.LongType())])).parquet(f"{path}/changes")


def source_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_catalog(spark, {name: read_table(spark, folder, name) for name in TABLES}, job_dir(spark, "source_catalog"))


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns of all source tables, with the emails, phone numbers and card numbers they hold."""
    return functools.reduce(DataFrame.unionByName, [scan_personal_data(read_table(spark, folder, name), name) for name in TABLES])
