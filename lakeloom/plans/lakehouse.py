"""Three-source lakehouse: shop change logs, CRM export and catalogs to current orders,
unified customers and products, the sales mart, audience views and analytics.

Query functions take (spark, folder) and read the source tables from the folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.dates import utc_date
from lakeloom.operators import analytics, cdc, identity, marts, privacy, products
from lakeloom.session import checkpointed, job_dir
from lakeloom.sinks import catalog as cat
from lakeloom.sinks.batches import BatchStore, newest
from lakeloom.sinks.files import overwrite_parquet
from lakeloom.sinks.versioned import VersionedTable
from lakeloom.sources import ranges
from lakeloom.sources.http import cached_responses
from lakeloom.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ------------------------------------------------------------------ change logs

def standardized_changes(spark: SparkSession, folder: str) -> DataFrame:
    a = cdc.standardize_shop_a(_t(spark, folder, "shop_a_changes"))
    b = cdc.standardize_shop_b(_t(spark, folder, "shop_b_changes"))
    return a.unionByName(b)


def changes_standardized_query(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.distinct_changes(standardized_changes(spark, folder)).select(
        "source", "change_seq", "op", "order_id", "committed_at", *cdc.ROW_FIELDS
    )


def shop_a_current_query(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.shop_a_current(_t(spark, folder, "shop_a_changes"))


def shop_b_current_query(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.shop_b_current(_t(spark, folder, "shop_b_changes"))


def live_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders of both shops. The raw changes are folded first, so that only each order's last
    change is parsed and cleaned."""
    a = cdc.fold_latest(_t(spark, folder, "shop_a_changes"), ["order_id"], "lsn")
    b = cdc.fold_latest(_t(spark, folder, "shop_b_changes").drop("lsn"), ["id"], "change_id")
    return cdc.live_orders(cdc.standardize_shop_a(a).unionByName(cdc.standardize_shop_b(b)))


def orders_current_state_job(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Fold the standardized changes into a new state snapshot directory (tombstones of
    deleted keys kept in it) and return the live orders read back."""
    store = VersionedTable(spark, path, cdc.CHANGE_SCHEMA)
    store.write(cdc.current_state(changes).select(*cdc.CHANGE_SCHEMA.fieldNames()))
    return cdc.live_orders(store.read())


def orders_current_state_query(spark: SparkSession, folder: str) -> DataFrame:
    return orders_current_state_job(spark, standardized_changes(spark, folder), job_dir(spark, "orders_state", fresh=True))


def compact_changes_job(store: BatchStore, before: dt.date) -> DataFrame:
    """Merge the stored batches of order changes that arrived before a date into one per source, and return those.

    Batches are named ``source.date``, merged ones ``source.before-date``. Later batches stay as they are, and a merge whose
    batches are merged already does nothing."""
    names = store.batches()
    merged = []
    for source in sorted({name.partition(".")[0] for name in names}):
        old = [n for n in names if n.startswith(f"{source}.") and n.partition(".")[2].removeprefix("before-") < before.isoformat()]
        into = f"{source}.before-{before}"
        if old:
            store.merge(old + [n for n in names if n == into], into, cdc.merge_changes)
        if old or into in names:
            merged.append(into)
    return store.read(merged)


def compact_changes_query(spark: SparkSession, folder: str, before: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """All changes stored by source and day of arrival, then those before a date merged."""
    changes = cdc.distinct_changes(standardized_changes(spark, folder))
    rows = changes.select("source", "change_seq", "op", "order_id", "committed_at", *cdc.ROW_FIELDS, F.lit(1).cast("long").alias("n_changes"),
                          F.concat_ws(".", "source", utc_date("arrived_at").cast("string")).alias("batch"))
    store = BatchStore(spark, job_dir(spark, "change_batches", fresh=True), rows.drop("batch").schema)
    store.add_each(rows, "batch")
    return compact_changes_job(store, before)


def pull_changes_job(spark: SparkSession, log: DataFrame, order: str, n: int, path: str) -> DataFrame:
    """Pull a change log in ``n`` ranges of its commit order into ``path``: ``range_no``, ``n_rows``, and the smallest and
    greatest value pulled in each. A log without rows gives none. Run it again after a failure to pull what is missing."""
    ends = log.agg(F.min(order), F.max(order)).first()
    if ends[0] is None:
        return spark.createDataFrame([], "range_no int, n_rows long, first_value long, last_value long")
    stored = ranges.pull_ranges(spark, ranges.table_pull(log, order), ends[0], ends[1], n, path)
    counts = stored.groupBy("range_no").agg(F.count(F.lit(1)).alias("n_rows"), F.min(order).alias("first_value"), F.max(order).alias("last_value"))
    return ranges.pulled_ranges(spark, path).join(counts, "range_no", "left").select(
        "range_no", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "first_value", "last_value")


def extract_ranges_query(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Both shops' change logs, pulled range by range."""
    out = job_dir(spark, "pulled_changes", fresh=True)
    a, b = [pull_changes_job(spark, _t(spark, folder, f"{shop}_changes"), order, n, f"{out}/{shop}").select(F.lit(shop).alias("source"), "*")
            for shop, order in (("shop_a", "lsn"), ("shop_b", "change_id"))]
    return a.unionByName(b)


def status_history_job(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Write the status intervals of all orders, replacing an earlier run's, and read them back."""
    overwrite_parquet(cdc.status_history(changes), path)
    return spark.read.parquet(path)


def status_history_query(spark: SparkSession, folder: str) -> DataFrame:
    return status_history_job(spark, standardized_changes(spark, folder), job_dir(spark, "order_status_history", fresh=True))


def arrival_lag_query(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.arrival_lag(cdc.distinct_changes(standardized_changes(spark, folder)))


# ------------------------------------------------------------------ customers and products

def crm_latest_query(spark: SparkSession, folder: str) -> DataFrame:
    return identity.latest_crm_contacts(_t(spark, folder, "crm_contacts"))


def crm_history_job(spark: SparkSession, crm: DataFrame, path: str) -> DataFrame:
    overwrite_parquet(identity.contact_history(crm), path)
    return spark.read.parquet(path)


def crm_history_query(spark: SparkSession, folder: str) -> DataFrame:
    return crm_history_job(spark, _t(spark, folder, "crm_contacts"), job_dir(spark, "crm_history", fresh=True))


#: How CRM pages write points in time.
PAGE_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def crm_changes_job(requests: DataFrame, id_column: str, transport: Callable, contact: T.StructType, path: str, **options) -> DataFrame:
    """Pull pages of CRM contacts and return the change events between the versions of each.

    Responses stay under ``path``: a second run requests only what failed or is new. A page is a JSON array of
    contacts. Raises if pages are still missing after all retries, since versions would be compared across gaps."""
    pages = cached_responses(requests, id_column, transport, path, **options)
    failed = pages.where("failure is not null or status not between 200 and 299").select("id", "status", "failure").first()
    if failed is not None:
        raise RuntimeError(f"page {failed.id} could not be pulled: status {failed.status}, {failed.failure}")
    rows = pages.select(F.explode(F.from_json("body", T.ArrayType(contact), PAGE_TIMES)).alias("c")).select("c.*")
    return identity.contact_changes(rows)


def contacts_query(spark: SparkSession, folder: str) -> DataFrame:
    return identity.contact_records(
        crm_latest_query(spark, folder), _t(spark, folder, "shop_a_customers"), _t(spark, folder, "shop_b_customers")
    )


def customer_links(spark: SparkSession, folder: str) -> DataFrame:
    return identity.resolve_customers(contacts_query(spark, folder))


def customer_unification_job(spark: SparkSession, contacts: DataFrame, path: str) -> DataFrame:
    """Resolve and write the link table; returns it read back."""
    overwrite_parquet(identity.resolve_customers(contacts), path)
    return spark.read.parquet(path)


def unification_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_unification_job(spark, contacts_query(spark, folder), job_dir(spark, "customer_links", fresh=True))


def add_customers_job(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Link a batch of contact records to the stored customers and write the next version of the link table, which
    ``path`` keeps with the contact keys. Readers see the last complete version. Running a batch again changes no link."""
    table = VersionedTable(spark, path, LINK_SCHEMA)
    table.write(identity.add_records(table.read_or_empty(), batch).select(*LINK_SCHEMA.fieldNames()))
    return table.read()


LINK_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("source_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("email_norm", "phone_norm", "previous_unified_id", "customer_unified_id")])


def links_incremental_query(spark: SparkSession, folder: str, since: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Records registered before ``since`` are linked first, all others arrive as one batch."""
    contacts = contacts_query(spark, folder)
    dates = crm_latest_query(spark, folder).select(F.lit("crm").alias("source"), F.col("crm_id").alias("source_id"), F.col("created_at").alias("at"))
    dates = dates.unionByName(_t(spark, folder, "shop_a_customers").select(F.lit("shop_a").alias("source"), F.col("cust_no").alias("source_id"), F.col("registered_on").alias("at")))
    dates = dates.unionByName(_t(spark, folder, "shop_b_customers").select(F.lit("shop_b").alias("source"), F.col("id").alias("source_id"), F.col("created").alias("at")))
    records = checkpointed(contacts.join(dates, ["source", "source_id"]))
    early = F.unix_micros("at") < int(dt.datetime.combine(since, dt.time(), dt.timezone.utc).timestamp()) * 1_000_000
    path = job_dir(spark, "customer_links_by_batch", fresh=True)
    for batch in (records.where(early), records.where(~early)):
        linked = add_customers_job(spark, batch, path)
    return linked.select("source", "source_id", "previous_unified_id", "customer_unified_id")


def merge_candidates_query(spark: SparkSession, folder: str) -> DataFrame:
    lh = Lakehouse(spark, folder)
    return identity.merge_candidates(lh.links, lh.contacts, lh.crm_latest, _t(spark, folder, "shop_a_customers"))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return products.unify_products(_t(spark, folder, "shop_a_products"), _t(spark, folder, "shop_b_products"))


def product_catalog_job(spark: SparkSession, a: DataFrame, b: DataFrame, path: str) -> DataFrame:
    overwrite_parquet(products.unify_products(a, b), path)
    return spark.read.parquet(path)


def product_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    return product_catalog_job(spark, _t(spark, folder, "shop_a_products"), _t(spark, folder, "shop_b_products"),
                               job_dir(spark, "product_catalog", fresh=True))


# ------------------------------------------------------------------ consolidated and mart

class Lakehouse:
    """The shared intermediate tables of one run, materialized once (reliable
    checkpoints) so that the mart, views and reports reuse them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build().transform(checkpointed)
        return self._cache[name]

    @property
    def live(self) -> DataFrame:
        return self._get("live", lambda: live_orders(self.spark, self.folder))

    @property
    def crm_latest(self) -> DataFrame:
        return self._get("crm_latest", lambda: crm_latest_query(self.spark, self.folder))

    @property
    def contacts(self) -> DataFrame:
        return self._get("contacts", lambda: identity.contact_records(
            self.crm_latest, _t(self.spark, self.folder, "shop_a_customers"), _t(self.spark, self.folder, "shop_b_customers")))

    @property
    def links(self) -> DataFrame:
        return self._get("links", lambda: identity.resolve_customers(self.contacts))

    @property
    def catalog(self) -> DataFrame:
        return self._get("catalog", lambda: product_catalog(self.spark, self.folder))

    @property
    def consolidated(self) -> DataFrame:
        return self._get("consolidated", lambda: marts.consolidate(self.live, self.links, self.catalog))

    @property
    def customer_dim(self) -> DataFrame:
        return self._get("customer_dim", lambda: marts.customer_dimension(self.links, self.contacts, self.crm_latest))


def consolidated_query(spark: SparkSession, folder: str) -> DataFrame:
    return Lakehouse(spark, folder).consolidated


def customer_dimension_query(spark: SparkSession, folder: str) -> DataFrame:
    return Lakehouse(spark, folder).customer_dim.drop("crm_city", "crm_age")


def product_dimension_query(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_dimension(product_catalog(spark, folder))


def date_dimension_query(spark: SparkSession, folder: str) -> DataFrame:
    return marts.date_dimension(live_orders(spark, folder))


def sales_mart_job(spark: SparkSession, lh: Lakehouse, out_dir: str, schema: str = "sales_mart") -> DataFrame:
    """Write the fact (partitioned by date_key) and the three dimensions, each replacing
    its previous contents, and register all four for SQL. Returns the fact read back."""
    fact = marts.sales_fact(lh.consolidated)
    dims = {
        "dim_customer": lh.customer_dim.drop("crm_city", "crm_age"),
        "dim_product": products.product_dimension(lh.catalog),
        "dim_date": marts.date_dimension(lh.live),
    }
    cat.create_schema(spark, schema, out_dir)
    fact_path = f"{out_dir}/sales_fact"
    fact.hint("rebalance", "date_key").write.mode("overwrite").partitionBy("date_key").parquet(fact_path)
    cat.register_parquet_table(spark, schema, "sales_fact", fact_path, fact.schema, partition_by=["date_key"])
    for name, df in dims.items():
        cat.publish_table(spark, df, schema, name, f"{out_dir}/{name}")
    spark.catalog.refreshTable(f"{schema}.sales_fact")
    return spark.table(cat.qualified(schema, "sales_fact")).select(*fact.columns)


def sales_mart_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales_mart_job(spark, Lakehouse(spark, folder), job_dir(spark, "sales_mart"))


def daily_load_job(spark: SparkSession, changes: DataFrame, links: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Load changes into the sales fact under ``path``, day of arrival by day of arrival, and return what each day did.

    The fact is stored by order date, and only dates whose rows differ in the end are written again. Changes that
    are loaded already have no effect. ``read_loaded_fact`` gives the fact."""
    orders, fact = BatchStore(spark, f"{path}/orders"), BatchStore(spark, f"{path}/fact")
    distinct = cdc.distinct_changes(changes).withColumnRenamed("committed_at", "changed_at")
    new = marts.consolidate(distinct, links, catalog)
    new = marts.sales_fact(new, "op", "change_seq", utc_date("arrived_at").alias("load_date"))
    before = orders.read()
    # The state before this load comes first, as if loaded on no date.
    versions = new if before is None else new.unionByName(before.withColumn("load_date", F.lit(None).cast("date")))
    versions = checkpointed(versions)
    effects = checkpointed(marts.load_effects(versions))
    state = checkpointed(newest(versions.drop("load_date"), ["source", "order_id"], "change_seq"))

    day = F.coalesce(F.col("date_key").cast("string"), F.lit("none"))
    touched = effects.select(day.alias("day")).distinct()
    rows = state.where(F.col("op") == cdc.UPSERT).drop("op", "change_seq").withColumn("day", day).join(touched, "day", "left_semi")
    fact.add_each(rows, "day", instead_of=[r.day for r in touched.collect()])
    orders.add(state, "state")
    return effects.select("load_date", "date_key", "n_added", "n_changed", "n_removed")


def read_loaded_fact(spark: SparkSession, path: str) -> DataFrame:
    return BatchStore(spark, f"{path}/fact").read()


def daily_load_query(spark: SparkSession, folder: str) -> DataFrame:
    lh = Lakehouse(spark, folder)
    return daily_load_job(spark, standardized_changes(spark, folder), lh.links, lh.catalog, job_dir(spark, "daily_load", fresh=True))


def cohort_job(spark: SparkSession, lh: Lakehouse, out_dir: str, schema: str = "sales_by_customer", buckets: int = 64) -> DataFrame:
    """Store the sales fact and the customer dimension by customer, each in ``buckets`` that a join reads side by side, and
    report customer cohorts from them. A rerun replaces both tables."""
    cat.create_schema(spark, schema, out_dir)
    tables = {"sales_fact": marts.sales_fact(lh.consolidated), "dim_customer": lh.customer_dim.drop("crm_city", "crm_age")}
    for name, rows in tables.items():
        (rows.repartition(buckets, "customer_unified_id").write.mode("overwrite").bucketBy(buckets, "customer_unified_id")
         .sortBy("customer_unified_id").option("path", f"{out_dir}/{name}").saveAsTable(f"{schema}.{name}"))
    return marts.cohorts(*[spark.table(cat.qualified(schema, name)) for name in tables])


def cohort_query(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_job(spark, Lakehouse(spark, folder), job_dir(spark, "sales_by_customer", fresh=True), buckets=8)


def reload_fact_date(spark: SparkSession, lh: Lakehouse, day: dt.date, schema: str = "sales_mart") -> DataFrame:
    """Replace one date_key partition of the registered fact with rows recomputed from
    the current inputs; other partitions keep their files. A date without orders ends
    with an empty partition."""
    key = int(day.strftime("%Y%m%d"))
    fact = marts.sales_fact(lh.consolidated).where(F.col("date_key") == key)
    view = f"_reload_{key}"
    fact.drop("date_key").createOrReplaceTempView(view)
    cols = ", ".join(c for c in fact.columns if c != "date_key")
    spark.sql(f"INSERT OVERWRITE TABLE {cat.qualified(schema, 'sales_fact')} PARTITION (date_key = {key}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(f"{schema}.sales_fact")
    return spark.table(cat.qualified(schema, "sales_fact")).where(F.col("date_key") == key).select(*fact.columns)


def daily_partition_reload_query(spark: SparkSession, folder: str, day: dt.date = dt.date(2025, 6, 15)) -> DataFrame:
    lh = Lakehouse(spark, folder)
    out = job_dir(spark, "sales_mart_reload")
    sales_mart_job(spark, lh, out, schema="sales_mart_reload")
    reload_fact_date(spark, lh, day, schema="sales_mart_reload")
    return reload_fact_date(spark, lh, day, schema="sales_mart_reload")


def masked_contacts_query(spark: SparkSession, folder: str, salt: str = "") -> DataFrame:
    lh = Lakehouse(spark, folder)
    crm_norm = lh.contacts.where(F.col("source") == "crm")
    return privacy.masked_contacts(lh.crm_latest, crm_norm, salt)


def masked_transactions_query(spark: SparkSession, folder: str) -> DataFrame:
    return privacy.masked_transactions(Lakehouse(spark, folder).consolidated)


def spend_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return marts.spend_summary(Lakehouse(spark, folder).consolidated)


def customer_360_query(spark: SparkSession, folder: str) -> DataFrame:
    lh = Lakehouse(spark, folder)
    return marts.customer_360(lh.customer_dim, marts.spend_summary(lh.consolidated))


def rolling_spend_query(spark: SparkSession, folder: str) -> DataFrame:
    return marts.rolling_spend(Lakehouse(spark, folder).consolidated)


def top_products_query(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return marts.top_products(marts.with_products(live_orders(spark, folder), product_catalog(spark, folder)), k)


def monthly_channel_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_channel_revenue(live_orders(spark, folder))


def segment_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    lh = Lakehouse(spark, folder)
    return marts.segment_revenue(lh.consolidated, lh.links, identity.contact_history(_t(spark, folder, "crm_contacts")))


def daily_active_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_active_customers(Lakehouse(spark, folder).consolidated)


def cross_source_overlap_query(spark: SparkSession, folder: str) -> DataFrame:
    return marts.cross_source_overlap(Lakehouse(spark, folder).links)


def orphan_references_query(spark: SparkSession, folder: str) -> DataFrame:
    return marts.orphan_references(
        live_orders(spark, folder), _t(spark, folder, "shop_a_products"), _t(spark, folder, "shop_a_customers"),
        _t(spark, folder, "shop_b_products"), _t(spark, folder, "shop_b_customers"),
    )


def customer_clusters_query(spark: SparkSession, folder: str, k: int = 5, seed: int = 7) -> DataFrame:
    return analytics.cluster_customers(Lakehouse(spark, folder).consolidated, k, seed)


def product_association_query(spark: SparkSession, folder: str, min_customers: int = 3) -> DataFrame:
    return analytics.product_associations(Lakehouse(spark, folder).consolidated, min_customers)


def co_purchase_reachability_query(spark: SparkSession, folder: str, max_hops: int = 4) -> DataFrame:
    cons = Lakehouse(spark, folder).consolidated
    return analytics.reachable(analytics.co_purchase_edges(cons), analytics.top_customers(cons), max_hops)


# ------------------------------------------------------------------ DuckDB statements

_A_ORDERED = (r"CASE WHEN regexp_full_match(after.ordered_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') "
              r"THEN try_strptime(substr(after.ordered_at, 1, 26), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END")
_B_CREATED = r"CASE WHEN regexp_full_match(created, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(created, '%d/%m/%Y %H:%M') END"

# Distinct changes of both shops in the common change schema.
STANDARDIZED_CHANGES_CTE = f"""
WITH a AS (SELECT DISTINCT ON (lsn) * FROM shop_a_changes),
b AS (SELECT DISTINCT ON (change_id) * FROM shop_b_changes),
std AS (
  SELECT 'shop_a' AS source, lsn AS change_seq, CASE WHEN op = 'd' THEN 'delete' WHEN op IN ('r', 'c', 'u') THEN 'upsert' END AS op,
    order_id, to_timestamp(ts_ms / 1000.0) AS committed_at, ingested_at AS arrived_at,
    CASE WHEN op <> 'd' THEN after.cust_no END AS source_customer_id,
    CASE WHEN op <> 'd' THEN after.product_code END AS product_code,
    CASE WHEN op <> 'd' THEN ({_A_ORDERED})::TIMESTAMPTZ END AS ordered_at,
    CASE WHEN op <> 'd' THEN after.amount END AS net_amount,
    CASE WHEN op <> 'd' THEN after.quantity END AS quantity,
    CASE WHEN op <> 'd' THEN lower(trim(after.channel)) END AS channel,
    CASE WHEN op <> 'd' THEN after.status END AS status
  FROM a
  UNION ALL
  SELECT 'shop_b', change_id, CASE WHEN action = 'DELETE' THEN 'delete' WHEN action IN ('INSERT', 'UPDATE') THEN 'upsert' END,
    id, committed_at, received_at,
    CASE WHEN action <> 'DELETE' THEN customer_id END,
    CASE WHEN action <> 'DELETE' THEN sku END,
    CASE WHEN action <> 'DELETE' THEN ({_B_CREATED})::TIMESTAMPTZ END,
    CASE WHEN action <> 'DELETE' THEN total_cents / 100.0 END,
    CASE WHEN action <> 'DELETE' THEN qty END,
    CASE WHEN action <> 'DELETE' THEN lower(trim(sales_channel)) END,
    CASE WHEN action <> 'DELETE' THEN state END
  FROM b
), live AS (
  SELECT source, order_id, source_customer_id, product_code, ordered_at, net_amount, quantity, channel, status,
    committed_at AS changed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY source, order_id ORDER BY change_seq DESC) AS rn FROM std)
  WHERE rn = 1 AND op = 'upsert'
)"""

SHOP_A_CURRENT_ORDERS_SQL = """
SELECT order_id, after.cust_no AS cust_no, after.product_code AS product_code, after.ordered_at AS ordered_at,
  after.amount AS amount, after.quantity AS quantity, after.channel AS channel, after.status AS status,
  lsn AS last_lsn, to_timestamp(ts_ms / 1000.0) AS changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) AS rn FROM shop_a_changes)
WHERE rn = 1 AND op <> 'd'"""

SHOP_B_CURRENT_SALES_SQL = """
SELECT id, customer_id, sku, created, total_cents, qty, sales_channel, state, change_id AS last_change_id,
  committed_at AS changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_id DESC) AS rn FROM shop_b_changes)
WHERE rn = 1 AND action <> 'DELETE'"""

ORDERS_CURRENT_STATE_SQL = STANDARDIZED_CHANGES_CTE + "\nSELECT * FROM live"

# Changes that arrived before December 2025: the last one of each order, and their number.
ORDER_BATCHES_MERGED_SQL = STANDARDIZED_CHANGES_CTE + """
SELECT source, change_seq, op, order_id, committed_at, source_customer_id, product_code, ordered_at, net_amount, quantity, channel, status, n
FROM (SELECT *, COUNT(*) OVER (PARTITION BY source, order_id) AS n, ROW_NUMBER() OVER (PARTITION BY source, order_id ORDER BY change_seq DESC) AS back
      FROM std WHERE arrived_at < TIMESTAMPTZ '2025-12-01 00:00:00+00') WHERE back = 1"""

CHANGES_STANDARDIZED_SQL = STANDARDIZED_CHANGES_CTE + """
SELECT source, change_seq, op, order_id, committed_at, source_customer_id, product_code, ordered_at, net_amount,
  quantity, channel, status FROM std"""

ORDERS_SILVER_SQL = STANDARDIZED_CHANGES_CTE + "\nSELECT source, change_seq, op, order_id, committed_at, arrived_at FROM std"

SHOP_A_BRONZE_SQL = "SELECT * FROM shop_a_changes"

HOURLY_CREATED_SQL = """
SELECT to_timestamp(floor(ts_ms / 3600000) * 3600) AS window_start, to_timestamp(floor(ts_ms / 3600000) * 3600 + 3600) AS window_end,
  COUNT(*) AS n_created, COALESCE(SUM(after.amount), 0.0) AS created_amount
FROM (SELECT DISTINCT ON (lsn) * FROM shop_a_changes) WHERE op IN ('c', 'r')
GROUP BY floor(ts_ms / 3600000)"""

MONTHLY_CHANNEL_REVENUE_SQL = STANDARDIZED_CHANGES_CTE + """
, m AS (SELECT *, strftime(ordered_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM live WHERE ordered_at IS NOT NULL)
SELECT CASE GROUPING(month, source, channel) WHEN 0 THEN 'channel' WHEN 1 THEN 'source' ELSE 'month' END AS level,
  month, source, channel, COUNT(*) AS n_orders, COALESCE(SUM(net_amount), 0.0) AS revenue
FROM m GROUP BY GROUPING SETS ((month, source, channel), (month, source), (month))"""

CRM_LATEST_SQL = """
SELECT crm_id, first_name, last_name, email, phone, age, gender, city, state, postal_code, address_line, segment,
  created_at, updated_at, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY crm_id ORDER BY updated_at DESC) AS rn FROM crm_contacts) WHERE rn = 1"""

CRM_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (crm_id, updated_at) * FROM crm_contacts)
SELECT crm_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY crm_id ORDER BY updated_at) AS valid_to,
  lead(updated_at) OVER (PARTITION BY crm_id ORDER BY updated_at) IS NULL AS is_current,
  email, phone, segment, city, postal_code FROM v"""

DATE_DIMENSION_SQL = STANDARDIZED_CHANGES_CTE + """
, bounds AS (SELECT MIN((ordered_at AT TIME ZONE 'UTC')::DATE) AS lo, MAX((ordered_at AT TIME ZONE 'UTC')::DATE) AS hi
             FROM live WHERE ordered_at IS NOT NULL),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM bounds)
SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_key, d AS date, year(d)::INT AS year, month(d)::INT AS month,
  day(d)::INT AS day, weekofyear(d)::INT AS iso_week, isodow(d)::INT AS day_of_week, isodow(d) IN (6, 7) AS is_weekend
FROM days"""


def _label_sql(c: str) -> str:
    return f"NULLIF(lower(trim(regexp_replace(nfc_normalize({c}), '\\s+', ' ', 'g'))), '')"


# Unified catalog rows of both shops.
PRODUCT_CATALOG_SQL = f"""
WITH u AS (
  SELECT 'shop_a' AS source, product_code AS code, {_label_sql('category')} AS category_norm,
    {_label_sql('description')} AS name_norm, list_price::DOUBLE AS price FROM shop_a_products
  UNION ALL
  SELECT 'shop_b', sku, {_label_sql("split_part(category_path, '>', 1)")}, {_label_sql('title')}, price_cents / 100.0
  FROM shop_b_products)
SELECT source, code,
  CASE WHEN category_norm IS NOT NULL THEN sha256(category_norm || '|' || COALESCE(name_norm, ''))
       ELSE sha256(source || ':' || code) END AS product_unified_id,
  category_norm, name_norm, price FROM u"""

PRODUCT_DIMENSION_SQL = f"""
WITH c AS ({PRODUCT_CATALOG_SQL})
SELECT product_unified_id, MIN(category_norm) AS category_norm, MIN(name_norm) AS name_norm,
  COALESCE(list_sort(list(code) FILTER (WHERE source = 'shop_a')), []) AS shop_a_codes,
  COALESCE(list_sort(list(code) FILTER (WHERE source = 'shop_b')), []) AS shop_b_skus,
  COUNT(DISTINCT source)::INT AS n_sources, MIN(price) AS min_price
FROM c GROUP BY product_unified_id"""


def _email_sql(c: str) -> str:
    return f"NULLIF(lower(regexp_replace(nfc_normalize({c}), '^\\s+|\\s+$', '', 'g')), '')"


def _phone_sql(c: str) -> str:
    d = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    d2 = f"CASE WHEN length({d}) = 12 AND starts_with({d}, '52') THEN substr({d}, 3) ELSE {d} END"
    return f"CASE WHEN length({d2}) = 10 THEN {d2} END"


def _name_sql(c: str) -> str:
    swapped = f"CASE WHEN contains({c}, ',') THEN regexp_extract({c}, '^[^,]*,(.*)$', 1) || ' ' || split_part({c}, ',', 1) ELSE {c} END"
    return f"NULLIF(trim(regexp_replace(lower(strip_accents({swapped})), '\\s+', ' ', 'g')), '')"


# Normalized contact keys of every customer record (CRM latest versions and both shops).
CONTACTS_NORMALIZED_SQL = f"""
WITH crm AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crm_id ORDER BY updated_at DESC) AS rn
                            FROM crm_contacts) WHERE rn = 1)
SELECT 'crm' AS source, crm_id AS source_id, {_email_sql('email')} AS email_norm, {_phone_sql('phone')} AS phone_norm,
  {_name_sql("concat_ws(' ', first_name, last_name)")} AS name_norm FROM crm
UNION ALL
SELECT 'shop_a', cust_no, {_email_sql('email_address')}, {_phone_sql('phone_number')}, {_name_sql('full_name')} FROM shop_a_customers
UNION ALL
SELECT 'shop_b', id, {_email_sql('contact_email')}, {_phone_sql('mobile')}, {_name_sql('name')} FROM shop_b_customers"""

ORPHAN_ORDER_REFERENCES_SQL = STANDARDIZED_CHANGES_CTE + """
, flags AS (
  SELECT source, order_id, product_code, source_customer_id,
    NOT EXISTS (SELECT 1 FROM shop_a_products p WHERE live.source = 'shop_a' AND p.product_code = live.product_code)
      AND NOT EXISTS (SELECT 1 FROM shop_b_products p WHERE live.source = 'shop_b' AND p.sku = live.product_code) AS missing_product,
    NOT EXISTS (SELECT 1 FROM shop_a_customers c WHERE live.source = 'shop_a' AND c.cust_no = live.source_customer_id)
      AND NOT EXISTS (SELECT 1 FROM shop_b_customers c WHERE live.source = 'shop_b' AND c.id = live.source_customer_id) AS missing_customer
  FROM live)
SELECT * FROM flags WHERE missing_product OR missing_customer"""

# Connected components of records sharing a normalized email or phone, labelled by the
# smallest source:source_id; the reachability closure is fine for a test oracle only.
CUSTOMER_LINKS_CTE = f"""
WITH RECURSIVE c AS ({CONTACTS_NORMALIZED_SQL}),
n AS (SELECT source, source_id, source || ':' || source_id::VARCHAR AS node, email_norm, phone_norm FROM c),
e AS (SELECT a.node AS x, b.node AS y FROM n a JOIN n b ON a.email_norm = b.email_norm
      UNION SELECT a.node, b.node FROM n a JOIN n b ON a.phone_norm = b.phone_norm),
r(node, lab) AS (SELECT node, node FROM n UNION SELECT e.y, r.lab FROM r JOIN e ON e.x = r.node),
links AS (SELECT n.source, n.source_id, MIN(r.lab) AS customer_unified_id FROM n JOIN r USING (node)
          GROUP BY n.source, n.source_id)"""

CUSTOMER_UNIFICATION_SQL = CUSTOMER_LINKS_CTE + "\nSELECT * FROM links"

CROSS_SOURCE_OVERLAP_SQL = CUSTOMER_LINKS_CTE + """
, per AS (SELECT customer_unified_id, array_to_string(list_sort(list(DISTINCT source)), '+') AS sources, COUNT(*) AS n
          FROM links GROUP BY customer_unified_id)
SELECT sources, (length(sources) - length(replace(sources, '+', '')) + 1)::INT AS n_sources,
  COUNT(*) AS n_customers, SUM(n) AS n_records FROM per GROUP BY sources"""
