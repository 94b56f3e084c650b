import pytest
from pyspark.sql import functions as F

from lakeloom.operators import cdc, identity, marts
from lakeloom.plans import lakehouse as L
from tests.comparison import diff, duckdb_rows, spark_rows
from tests.conftest import TABLES

ORACLE_PAIRS = [
    (L.shop_a_current_query, L.SHOP_A_CURRENT_ORDERS_SQL),
    (L.shop_b_current_query, L.SHOP_B_CURRENT_SALES_SQL),
    (L.orders_current_state_query, L.ORDERS_CURRENT_STATE_SQL),
    (L.changes_standardized_query, L.CHANGES_STANDARDIZED_SQL),
    (L.monthly_channel_revenue_query, L.MONTHLY_CHANNEL_REVENUE_SQL),
    (L.crm_latest_query, L.CRM_LATEST_SQL),
    (L.crm_history_query, L.CRM_HISTORY_SQL),
    (L.date_dimension_query, L.DATE_DIMENSION_SQL),
    (L.product_catalog_query, L.PRODUCT_CATALOG_SQL),
    (L.product_dimension_query, L.PRODUCT_DIMENSION_SQL),
    (L.contacts_query, L.CONTACTS_NORMALIZED_SQL),
    (L.orphan_references_query, L.ORPHAN_ORDER_REFERENCES_SQL),
    (L.unification_query, L.CUSTOMER_UNIFICATION_SQL),
    (L.cross_source_overlap_query, L.CROSS_SOURCE_OVERLAP_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", ORACLE_PAIRS, ids=[f.__name__ for f, _ in ORACLE_PAIRS])
def test_matches_duckdb(spark, data_root, folder_name, fn, sql):
    folder = f"{data_root}/{folder_name}"
    a, b = spark_rows(fn(spark, folder)), duckdb_rows(sql, folder, TABLES)
    assert a == b, diff(a, b)


def changes(spark, data):
    return spark.createDataFrame(data, cdc.CHANGE_SCHEMA)


def test_fold_keeps_tombstones_against_late_changes(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    rows = [("shop_a", 1, "upsert", 10, t, t, 1, "p", t, 5.0, 1, "web", "paid"),
            ("shop_a", 3, "delete", 10, t, t, None, None, None, None, None, None, None),
            ("shop_a", 2, "upsert", 10, t, t, 1, "p", t, 7.0, 1, "web", "shipped"),
            ("shop_a", 2, "upsert", 10, t, t, 1, "p", t, 7.0, 1, "web", "shipped"),
            ("shop_b", 5, "upsert", 10, t, t, 2, "q", t, 1.0, 2, "app", "open")]
    state = cdc.current_state(changes(spark, rows))
    assert state.count() == 2
    live = cdc.live_orders(state).collect()
    assert [(r.source, r.order_id) for r in live] == [("shop_b", 10)]


def test_shop_a_timestamp_truncates_to_micros(spark):
    df = spark.createDataFrame([("2025-06-20 17:19:46.9875049",), ("2025-02-30 00:00:00.0000000",), ("bad",)], "s string")
    got = [r[0] for r in df.select(cdc.shop_a_ordered_at(F.col("s")).cast("string")).collect()]
    assert got == ["2025-06-20 17:19:46.987504", None, None]


def test_resolution_merges_chains(spark):
    recs = spark.createDataFrame([
        ("crm", 1, "a@x.example", None, None), ("shop_a", 7, "a@x.example", "5512345678", None),
        ("shop_b", 3, None, "5512345678", None), ("shop_b", 4, None, None, None), ("crm", 9, None, "5500000000", None),
        ("shop_a", 8, "", "5500000001", None),
    ], "source string, source_id long, email_norm string, phone_norm string, name_norm string")
    got = {(r.source, r.source_id): r.customer_unified_id for r in identity.resolve_customers(recs).collect()}
    assert got[("shop_b", 3)] == got[("shop_a", 7)] == got[("crm", 1)] == "crm:1"
    assert got[("shop_b", 4)] == "shop_b:4" and got[("crm", 9)] == "crm:9"


def test_contact_normalization_is_idempotent(spark):
    # Made-up contact values for the test.
    df = spark.createDataFrame([(" Ana.Pérez@Mail.EXAMPLE ", "+52 (55) 1234-5678", "PÉREZ,  ANA ")], "e string, p string, n string")
    from lakeloom.functions.text import normalize_email, normalize_person_name, normalize_phone
    (r,) = df.select(normalize_email("e").alias("e"), normalize_phone("p").alias("p"), normalize_person_name("n").alias("n")).collect()
    assert (r.e, r.p, r.n) == ("ana.pérez@mail.example", "5512345678", "ana perez")
    (r2,) = spark.createDataFrame([(r.e, r.p, r.n)], "e string, p string, n string").select(
        normalize_email("e").alias("e"), normalize_phone("p").alias("p"), normalize_person_name("n").alias("n")).collect()
    assert tuple(r2) == (r.e, r.p, r.n)


def test_consolidation_preserves_orders(spark, sf001):
    lh = L.Lakehouse(spark, sf001)
    cons = lh.consolidated
    assert cons.count() == lh.live.count()
    assert cons.select("source", "order_id").distinct().count() == cons.count()
    fact = marts.sales_fact(cons)
    dates = marts.date_dimension(lh.live)
    assert fact.where(F.col("date_key").isNotNull()).join(dates, "date_key", "left_anti").count() == 0


def test_clusters_are_stable(spark, sf001):
    import numpy as np
    out = L.customer_clusters_query(spark, sf001, k=5).toPandas()
    z = out[["spend", "n_orders"]].astype(float)
    z = (z - z.mean()) / z.std(ddof=1)
    centres = z.groupby(out["cluster"]).mean()
    d = ((z.values[:, None, :] - centres.values[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(out)), [list(centres.index).index(c) for c in out["cluster"]]]
    assert (own <= d.min(axis=1) + 1e-9).all()
    assert out["cluster"].nunique() == min(5, len(z.drop_duplicates()))


def test_reachability_parity(spark, sf001):
    out = L.co_purchase_reachability_query(spark, sf001, max_hops=4)
    bad = out.where(((F.col("node_type") == "customer") & (F.col("hops") % 2 == 1))
                    | ((F.col("node_type") == "product") & (F.col("hops") % 2 == 0)))
    assert bad.count() == 0 and out.where(F.col("hops") == 0).count() == 3
