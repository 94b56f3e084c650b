"""The sales mart and its reports over a small retail folder. All rows are made up, and the answers worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import marts
from lakeloom.plans import lakehouse as L
from lakeloom.session import job_dir
from lakeloom.sinks.files import list_data_files
from tests.comparison import spark_rows

CRM = ("crm_id long, first_name string, last_name string, email string, phone string, age int, gender string, city string, state string, "
       "postal_code string, address_line string, segment string, created_at timestamp, updated_at timestamp, extracted_at timestamp")
A_CHANGE = ("lsn long, op string, ts_ms long, order_id long, after struct<order_id:long,cust_no:long,product_code:string,ordered_at:string,"
            "amount:double,quantity:int,channel:string,status:string>, ingested_at timestamp")
B_CHANGE = ("change_id long, lsn string, action string, committed_at timestamp, id long, customer_id long, sku string, created string, "
            "total_cents long, qty int, sales_channel string, state string, received_at timestamp")


def at(day, hour=12, month=3):
    return dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)


def a_change(seq, op, order, day=None, customer=1, product="A-1", amount=10.0, arrived=None):
    after = (order, customer, product, f"2025-03-{day:02} 10:00:00.0000000", amount, 1, " Web ", "paid") if op != "d" else None
    return (seq, op, int(at(seq).timestamp() * 1000), order, after, at(arrived or seq))


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    jan = at(1, month=1)
    tables = {
        "crm_contacts": (CRM, [
            (1, "Ana", "Paz", "ANA@x.example", "55 1234 5678", 30, "F", "Leon", "GTO", "37000", "Road 1", "gold", jan, at(1), at(2)),
            (1, "Ana", "Paz", "ana@x.example", "55 1234 5678", 31, "F", "Leon", "GTO", "37000", "Road 1", "vip", jan, at(5), at(6)),
            (2, "Bo", "Li", None, None, None, None, None, None, None, None, None, jan, at(1), at(2))]),
        "shop_a_customers": ("cust_no long, full_name string, email_address string, phone_number string, zip string, registered_on timestamp",
                             [(1, "PAZ, ANA", " ana@x.example ", None, "37000", jan), (2, "Guest", None, None, None, jan)]),
        "shop_b_customers": ("id long, name string, contact_email string, mobile string, city string, created timestamp",
                             [(1, "Ana Paz", None, "+52 5512345678", "Leon", jan)]),
        "shop_a_products": ("product_code string, description string, category string, brand string, list_price double, currency string, updated_at timestamp",
                            [("A-1", "Lamp", "Home", "L", 5.0, "MXN", jan), ("A-2", "Chair", None, "C", 9.0, "MXN", jan)]),
        "shop_b_products": ("sku string, title string, category_path string, price_cents long, is_active boolean", [("s1", " LAMP", "home > light", 450, True)]),
        "shop_a_changes": (A_CHANGE, [
            a_change(1, "c", 10, day=1), a_change(2, "c", 11, day=1, product="A-2", amount=300.0), a_change(3, "u", 10, day=2, amount=20.0),
            a_change(3, "u", 10, day=2, amount=20.0), a_change(4, "c", 12, day=2, customer=2, amount=None), a_change(5, "d", 11),
            # Overtaken by change 3 before it arrives.
            a_change(2 + 20, "c", 13, day=20, customer=9, product="A-9", amount=1500.0)]),
        "shop_b_changes": (B_CHANGE, [
            (1, "0/1", "INSERT", at(3), 10, 1, "s1", "02/03/2025 09:00", 5000, 2, "app", "paid", at(3)),
            (2, "0/2", "INSERT", at(4), 20, 1, "s1", None, 700, 1, "app", "open", at(9))]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(frame, *columns):
    return sorted((tuple(r) for r in (frame.select(*columns) if columns else frame).collect()), key=repr)


ANA = "crm:1"


def fact_rows(frame):
    return rows(frame, "source", "order_id", "date_key", "customer_unified_id", "quantity", "net_amount")


FACT = [("shop_a", 10, 20250302, ANA, 1, 20.0), ("shop_a", 12, 20250302, "shop_a:2", 1, None), ("shop_a", 13, 20250320, None, 1, 1500.0),
        ("shop_b", 10, 20250302, ANA, 2, 50.0), ("shop_b", 20, None, ANA, 1, 7.0)]


def test_mart_job_twice_and_one_day_again(spark, shop):
    for _ in range(2):
        assert fact_rows(L.sales_mart_query(spark, shop)) == FACT
    assert spark.table("sales_mart.dim_date").count() == 19
    assert rows(spark.table("sales_mart.dim_product"), "category_norm", "name_norm", "shop_a_codes", "shop_b_skus", "n_sources", "min_price") == [
        ("home", "lamp", ["A-1"], ["s1"], 2, 4.5), (None, "chair", ["A-2"], [], 1, 9.0)]
    assert spark.sql("SELECT SUM(net_amount) FROM sales_mart.sales_fact f JOIN sales_mart.dim_date d ON f.date_key = d.date_key WHERE d.day = 2").first()[0] == 70.0


def test_reload_leaves_other_dates_alone(spark, shop):
    lh = L.Lakehouse(spark, shop)
    out = job_dir(spark, "reload_test", fresh=True)
    L.sales_mart_job(spark, lh, out, schema="reload_test")

    def files():
        return {f: os.stat(f.removeprefix("file:")).st_mtime_ns for f in list_data_files(spark, f"{out}/sales_fact")}

    before = files()
    for _ in range(2):
        assert fact_rows(L.reload_fact_date(spark, lh, dt.date(2025, 3, 2), schema="reload_test")) == [r for r in FACT if r[2] == 20250302]
    assert L.reload_fact_date(spark, lh, dt.date(2025, 3, 7), schema="reload_test").count() == 0
    after = files()
    assert {f: t for f, t in before.items() if "date_key=20250302" not in f} == {f: t for f, t in after.items() if "date_key=20250302" not in f}
    assert before != after and fact_rows(spark.table("reload_test.sales_fact")) == FACT
    spark.sql("DROP SCHEMA reload_test CASCADE")


def test_masked_views_show_no_personal_data(spark, shop):
    import hashlib

    contacts = L.masked_contacts_query(spark, shop, salt="pepper")
    digest = hashlib.sha256(b"pepperana@x.example").hexdigest()
    assert rows(contacts) == [(1, digest, "******5678", "37", "Leon", "GTO", "vip", 31), (2, *[None] * 7)]
    orders = L.masked_transactions_query(spark, shop)
    assert {"order_id", "net_amount", "quantity", "source_customer_id"}.isdisjoint(orders.columns)
    bands = dict(rows(orders, "order_ref", "amount_band"))
    want = {("shop_a", 10): "under_50", ("shop_a", 12): None, ("shop_a", 13): "1000_plus", ("shop_b", 10): "50_to_200", ("shop_b", 20): "under_50"}
    assert bands == {hashlib.sha256(f"{s}:{i}".encode()).hexdigest(): band for (s, i), band in want.items()}
    shown = " ".join(map(str, contacts.collect() + orders.collect()))
    assert not any(secret in shown for secret in ("ana@", "55123", "Road", "Paz"))


def test_customer_reports(spark, shop):
    assert rows(L.customer_dimension_query(spark, shop)) == [
        (ANA, 3, True, True, True, "ana@x.example", "5512345678", "vip"), ("crm:2", 1, True, False, False, None, None, None),
        ("shop_a:2", 1, False, True, False, None, None, None)]
    summary = rows(L.spend_summary_query(spark, shop), "customer_unified_id", "n_orders", "total_net_amount", "n_sources", F.hour("first_order_at"), F.hour("last_order_at"))
    assert summary == [(ANA, 3, 77.0, 2, 9, 10), ("shop_a:2", 1, 0.0, 1, 10, 10)]
    wide = rows(L.customer_360_query(spark, shop), "customer_unified_id", "crm_segment", "crm_city", "crm_age", "n_orders", "total_net_amount")
    assert wide == [(ANA, "vip", "Leon", 31, 3, 77.0), ("crm:2", None, None, None, 0, 0.0), ("shop_a:2", None, None, None, 1, 0.0)]
    assert rows(L.daily_active_customers_query(spark, shop)) == [(dt.date(2025, 3, 2), 3, 2)]


def test_rolling_spend_reaches_back_thirty_days(spark):
    orders = [("c", at(1), 1.0), ("c", at(1), None), ("c", at(30), 2.0), ("c", at(31), 4.0), ("d", at(31), 8.0), (None, at(1), 9.0)]
    table = spark.createDataFrame(orders, "customer_unified_id string, ordered_at timestamp, net_amount double")
    assert rows(marts.rolling_spend(table), "customer_unified_id", F.dayofmonth("day"), "day_amount", "day_orders", "rolling_30d_amount") == [
        ("c", 1, 1.0, 2, 1.0), ("c", 30, 2.0, 1, 3.0), ("c", 31, 4.0, 1, 6.0), ("d", 31, 8.0, 1, 8.0)]


def test_top_products_and_arrival_lag(spark, shop):
    top = rows(L.top_products_query(spark, shop, k=1), "month", "rank", "revenue", "n_orders")
    assert top == [("2025-03", 1, 70.0, 2)]
    lag = rows(L.arrival_lag_query(spark, shop).where("source = 'shop_b'"))
    assert lag == [("shop_b", dt.date(2025, 3, 3), 1, 0, 0.0, 0.0), ("shop_b", dt.date(2025, 3, 4), 1, 1, 432000.0, 432000.0)]


def test_daily_loads(spark, shop, scratch):
    lh, changes = L.Lakehouse(spark, shop), L.standardized_changes(spark, shop)
    day = {i: dt.date(2025, 3, i) for i in range(1, 23)}
    want = [(day[1], 20250301, 1, 0, 0), (day[2], 20250301, 1, 0, 0), (day[3], 20250301, 0, 0, 1), (day[3], 20250302, 2, 0, 0), (day[4], 20250302, 1, 0, 0),
            (day[5], 20250301, 0, 0, 1), (day[9], None, 1, 0, 0), (day[22], 20250320, 1, 0, 0)]
    whole = L.daily_load_job(spark, changes, lh.links, lh.catalog, f"{scratch}/whole")
    assert rows(whole) == sorted(want, key=repr)
    parts = []
    for part in ("arrived_at < '2025-03-04'", "arrived_at >= '2025-03-04'", "true"):
        parts.append(rows(L.daily_load_job(spark, changes.where(part), lh.links, lh.catalog, f"{scratch}/parts")))
    assert sorted(parts[0] + parts[1], key=repr) == sorted(want, key=repr) and parts[2] == []
    fact = spark_rows(marts.sales_fact(lh.consolidated))
    for path in ("whole", "parts"):
        loaded = L.read_loaded_fact(spark, f"{scratch}/{path}")
        assert spark_rows(loaded.select("source", "order_id", "date_key", "customer_unified_id", "product_unified_id", "quantity", "net_amount")) == fact
