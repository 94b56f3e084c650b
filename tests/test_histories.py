"""Histories and registries, on small rows whose answers are worked out by hand."""

import datetime as dt

from lakeloom.operators import cdc, feed, marts, payments
from lakeloom.plans import lakehouse, stations
from lakeloom.plans import payments as payment_plans


def day(n):
    return dt.datetime(2025, 3, n, 12)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_outages_run_until_the_first_other_report(spark):
    reports = [(1, "01", 0, 5), (1, "02", 0, 0), (1, "03", 4, 0), (1, "04", 0, 3), (2, "01", 3, 3), (2, "02", 0, 9), (2, None, 0, 0)]
    history = spark.createDataFrame(reports, "station_id long, last_reported_at string, bikes_available long, docks_available long")
    assert rows(feed.outage_episodes(history)) == [
        (1, "empty", "01", "02", "03", 2),
        (1, "empty", "04", "04", None, 1),
        (1, "full", "02", "03", "04", 2),
        (2, "empty", "02", "02", None, 1),
    ]


def test_status_history_follows_commit_order(spark):
    def change(seq, op, order, status, at):
        return ("shop_a", seq, op, order, day(at), day(at), None, None, None, None, None, None, status)

    changes = [
        change(1, "upsert", 7, "new", 1), change(2, "upsert", 7, "new", 2), change(3, "upsert", 7, None, 3), change(4, "upsert", 7, None, 4),
        change(5, "delete", 7, None, 5), change(6, "delete", 7, None, 6), change(8, "upsert", 7, "new", 2), change(8, "upsert", 7, "new", 2),
        change(9, "delete", 8, None, 9),
    ]
    found = cdc.status_history(spark.createDataFrame(changes[::-1], cdc.CHANGE_SCHEMA))
    assert rows(found) == [
        ("shop_a", 7, 1, "new", day(1), day(3), "status"),
        ("shop_a", 7, 2, None, day(3), day(5), "delete"),
        ("shop_a", 7, 3, "new", day(2), None, None),
    ]


def test_registry_names_a_merchant_by_most_payments(spark):
    detail = [("c", "B", 1.0), ("c", "A", 2.0), ("c", None, 4.0), ("c", None, 4.0), ("d", None, 1.0), (None, "A", 9.0), ("e", "x", 1.0), ("e", "X", 1.0), ("e", "x", 1.0)]
    found = payments.merchant_registry(spark.createDataFrame(detail, "company_id string, name string, amount double"))
    assert rows(found) == [("c", "A", ["A", "B"], 4, 11.0), ("d", None, [], 1, 1.0), ("e", "x", ["X", "x"], 3, 3.0)]


def test_revenue_counts_for_the_segment_at_order_time(spark):
    orders = [(day(1), 1.0, "u"), (day(3), 2.0, "u"), (day(5), 4.0, "u"), (day(6), None, "u"), (day(9), 8.0, "u"), (day(9), 16.0, None), (None, 32.0, "u")]
    consolidated = spark.createDataFrame(orders, "ordered_at timestamp, net_amount double, customer_unified_id string")
    links = spark.createDataFrame([("crm", 1, "u"), ("crm", 2, "u"), ("shop_a", 3, "u")], "source string, source_id long, customer_unified_id string")
    versions = [(1, day(2), "gold"), (2, day(5), "late"), (1, day(5), "basic"), (2, day(8), None), (3, day(1), "other")]
    history = spark.createDataFrame(versions, "crm_id long, valid_from timestamp, segment string")
    assert rows(marts.segment_revenue(consolidated, links, history)) == [
        ("2025-03", "basic", 2, 4.0), ("2025-03", "gold", 1, 2.0), ("2025-03", None, 3, 25.0),
    ]


def test_histories_account_for_all_their_rows(spark, odd):
    assert stations.outage_episodes_query(spark, odd).where("started_at > last_seen_at or last_seen_at >= ended_at").isEmpty()
    open_orders = lakehouse.status_history_query(spark, odd).where("ended_by is null").count()
    assert open_orders == lakehouse.live_orders(spark, odd).count()
    counted = payment_plans.merchant_registry_query(spark, odd).selectExpr("sum(n_payments)").first()[0]
    assert counted == payment_plans.detail(spark, odd).where("company_id is not null").count()
    ordered = lakehouse.segment_revenue_query(spark, odd).selectExpr("sum(n_orders)").first()[0]
    assert ordered == lakehouse.live_orders(spark, odd).where("ordered_at is not null").count()
