"""Station, payment and graph reports on small made-up rows, with answers worked out by hand."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from lakeloom.operators import analytics, feed, payments
from lakeloom.plans import payments as payment_plans
from lakeloom.plans import stations
from lakeloom.sinks.files import hadoop_fs, list_data_files, overwrite_parquet

SNAPSHOTS = "snapshot_id long, feed_url string, fetched_at timestamp, http_status int, body string"
NOON = 1_741_521_600  # 2025-03-09 12:00:00 UTC


def rows(frame, *columns):
    return sorted((tuple(r) for r in (frame.select(*columns) if columns else frame).collect()), key=repr)


def record(station, bikes, docks, reported, **more):
    return {"station_id": station, "num_bikes_available": bikes, "num_docks_available": docks, "last_reported": reported, **more}


def write_snapshots(spark, folder):
    bodies = [
        ("u", 0, [record(1, 2, 0, NOON), record(2, 0, 4, NOON - 7200, is_renting=1), {"station_id": 3}]),
        ("u", 60, [record(1, 4, 3, NOON + 50), record("2", 0, 5, NOON - 7200, is_renting=0, num_docks_disabled=2)]),
        ("v", 120, [record(1, 0, 1, NOON + 3600), record(5, 1, 1, 0)]),
    ]
    table = [(i, url, dt.datetime.fromtimestamp(NOON + s, dt.timezone.utc), 200, json.dumps({"data": {"stations": r}})) for i, (url, s, r) in enumerate(bodies)]
    spark.createDataFrame(table, SNAPSHOTS).write.parquet(f"{folder}/station_snapshots.parquet")


def test_station_reports(spark, scratch):
    write_snapshots(spark, scratch)
    assert rows(stations.stations_exploded_query(spark, scratch))[:3] == [(0, 0, "1", 4), (0, 1, "2", 5), (0, 2, "3", 1)]
    frequency = {(u, k): (n, of) for u, k, n, of in rows(stations.key_frequency_query(spark, scratch))}
    assert frequency["u", "station_id"] == (5, 5) and frequency["u", "last_reported"] == (4, 5) and frequency["u", "num_docks_disabled"] == (1, 5)
    assert ("v", "is_renting") not in frequency and frequency["v", "last_reported"] == (2, 2)
    latest = rows(stations.latest_status_query(spark, scratch), "station_id", "bikes_available", "docks_available", "total_capacity", "is_renting", "snapshot_id")
    assert latest == [(1, 0, 1, 1, False, 2), (2, 0, 5, 7, False, 1), (5, 1, 1, 2, False, 2)]
    assert rows(stations.stale_reports_query(spark, scratch)) == [(1, 3, 0, 10), (2, 2, 2, 7260), (5, 1, 1, NOON + 120)]
    hourly = rows(stations.hourly_availability_query(spark, scratch).where("station_id = 1"), F.date_format("hour", "HH"), "n_reports", "avg_bikes", "avg_docks", "min_bikes")
    assert hourly == [("12", 2, 3.0, 1.5, 2), ("13", 1, 0.0, 1.0, 0)]
    assert rows(stations.empty_full_share_query(spark, scratch).where("station_id < 3")) == [(1, 3, 1 / 3, 1 / 3), (2, 2, 1.0, 0.0)]


def test_latest_status_breaks_ties(spark):
    same = dict(last_reported=5, last_reported_at="x", total_capacity=1, is_renting=True, is_returning=True, docks_available=1, station_id=1)
    at = dt.datetime(2025, 1, 1)
    table = [dict(same, fetched_at=at, snapshot_id=s, position=p, bikes_available=b) for s, p, b in [(1, 0, 1), (2, 1, 2), (2, 0, 3)]]
    assert feed.latest_status(spark.createDataFrame(table)).first().bikes_available == 3


def write_payments(spark, folder):
    lines = [("a", "m", "c", "10", "paid", "2025-01-05", None), ("a", "m", "c", "10", "paid", "2025-01-05", None), ("a", "m", "c", "x", "paid", "2025-01-05", None),
             ("b", "m", "c", None, "0xFFFF", "2025-1-5", None), ("NA", "m", "c", "5", "paid", "2025-01-06", None), ("NA", None, "c", "7", "paid", "2025-01-06", None)]
    table = [(*line, f"o{i % 2}", i + 2) for i, line in enumerate(lines)]
    schema = "id string, name string, company_id string, amount string, status string, created_at string, paid_at string, source_object string, line_number long"
    spark.createDataFrame(table, schema).write.parquet(f"{folder}/payment_records.parquet")


def test_payment_reports_and_tables(spark, scratch):
    write_payments(spark, scratch)
    assert rows(payment_plans.profile_shape_query(spark, scratch)) == [(6, 7)]
    assert rows(payment_plans.duplicate_ids_query(spark, scratch)) == [("a", 3, 2, 2)]
    first, second = dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 6)
    totals = [("m", first, 20.0, 3, 20.0 / 3), ("m", second, 5.0, 0, 5.0)]
    for query in (payment_plans.totals_parquet_overwrite_query, payment_plans.totals_table_scan_query):
        assert rows(query(spark, scratch)) == totals
    for _ in range(2):
        found = payment_plans.detail_job_query(spark, scratch)
        assert rows(found, "id", "name", "amount", "status") == [
            ("a", "m", 10.0, "paid"), ("a", "m", 10.0, "paid"), ("b", "m", 0.0, "desconocido"), (None, "m", 5.0, "paid"), (None, None, 7.0, "paid")]


def test_overwriting_replaces_all_files(spark, scratch):
    overwrite_parquet(spark.range(10).repartition(4), f"{scratch}/t")
    overwrite_parquet(spark.range(3).coalesce(1), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 3 and len(list_data_files(spark, f"{scratch}/t")) == 1


def test_approximate_quantiles_lie_within_a_hundredth_of_the_ranks(spark):
    values = list(range(5000))
    random.Random(4).shuffle(values)
    detail = spark.createDataFrame([("m", dt.datetime(2025, 1, 1), float(v)) for v in values], "name string, created_at timestamp_ntz, amount double")
    name, n, *found = payments.amount_quantiles_approx(detail).first()
    assert (name, n) == ("m", 5000) and all(abs(v + 1 - q * 5000) <= 50 for v, q in zip(found, (0.5, 0.9, 0.99)))


def test_reachable_nodes_have_their_shortest_way(spark):
    pick = random.Random(5)
    edges = {(f"c{pick.randrange(40)}", f"p{pick.randrange(40)}") for _ in range(55)}
    seeds = ["c0", "c1", "alone"]
    near, hops = [("customer", s) for s in seeds], {("customer", s): 0 for s in seeds}
    for kind, node in near:
        if hops[kind, node] < 4:
            for c, p in edges:
                after = ("product", p) if (kind, node) == ("customer", c) else ("customer", c) if (kind, node) == ("product", p) else None
                if after and after not in hops:
                    hops[after] = hops[kind, node] + 1
                    near.append(after)
    found = analytics.reachable(spark.createDataFrame(sorted(edges), "customer string, product string"), spark.createDataFrame([(s,) for s in seeds], "node_id string"), 4)
    assert {(k, n): h for k, n, h in rows(found)} == hops and 4 in hops.values()


def test_object_store_settings_reach_the_file_system(spark):
    """Settings given to the session as ``spark.hadoop.*`` are those that a store's file system is made with."""
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.lakeloomtest.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.lakeloomtest.endpoint", "http://store.example")
    fs, path = hadoop_fs(spark, "lakeloomtest://bucket/folder")
    assert fs.getConf().get("fs.lakeloomtest.endpoint") == "http://store.example" and path.toString().startswith("lakeloomtest://bucket")
