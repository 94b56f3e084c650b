"""Malformed CSV records, pulls by range, the source catalog and the feed quarantine, on small made-up inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.operators import feed
from lakeloom.operators.privacy import scan_personal_data
from lakeloom.plans import lakehouse, source_catalog
from lakeloom.sources import ranges

FIELDS = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "name", "amount")])


def test_ranges_cover_every_value_once():
    assert ranges.split_range(0, 9, 4) == [(0, 3), (3, 5), (5, 8), (8, 10)]
    for low, high, n in [(5, 5, 3), (-7, 12, 8), (1, 1000, 7)]:
        found = [v for start, stop in ranges.split_range(low, high, n) for v in range(start, stop)]
        assert found == list(range(low, high + 1)) and len(ranges.split_range(low, high, n)) == n


def test_failed_range_is_pulled_alone(spark, scratch):
    table = spark.range(100).withColumn("v", F.col("id") * 2)
    pull, asked = ranges.table_pull(table, "id"), []

    def breaks_once(start, stop):
        asked.append(start)
        rows = pull(start, stop)
        return rows.withColumn("v", F.raise_error("broken on purpose").cast("long")) if start == 50 and asked.count(50) == 1 else rows

    with pytest.raises(ranges.RangesFailed, match="range 2"):
        ranges.pull_ranges(spark, breaks_once, 0, 99, 4, scratch)
    for _ in range(2):
        stored = ranges.pull_ranges(spark, breaks_once, 0, 99, 4, scratch)
        assert sorted(r.id for r in stored.collect()) == list(range(100))
    assert sorted(asked) == [0, 25, 50, 50, 75]


def test_pulled_log_counts(spark, scratch):
    log = spark.createDataFrame([(1,), (1,), (2,), (10,)], "lsn long")
    counts = [tuple(r) for r in lakehouse.pull_changes_job(spark, log, "lsn", 4, scratch).orderBy("range_no").collect()]
    assert counts == [(0, 3, 1, 2), (1, 0, None, None), (2, 0, None, None), (3, 1, 10, 10)]
    assert lakehouse.pull_changes_job(spark, log.where("false"), "lsn", 4, f"{scratch}/none").count() == 0


def test_catalog_records_schema_changes(spark, scratch):
    people = spark.createDataFrame([(1, "", (None, 1)), (2, "a", (None, None)), (2, None, None)], "id int, name string, more struct<a:int,b:int>")
    first = source_catalog.refresh_catalog(spark, {"people": people}, scratch)
    assert [tuple(r) for r in first.orderBy("position").collect()] == [
        ("people", "id", 1, "int", 3, 0, 2), ("people", "name", 2, "string", 3, 1, 2), ("people", "more", 3, "struct<a:int,b:int>", 3, 1, 2)]
    changed = people.select(F.col("id").cast("long"), "name", F.lit(1).alias("age"))
    source_catalog.refresh_catalog(spark, {"people": changed}, scratch)
    assert sorted(tuple(r) for r in source_catalog.read_changes(spark, scratch).collect()) == [
        ("people", "age", "added", None, "int", 1), ("people", "id", "retyped", "int", "bigint", 1),
        ("people", "more", "dropped", "struct<a:int,b:int>", None, 1)]


def test_profiles_merge(spark):
    a, b = [source_catalog.profile_columns(spark.range(*r).toDF("id"), "t") for r in ((0, 5000), (4000, 9000))]
    merged = source_catalog.merge_profiles(a, b).withColumn("n", F.hll_sketch_estimate("sketch")).first()
    assert merged.n_rows == 10_000 and abs(merged.n - 9000) < 0.05 * 9000
    assert source_catalog.merge_profiles(a.where("false"), b).first().n_rows == 5000


def test_feed_quarantine(spark):
    good = '{"station_id": "1", "num_bikes_available": 1, "num_docks_available": 2.5, "last_reported": 5}'
    bodies = [(200, '{"data": {"stations": [%s, 7, {"station_id": "A7", "num_bikes_available": null, "num_docks_available": 1, '
                    '"last_reported": 1, "num_docks_disabled": "x"}, {"station_id": 1, "last_reported": null}]}}' % good),
              (500, "{}"), (200, None), (200, "{"), (200, "{}"), (200, '{"data": {"stations": []}}')]
    rows = [(i, "u", dt.datetime(2025, 3, 9), status, body) for i, (status, body) in enumerate(bodies)]
    snaps = spark.createDataFrame(rows, "snapshot_id long, feed_url string, fetched_at timestamp, http_status int, body string")
    found = {(r.snapshot_id, r.position): (r.reason, r.bad_keys) for r in feed.quarantined(snaps).collect()}
    assert found == {
        (0, 1): ("missing_key", ["last_reported", "num_bikes_available", "num_docks_available", "station_id"]),
        (0, 2): ("bad_value", ["num_bikes_available", "num_docks_disabled", "station_id"]),
        (0, 3): ("missing_key", ["num_bikes_available", "num_docks_available"]),
        (1, None): ("http_status", []), (2, None): ("not_json", []), (3, None): ("not_json", []), (4, None): ("no_station_list", [])}
    assert feed.typed_records(snaps).count() == 1


def test_personal_data_is_counted_by_kind(spark):
    """Made-up addresses and numbers; the card numbers are well-known test numbers."""
    values = ["a@b.c", " x.y@mail.example ", "a@.b.c", "a@b.", "a@.b", "a b@c.d", "a@b@c.d", "@b.c", "a@b c.d", "55 1234 5678", "+52 (55) 1234-5678", "53 5512345678",
              "55.1234.567", "4111 1111 1111 1111", "4111-1111-1111-1112", "4222222222222", "5500000000000004x", "", None]
    table = spark.createDataFrame([(i, v, (v, i)) for i, v in enumerate(values)], "id long, text string, more struct<note:string,n:long>")
    found = sorted(tuple(r) for r in scan_personal_data(table, "t").collect())
    assert found == [("t", "more.note", 18, 3, 2, 2), ("t", "text", 18, 3, 2, 2)]
