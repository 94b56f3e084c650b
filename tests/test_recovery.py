"""Multi-part inputs, failed and repeated writes, other session zones, and changed table locations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeloom.functions.dates import parse_local_timestamp
from lakeloom.operators import feed
from lakeloom.operators.exports import json_records
from lakeloom.plans import lakehouse, payments, stations, streams
from lakeloom.streaming import cdc
from tests.comparison import spark_rows

SOURCES = ("payment_records", "station_snapshots", "shop_a_changes", "shop_b_changes")


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The smallest tables, each stored as a folder of three files."""
    import os

    folder = str(tmp_path_factory.mktemp("parts"))
    for name in SOURCES:
        spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_tables_of_several_parts(spark, parts):
    pairs = [
        (streams.payments_stream_totals_query, payments.daily_totals_query),
        (streams.station_feed_stream_query, stations.station_history_query),
        (streams.orders_state_stream_query, lakehouse.orders_current_state_query),
    ]
    for stream, batch in pairs:
        expected = spark_rows(batch(spark, parts))
        assert expected and spark_rows(stream(spark, parts)) == expected
    raw = spark.read.parquet(f"{parts}/shop_a_changes.parquet")
    assert streams.cdc_bronze_stream_query(spark, parts).count() == raw.count()
    silver = streams.orders_silver_stream_query(spark, parts)
    assert spark_rows(silver) == spark_rows(lakehouse.changes_standardized_query(spark, parts).join(silver, ["source", "change_seq"]).select(*[silver[c] for c in silver.columns]))
    created = raw.dropDuplicates(["lsn"]).where("op in ('c', 'r')").count()
    assert streams.hourly_sales_stream_query(spark, parts).agg(F.sum("n_created")).first()[0] == created


def test_replayed_window_batch_loses_nothing(spark, scratch):
    def batch(*rows, broken=False):
        table = spark.createDataFrame([(dt.datetime(2025, 1, 1, h), dt.datetime(2025, 1, 1, h + 1), n, 1.0) for h, n in rows],
                                      "window_start timestamp, window_end timestamp, n_created long, created_amount double")
        return table.withColumn("n_created", F.raise_error("broken on purpose").cast("long")) if broken else table

    cdc.write_batch(batch((1, 5), (2, 6)), scratch, 0)
    with pytest.raises(Exception, match="broken on purpose"):
        cdc.write_batch(batch((2, 7), (3, 1), broken=True), scratch, 1)
    for _ in range(2):
        cdc.write_batch(batch((2, 7), (3, 1)), scratch, 1)
    assert {r.window_start.hour: r.n_created for r in cdc.read_hourly(spark, scratch).collect()} == {1: 5, 2: 7, 3: 1}


@pytest.mark.parametrize("zone", ["Africa/Cairo", "America/New_York"])
def test_session_zone_changes_no_value(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Midnight of 2025-04-25 doesn't exist in Cairo, nor 02:30 on 2025-03-09 in New York.
        parsed = spark.createDataFrame([("2025-4-25",), ("2025-02-30",)], "t string").select(parse_local_timestamp("t").alias("at"))
        assert [r[0] for r in parsed.select(F.col("at").cast("string")).collect()] == ["2025-04-25 00:00:00", None]
        assert '"at":"2025-04-25T00:00:00.000"' in json_records(parsed).first().json
        body = '{"data": {"stations": [{"station_id": 1, "num_bikes_available": 1, "num_docks_available": 1, "last_reported": 1741487400}]}}'
        snaps = spark.createDataFrame([(1, "u", dt.datetime(2025, 3, 9), 200, body)], "snapshot_id long, feed_url string, fetched_at timestamp, http_status int, body string")
        assert feed.typed_records(snaps).first().last_reported_at == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_station_job_counts_and_empty_batches(spark, scratch):
    """Made-up snapshots: one good, one truncated, one without stations, one with an unusable value."""
    good = '{"station_id": 1, "num_bikes_available": 1, "num_docks_available": 1, "last_reported": 1741487400}'
    bodies = ['{"data": {"stations": [%s]}}' % good, '{"data": ', '{"data": {"stations": []}}',
              '{"data": {"stations": [{"a": 1}, %s]}}' % good.replace('"station_id": 1', '"station_id": "A7"')]
    rows = [(i, "u", dt.datetime(2025, 3, 9), 200, b) for i, b in enumerate(bodies)]
    snaps = spark.createDataFrame(rows, "snapshot_id long, feed_url string, fetched_at timestamp, http_status int, body string")
    counts = stations.station_history_job(spark, snaps, f"{scratch}/h", f"{scratch}/r")
    assert counts == {"typed": 1, "rejected": 1, "skipped": 1, "unparseable": 1}
    assert stations.read_history(spark, f"{scratch}/h").count() == 1 and spark.read.parquet(f"{scratch}/r").count() == 1
    stations.station_history_job(spark, snaps.where("snapshot_id = 1"), f"{scratch}/none", f"{scratch}/r2")
    assert stations.read_history(spark, f"{scratch}/none").count() == 0
    snaps.write.parquet(f"{scratch}/in/station_snapshots.parquet")
    files = {r.snapshot_id: (r.n_rows, r.n_files) for r in stations.empty_batch_write_query(spark, f"{scratch}/in").collect()}
    assert files == {0: (1, 1), 1: (0, 0), 2: (0, 0), 3: (0, 0)}
    errors = {r.snapshot_id: r.error for r in stations.fetch_replay_query(spark, f"{scratch}/in").collect()}
    assert errors == {0: None, 1: "invalid_json", 2: None, 3: None}


def test_contact_changes(spark):
    from lakeloom.operators.identity import contact_changes

    day = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    rows = [(1, "A", None, day[0], day[3]), (1, "A", None, day[0], day[4]), (1, "a", "", day[1], day[4]), (1, "a", "", day[2], day[4]), (2, None, None, day[1], day[1])]
    table = spark.createDataFrame(rows, "crm_id long, first_name string, city string, updated_at timestamp, extracted_at timestamp")
    got = [(r.crm_id, r.event, r.changed_fields) for r in contact_changes(table).orderBy("crm_id", "updated_at").collect()]
    assert got == [(1, "insert", []), (1, "update", ["first_name", "city"]), (1, "no_change", []), (2, "insert", [])]
