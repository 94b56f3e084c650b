import json

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import feed
from lakeloom.plans import stations as S
from lakeloom.sinks.files import list_data_files


def snaps(spark, bodies, status=200):
    data = [(i + 1, "https://feed.example/a", "2025-01-01 00:00:00", status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, "snapshot_id long, feed_url string, fetched_at string, http_status int, body string").withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))


def doc(*stations):
    return json.dumps({"last_updated": 1, "data": {"stations": list(stations)}})


BASE = {"station_id": "1", "num_bikes_available": 5, "num_docks_available": 10, "last_reported": 1767225599}


def test_empty_and_bad_payloads_give_no_rows(spark):
    bodies = ["{}", '{"data":{}}', doc(), '{"data":{"stations":[{"a":1}', "[1,2]", None, "", "<html>x</html>"]
    assert feed.station_records(snaps(spark, bodies)).count() == 0
    q = feed.snapshot_quality(snaps(spark, bodies)).orderBy("snapshot_id").collect()
    assert all(r.n_records == 0 for r in q) and [r.parsed for r in q][:3] == [False, False, True]


def test_required_keys_presence_counts(spark):
    no_time = {k: v for k, v in BASE.items() if k != "last_reported"}
    null_count = dict(BASE, num_bikes_available=None)
    recs = {r.position: r for r in feed.station_records(snaps(spark, [doc(BASE, no_time, null_count)])).collect()}
    assert recs[0].record_class == "typed" and recs[1].record_class == "skipped"
    assert recs[2].record_class == "rejected" and recs[2].reason == "num_bikes_available_not_integer"


def test_integer_values(spark):
    cases = [dict(BASE, station_id="A7"), dict(BASE, station_id=7, num_bikes_available=12.5),
             dict(BASE, num_bikes_disabled="x"), dict(BASE, num_docks_available=True),
             dict(BASE, last_reported="1767225600"), dict(BASE, station_id=10**20)]
    recs = {r.position: r for r in feed.station_records(snaps(spark, [doc(*cases)])).collect()}
    assert recs[0].record_class == "rejected"
    assert recs[1].record_class == "typed" and recs[1].bikes_available == 12 and recs[1].station_id == 7
    assert recs[2].record_class == "rejected" and recs[3].record_class == "rejected"
    assert recs[4].record_class == "typed" and recs[4].last_reported_at == "2026-01-01 00:00:00"
    assert recs[5].record_class == "rejected"
    with pytest.raises(ValueError):
        feed.typed_records(snaps(spark, [doc(*cases)]), strict=True)


def test_epochs_capacity_flags(spark):
    cases = [BASE, dict(BASE, last_reported=99999999999999), dict(BASE, last_reported=0),
             dict(BASE, num_bikes_disabled=1, is_renting=2, is_returning=True),
             dict(BASE, is_renting=0, is_returning=None), dict(BASE, is_renting="0.0", is_returning="no"),
             dict(BASE, num_docks_disabled=0, is_renting=False, is_returning=0.0)]
    recs = {r.position: r for r in feed.typed_records(snaps(spark, [doc(*cases)])).collect()}
    assert recs[0].last_reported_at == "2025-12-31 23:59:59" and str(recs[0].fecha_reporte) == "2025-12-31"
    assert recs[1].last_reported_at is None and recs[1].fecha_reporte is None
    assert recs[2].last_reported_at == "1970-01-01 00:00:00"
    assert recs[3].total_capacity == 16 and recs[3].is_renting and recs[3].is_returning
    assert recs[0].is_renting is False and recs[0].is_returning is False
    assert (recs[4].is_renting, recs[4].is_returning) == (False, False)
    assert (recs[5].is_renting, recs[5].is_returning) == (False, True)
    assert (recs[6].is_renting, recs[6].is_returning) == (False, False)


def test_zone_parameter(spark):
    recs = feed.typed_records(snaps(spark, [doc(dict(BASE, last_reported=0))]), zone="America/Mexico_City").collect()
    assert recs[0].last_reported_at == "1969-12-31 18:00:00"


def test_history_append_and_empty_batch(spark, scratch):
    from lakeloom.sinks.files import append_partitioned, list_data_files, path_exists
    rows = feed.history_rows(feed.typed_records(snaps(spark, [doc(BASE, dict(BASE, last_reported=99999999999999))])))
    path = f"{scratch}/h"
    assert append_partitioned(rows.limit(0), path, "fecha_reporte") is False and not path_exists(spark, path)
    append_partitioned(rows, path, "fecha_reporte")
    append_partitioned(rows, path, "fecha_reporte")
    assert len(list_data_files(spark, path)) == 4
    back = S.read_history(spark, path)
    assert back.count() == 4 and back.where(F.col("fecha_reporte").isNull()).count() == 2


def test_rerun_safe_load(spark, scratch):
    s = snaps(spark, [doc(BASE), doc(dict(BASE, num_bikes_available=9))])
    path = f"{scratch}/once"
    S.load_history_once(spark, s, path)
    S.load_history_once(spark, s, path)
    S.load_history_once(spark, snaps(spark, [doc(dict(BASE, num_bikes_available=9))]), path, load="later")
    rows = S.read_history_once(spark, path).collect()
    assert len(rows) == 1 and rows[0].bikes_available == 9


def test_odd_snapshots_counts_add_up(spark, odd):
    q = S.snapshot_quality_query(spark, odd)
    assert q.where(F.col("n_records") != F.col("n_skipped") + F.col("n_rejected") + F.col("n_typed")).count() == 0
    assert q.count() == spark.read.parquet(f"{odd}/station_snapshots.parquet").count()


def test_bodies_are_parsed_and_records_typed_once(spark):
    typed = feed.typed_records(snaps(spark, [doc(BASE)]))
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json(") + plan.count("parseJson") == 1
    assert plan.count("MapType(") == 1
    # Keys are told apart by case, and an element that is no object has none of them.
    other = {("STATION_ID" if k == "station_id" else k): v for k, v in BASE.items()}
    classes = {r.position: r.record_class for r in feed.station_records(snaps(spark, [doc(other, 5, None, BASE)])).collect()}
    assert classes == {0: "skipped", 1: "skipped", 2: "skipped", 3: "typed"}


def test_batches_are_written_by_many_tasks_and_each_by_one(spark, scratch):
    body = doc(*[dict(BASE, last_reported=BASE["last_reported"] - day * 86400) for day in range(3)])
    S.write_per_snapshot(feed.typed_records(snaps(spark, [body] * 20)), f"{scratch}/batches")
    files = [f.split("/")[-3:] for f in list_data_files(spark, f"{scratch}/batches")]
    assert len(files) == 60 and len({(batch, day) for batch, day, _ in files}) == 60
    tasks = {(batch, name.split("-")[1]) for batch, _, name in files}
    assert len(tasks) == 20 and len({task for _, task in tasks}) > 4
