"""Tables kept as batches: merging, replays and failures, cached responses, streamed orders and running profiles.
All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import cdc, marts
from lakeloom.plans import lakehouse, payments
from lakeloom.plans.lakehouse import PAGE_TIMES
from lakeloom.streaming import cdc as streamed
from lakeloom.streaming import transactions
from lakeloom.streaming.sources import file_stream, run_available
from tests.comparison import spark_rows


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


class LongQuery:
    """A finished stream of 300 triggers that remembers only the last 100, and lost rows in the second one."""

    def __init__(self):
        self.done = 0

    def awaitTermination(self, seconds):
        self.done += 60
        return self.done >= 300

    @property
    def recentProgress(self):
        return [{"batchId": i, "stateOperators": [{"numRowsDroppedByWatermark": 2 * (i == 1)}]} for i in range(max(0, self.done - 100), self.done)]

    def exception(self):
        return None


def test_late_rows_of_early_triggers_are_counted():
    with pytest.raises(RuntimeError, match="2 rows"):
        run_available(LongQuery())


def answer(request, timeout):
    return request.http_status, request.body


def refuse(request, timeout):
    raise AssertionError("no request expected")


def test_contact_changes_from_cached_pages(spark, scratch):
    day = [dt.datetime(2025, 1, d, 1, 2, 3, 456789) for d in (1, 2)]
    contacts = spark.createDataFrame([(1, "A", None, day[0]), (1, "A", "", day[1])], "crm_id long, first_name string, city string, updated_at timestamp")
    pages = contacts.agg(F.to_json(F.collect_list(F.struct("*")), PAGE_TIMES).alias("body")).select(F.lit(7).cast("long").alias("page"), F.lit(200).alias("http_status"), "body")
    for transport in (answer, refuse):
        events = lakehouse.crm_changes_job(pages, "page", transport, contacts.schema, scratch, retries=0)
        assert rows_of(events) == [(1, day[0], "insert", []), (1, day[1], "update", ["city"])]
    with pytest.raises(RuntimeError, match="page 8"):
        lakehouse.crm_changes_job(pages.withColumn("page", F.lit(8).cast("long")), "page", refuse, contacts.schema, scratch, retries=0)


def test_orders_stream_before_their_products(spark, sf0001, scratch):
    """Tables cut into files that arrive one by one, orders first, with a restart in between."""
    names = transactions.SOURCES
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in names}
    links = lakehouse.Lakehouse(spark, sf0001).links

    def run():
        streams = {n: file_stream(spark, f"{scratch}/in/{n}", tables[n].schema, max_files_per_trigger=1) for n in names}
        transactions.transactions_stream(spark, streams, links, f"{scratch}/out", f"{scratch}/checkpoint")
        return transactions.read_transactions(spark, f"{scratch}/out")

    for name in names:
        tables[name].where("false").write.parquet(f"{scratch}/in/{name}")
        if name.endswith("changes"):
            tables[name].repartition(2).write.mode("append").parquet(f"{scratch}/in/{name}")
    waiting = run()
    expected = spark_rows(lakehouse.consolidated_query(spark, sf0001))
    assert waiting.count() == sum(expected.values()) and waiting.where("product_unified_id is not null").isEmpty()
    for name in names[2:]:
        tables[name].repartition(2).write.mode("append").parquet(f"{scratch}/in/{name}")
    assert spark_rows(run()) == expected
    assert spark_rows(run()) == expected


def test_profile_grows_by_new_objects_alone(spark, scratch):
    rows = [("a", "1"), ("a", "x"), ("b", "3"), ("b", None), ("c", "5.5"), ("d", "NA")]
    landed = spark.createDataFrame(rows, "source_object string, amount string")
    whole = rows_of(payments.update_profile_job(spark, landed, f"{scratch}/whole"))
    assert whole[0] == ("a", 2, 1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0) and whole[1][:7] == ("b", 4, 2, 2.0, 2**0.5, 1.0, 3.0)
    assert [r[1:3] for r in whole] == [(2, 1), (4, 2), (5, 3), (6, 3)] and whole[3][8] == 3.0
    for part in ("source_object < 'c'", "source_object >= 'c'", "true"):
        parts = payments.update_profile_job(spark, landed.where(part), f"{scratch}/parts")
    assert rows_of(parts) == whole
    assert rows_of(payments.update_profile_job(spark, landed.where("amount = 'x'"), f"{scratch}/none")) == [("a", 1, 0, *[None] * 7)]


def test_cohorts_join_without_moving_rows(spark, scratch):
    facts = [("a", 20250105, 10.0), ("a", 20250120, None), ("a", 20250301, 5.0), ("b", 20250131, 1.0), ("c", 20241231, 2.0), (None, 20250101, 9.0), ("a", None, 9.0)]
    fact = spark.createDataFrame(facts, "customer_unified_id string, date_key int, net_amount double")
    people = spark.createDataFrame([("a", "vip"), ("b", "vip"), ("c", None)], "customer_unified_id string, crm_segment string")
    spark.sql(f"CREATE SCHEMA cohort_test LOCATION '{scratch}'")
    for name, table in (("fact", fact), ("people", people)):
        table.write.bucketBy(4, "customer_unified_id").sortBy("customer_unified_id").option("path", f"{scratch}/{name}").saveAsTable(f"cohort_test.{name}")
    found = marts.cohorts(spark.table("cohort_test.fact"), spark.table("cohort_test.people"))
    assert rows_of(found.where("crm_segment is not null")) == [("2025-01", "vip", 0, 2, 3, 11.0, 1.0), ("2025-01", "vip", 2, 1, 1, 5.0, 0.5)]
    assert rows_of(found.where("crm_segment is null")) == [("2024-12", None, 0, 1, 1, 2.0, 1.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("SortMergeJoin"):]
    spark.sql("DROP SCHEMA cohort_test CASCADE")


def test_merge_of_changes_keeps_the_last_one(spark):
    table = spark.createDataFrame([("s", 1, 2, "x", 1), ("s", 1, 1, "y", 4)], "source string, order_id long, change_seq long, op string, n_changes long")
    assert rows_of(cdc.merge_changes(table)) == [("s", 1, 2, "x", 5)]
