"""Stream versions of the jobs, each run over a folder of tables until the available
input has been processed; the returned DataFrame reads the sink back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans.lakehouse import customer_links
from lakeloom.session import checkpointed, job_dir
from lakeloom.streaming import cdc as scdc
from lakeloom.streaming import payments as spay
from lakeloom.streaming import stations as sst
from lakeloom.streaming import transactions as stx
from lakeloom.streaming.sources import table_stream


def _schema(spark: SparkSession, folder: str, name: str):
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema


def _stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, folder, name, _schema(spark, folder, name), max_files)


def payments_stream_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "payments_stream", fresh=True)
    spay.totals_stream(spark, _stream(spark, folder, "payment_records"), f"{out}/totals", f"{out}/rejects", f"{out}/_cp")
    return spay.read_totals(spark, f"{out}/totals")


def station_feed_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "station_stream", fresh=True)
    sst.history_stream(spark, _stream(spark, folder, "station_snapshots"), f"{out}/history", f"{out}/rejects", f"{out}/_cp")
    return sst.read_history(spark, f"{out}/history")


def cdc_bronze_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "cdc_bronze", fresh=True)
    scdc.bronze_stream(_stream(spark, folder, "shop_a_changes"), f"{out}/shop_a", f"{out}/_cp/shop_a")
    scdc.bronze_stream(_stream(spark, folder, "shop_b_changes"), f"{out}/shop_b", f"{out}/_cp/shop_b")
    return spark.read.parquet(f"{out}/shop_a")


def orders_silver_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "cdc_silver", fresh=True)
    scdc.silver_stream(_stream(spark, folder, "shop_a_changes"), _stream(spark, folder, "shop_b_changes"),
                       f"{out}/silver", f"{out}/_cp")
    return spark.read.parquet(f"{out}/silver").select("source", "change_seq", "op", "order_id", "committed_at", "arrived_at")


def hourly_sales_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "cdc_hourly", fresh=True)
    scdc.hourly_stream(spark, _stream(spark, folder, "shop_a_changes"), f"{out}/windows", f"{out}/_cp")
    return scdc.read_hourly(spark, f"{out}/windows")


def orders_state_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "cdc_state", fresh=True)
    scdc.state_merge_stream(spark, _stream(spark, folder, "shop_a_changes"), _stream(spark, folder, "shop_b_changes"),
                            f"{out}/state", f"{out}/_cp")
    return scdc.read_live_state(spark, f"{out}/state")


def transactions_stream_query(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    out = job_dir(spark, "transactions_stream", fresh=True)
    streams = {name: _stream(spark, folder, name, max_files) for name in stx.SOURCES}
    stx.transactions_stream(spark, streams, checkpointed(customer_links(spark, folder)), out, f"{out}/_cp")
    return stx.read_transactions(spark, out)
