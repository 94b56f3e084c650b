"""Payments totals kept current as landing files keep arriving.

Cleaning is row-local, so it runs on the stream as is. The aggregate state (sum, id count
and mean per merchant and date) lives in the checkpointed state store; every trigger
stores the totals that it changed as a batch of their own, so a replayed
trigger after a restart rewrites the same rows instead of adding them. Rejected rows go to
their own file sink, exactly once per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.operators import payments as P
from lakeloom.sinks.batches import BatchStore, newest
from lakeloom.streaming.cdc import MOST_BATCHES
from lakeloom.streaming.sources import run_available

KEY = ["name", "created_at"]
BATCH_SCHEMA = T.StructType([*P.TOTALS_SCHEMA.fields, T.StructField("batch", T.LongType())])


def totals_stream(spark: SparkSession, landed: DataFrame, totals_path: str, rejects_path: str,
                  checkpoint: str) -> None:
    """Run the payments totals stream until the available input is processed."""
    kept, rejects = P.split_rejects(landed)
    rq = (rejects.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rejects")
          .trigger(availableNow=True).start(rejects_path))
    totals = P.daily_totals(P.clean_detail(kept), ordered=False)
    store = BatchStore(spark, totals_path, BATCH_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.add(batch.select(*P.TOTALS_SCHEMA.fieldNames(), F.lit(batch_id).cast("long").alias("batch")), f"{batch_id:010}")
        store.merge_if_over(MOST_BATCHES, lambda rows: newest(rows, KEY, "batch"))

    tq = (totals.writeStream.outputMode("update").foreachBatch(publish)
          .option("checkpointLocation", f"{checkpoint}/totals").trigger(availableNow=True).start())
    run_available(tq)
    run_available(rq)


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Every total as the last trigger that changed it left it."""
    return newest(BatchStore(spark, totals_path, BATCH_SCHEMA).read(), KEY, "batch").drop("batch").orderBy(*KEY)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return spark.read.parquet(rejects_path).select("source_object", "line_number", "amount_text", F.col("reason"))
