"""Change-log streams: bronze landing, silver de-duplication, hourly windows and the
current-state merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import cdc
from lakeloom.sinks.batches import BatchStore, newest
from lakeloom.streaming.sources import run_available


def bronze_stream(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append the change rows unchanged (nested image included) to a bronze table; the
    file sink's commit log makes every input row land exactly once across restarts."""
    q = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path)
    run_available(q)


def silver_changes(a_stream: DataFrame, b_stream: DataFrame, delay: str = "30 days") -> DataFrame:
    """Both shops' changes in one schema, replays dropped. Replays are identical rows, so
    they share arrival time; de-duplication state is kept for ``delay`` of arrival time."""
    std = cdc.standardize_shop_a(a_stream).unionByName(cdc.standardize_shop_b(b_stream))
    return std.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["source", "change_seq"])


def silver_stream(a_stream: DataFrame, b_stream: DataFrame, path: str, checkpoint: str, delay: str = "30 days") -> None:
    q = (silver_changes(a_stream, b_stream, delay).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path))
    run_available(q)


def hourly_created(a_stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Creating changes (op c or r) per one-hour window of commit time, replays once."""
    a = (a_stream.withColumn("event_time", F.timestamp_millis("ts_ms"))
         .withWatermark("event_time", lateness)
         .dropDuplicatesWithinWatermark(["lsn"])
         .where(F.col("op").isin("c", "r")))
    return a.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_created"),
        F.coalesce(F.sum("after.amount"), F.lit(0.0)).alias("created_amount"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "n_created", "created_amount")


#: Batches that a streamed table may have before they are merged into one.
MOST_BATCHES = 20


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch of windows. A replayed batch replaces its own rows only, so a write that fails midway loses
    nothing that was stored before. Batches are merged as they pile up."""
    store = BatchStore(batch.sparkSession, path)
    store.add(batch.withColumn("batch", F.lit(batch_id)), f"{batch_id:010}")
    store.merge_if_over(MOST_BATCHES, lambda rows: newest(rows, ["window_start"], "batch"))


def hourly_stream(spark: SparkSession, a_stream: DataFrame, path: str, checkpoint: str, lateness: str = "3 days") -> None:
    """Update-mode windows, stored per trigger, so windows still open when the input ends are
    there too. ``read_hourly`` gives each window as its last trigger left it."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    q = (hourly_created(a_stream, lateness).writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(q)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """The newest row of every window."""
    return newest(BatchStore(spark, path).read(), ["window_start"], "batch").select("window_start", "window_end", "n_created", "created_amount")


def state_merge_stream(spark: SparkSession, a_stream: DataFrame, b_stream: DataFrame, path: str, checkpoint: str) -> None:
    """Fold each batch of changes by key and store it. The state is the fold over all batches
    (greater commit order wins, deletes stay as tombstones), so neither a replay nor a merge of batches changes it."""
    std = cdc.standardize_shop_a(a_stream).unionByName(cdc.standardize_shop_b(b_stream))

    store = BatchStore(spark, path, cdc.CHANGE_SCHEMA)

    def fold(rows: DataFrame) -> DataFrame:
        return cdc.current_state(rows).select(*cdc.CHANGE_SCHEMA.fieldNames())

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.add(fold(batch), f"{batch_id:010}")
        store.merge_if_over(MOST_BATCHES, fold)

    q = std.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)


def read_live_state(spark: SparkSession, path: str) -> DataFrame:
    return cdc.live_orders(cdc.current_state(BatchStore(spark, path, cdc.CHANGE_SCHEMA).read()))
