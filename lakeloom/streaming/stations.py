"""Station history maintained from snapshots arriving as a stream.

The feed transformation is row-local (parse, explode, type), so each micro-batch becomes
history rows directly. The Parquet file sink commits every batch in its metadata log, so
a restart never duplicates or loses a batch and readers see committed files only. Rows
are hash-partitioned by report date, giving one file per date per batch; an empty batch
writes no file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import feed
from lakeloom.streaming.sources import run_available

PARTITION = "fecha_reporte"


def history_stream(spark: SparkSession, snapshots: DataFrame, history_path: str, rejects_path: str,
                   checkpoint: str, zone: str = "UTC") -> None:
    recs = feed.station_records(snapshots, zone)
    rows = feed.history_rows(recs.where(F.col("record_class") == "typed")).repartition(PARTITION)
    hq = (rows.writeStream.format("parquet").partitionBy(PARTITION)
          .option("checkpointLocation", f"{checkpoint}/history").trigger(availableNow=True).start(history_path))
    rejects = recs.where(F.col("record_class") == "rejected").select("snapshot_id", "position", "reason")
    rq = (rejects.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rejects")
          .trigger(availableNow=True).start(rejects_path))
    run_available(hq)
    run_available(rq)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.schema(feed.HISTORY_SCHEMA).parquet(history_path).select(*feed.HISTORY_COLUMNS)
