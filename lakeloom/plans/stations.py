"""Station feed jobs: stored station-status snapshots to typed records, the partitioned
station history and station-level reports.

Query functions take (spark, folder) and read ``station_snapshots`` from the folder; jobs
take explicit output paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.operators import feed
from lakeloom.session import checkpointed, job_dir
from lakeloom.sinks.files import append_partitioned, overwrite_parquet, path_exists
from lakeloom.sources.http import fetch_requests, response_error
from lakeloom.sources.tables import read_table

TABLE = "station_snapshots"
PARTITION = "fecha_reporte"


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def records(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    return feed.station_records(snapshots(spark, folder), zone)


def typed(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    return feed.typed_records(snapshots(spark, folder), zone)


# ------------------------------------------------------------------ record queries

def stations_exploded_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed.explode_records(feed.parse_snapshots(snapshots(spark, folder))).select(
        "snapshot_id", "position",
        feed.variant_text(F.col("rec")["station_id"]).alias("station_id_text"),
        F.size(F.map_keys("rec")).alias("n_keys"),
    )


def required_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder).where(F.col("record_class") != "skipped").select("snapshot_id", "position", "station_id_text")


def station_typed_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed counts per record; records with unusable values are written to a reject table."""
    recs = records(spark, folder).where(F.col("record_class") != "skipped").select(
        "snapshot_id", "position", "station_id", "bikes_available", "docks_available", "record_class", "reason"
    ).transform(checkpointed)
    write_rejects(recs, job_dir(spark, "station_typed", fresh=True) + "/rejects")
    return recs.where(F.col("record_class") == "typed").drop("record_class", "reason")


def report_time_query(spark: SparkSession, folder: str) -> DataFrame:
    return typed(spark, folder).select("snapshot_id", "position", "last_reported", "last_reported_at")


def capacity_query(spark: SparkSession, folder: str) -> DataFrame:
    return typed(spark, folder).select("snapshot_id", "position", "total_capacity")


def flags_query(spark: SparkSession, folder: str) -> DataFrame:
    return typed(spark, folder).select("snapshot_id", "position", "is_renting", "is_returning")


def report_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return typed(spark, folder).select("snapshot_id", "position", "fecha_reporte")


def key_frequency_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed.key_frequency(snapshots(spark, folder))


def snapshot_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed.snapshot_quality(snapshots(spark, folder))


def latest_status_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed.latest_status(typed(spark, folder))


def stale_reports_query(spark: SparkSession, folder: str, threshold_seconds: int = 3600) -> DataFrame:
    return feed.stale_reports(typed(spark, folder), threshold_seconds)


def stored_response(request, timeout: float) -> tuple[int, str]:
    """A transport that answers a request with the response stored in its own row."""
    return request.http_status, request.body


def fetch_replay_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fetch replayed through the fetch step, without a network."""
    snaps = snapshots(spark, folder).select("snapshot_id", "feed_url", "http_status", "body")
    answers = fetch_requests(snaps, "snapshot_id", stored_response, timeout=30.0, retries=0, keep=["feed_url"])
    return answers.select(F.col("id").alias("snapshot_id"), "feed_url", F.col("status").alias("http_status"), "body", response_error("status", "body").alias("error"))


# ------------------------------------------------------------------ history jobs

def write_rejects(records: DataFrame, path: str) -> None:
    overwrite_parquet(records.where(F.col("record_class") == "rejected").select("snapshot_id", "position", "reason"), path)


def station_history_job(spark: SparkSession, snaps: DataFrame, history_path: str, rejects_path: str,
                        zone: str = "UTC") -> dict[str, int]:
    """One batch of snapshots appended to the partitioned history (explicit schema, one
    file per date per write, nothing for an empty batch); rejected records are written
    beside it. Bodies are parsed once, into a checkpoint of the small typed rows. Returns
    counts: records ``typed``, ``rejected`` and ``skipped``, and ``unparseable`` snapshots."""
    parsed = feed.explode_records(feed.parse_snapshots(snaps), every_snapshot=True)
    recs = feed.classify_records(parsed, zone).select(
        "snapshot_id", "parsed", "position", "record_class", "reason", *feed.HISTORY_COLUMNS
    ).transform(checkpointed)
    found = recs.where(F.col("position").isNotNull())
    counts = {c: 0 for c in ("typed", "rejected", "skipped")}
    counts |= {r[0]: r[1] for r in found.groupBy("record_class").count().collect()}
    counts["unparseable"] = recs.where(~F.col("parsed")).count()
    write_rejects(found, rejects_path)
    if counts["typed"]:
        rows = feed.history_rows(found.where(F.col("record_class") == "typed"))
        append_partitioned(rows, history_path, PARTITION, skip_empty=False)
    return counts


def quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of all stored fetches, written to a table of its own and read back."""
    path = job_dir(spark, "feed_quarantine", fresh=True)
    overwrite_parquet(feed.quarantined(snapshots(spark, folder)), path)
    return spark.read.parquet(path)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The stored history; without rows if nothing was ever written."""
    if not path_exists(spark, history_path):
        return spark.createDataFrame([], feed.HISTORY_SCHEMA)
    return spark.read.schema(feed.HISTORY_SCHEMA).parquet(history_path).select(*feed.HISTORY_COLUMNS)


def station_history_query(spark: SparkSession, folder: str) -> DataFrame:
    out = job_dir(spark, "station_history", fresh=True)
    station_history_job(spark, snapshots(spark, folder), f"{out}/history", f"{out}/rejects")
    return read_history(spark, f"{out}/history")


def hourly_availability_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed.hourly_availability(feed.history_rows(typed(spark, folder)))


def empty_full_share_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed.empty_full_share(feed.history_rows(typed(spark, folder)))


def partitioned_append_query(spark: SparkSession, folder: str) -> DataFrame:
    """The history rows appended twice to an empty directory, read back."""
    path = job_dir(spark, "station_append", fresh=True)
    rows = feed.history_rows(typed(spark, folder)).transform(checkpointed)
    append_partitioned(rows, path, PARTITION)
    append_partitioned(rows, path, PARTITION)
    return read_history(spark, path)


def write_per_snapshot(typed_rows: DataFrame, path: str) -> None:
    """Each snapshot's history rows as a batch directory of their own, one file per report date.
    All batches are written by one job; a snapshot without rows leaves no directory. One task writes
    all of a batch, so that committing it moves one directory instead of one per date."""
    # These small files cost time by their number. Without a number of tasks, Spark would merge them by their bytes.
    n_tasks = 4 * typed_rows.sparkSession.sparkContext.defaultParallelism
    rows = typed_rows.select(F.col("snapshot_id").alias("batch"), *feed.HISTORY_COLUMNS)
    rows.repartition(n_tasks, "batch").write.partitionBy("batch", PARTITION).parquet(path)


def empty_batch_write_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and files that each snapshot's own batch added, read back from storage."""
    path = job_dir(spark, "station_batches", fresh=True)
    write_per_snapshot(typed(spark, folder), path)
    schema = T.StructType([T.StructField("batch", T.LongType()), *feed.HISTORY_SCHEMA.fields])
    stored = spark.read.schema(schema).parquet(path).groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_metadata.file_path").alias("n_files")
    )
    ids = snapshots(spark, folder).select("snapshot_id")
    return ids.join(stored, ids["snapshot_id"] == stored["batch"], "left").select(
        "snapshot_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_files")]
    )


# ------------------------------------------------------------------ rerun-safe history

LINEAGE_SCHEMA = T.StructType(
    [f for f in feed.HISTORY_SCHEMA.fields if f.name != PARTITION]
    + [T.StructField("fetched_at", T.TimestampType()), T.StructField("snapshot_id", T.LongType()),
       T.StructField("position", T.IntegerType()), T.StructField(PARTITION, T.DateType())]
)


def _first_reports(rows: DataFrame) -> DataFrame:
    """Each (station_id, last_reported_at) once: the latest fetch wins, then the greater snapshot
    id, then the smaller position."""
    order = F.struct(F.col("fetched_at"), F.col("snapshot_id"), -F.col("position"))
    names = LINEAGE_SCHEMA.fieldNames()
    payload = F.struct(*[c for c in names if c not in ("station_id", "last_reported_at")])
    return rows.groupBy("station_id", "last_reported_at").agg(F.max_by(payload, order).alias("r")).select(
        "station_id", "last_reported_at", "r.*").select(*names)


def load_history_once(spark: SparkSession, snaps: DataFrame, path: str, load: str = "all", zone: str = "UTC") -> None:
    """Store the reports of one load in a directory of its own, partitioned by report date.

    Running a load again replaces what the same load stored and nothing else, so a failed write is
    mended by a rerun. ``read_history_once`` keeps each report once over all loads."""
    new = feed.typed_records(snaps, zone).select(*LINEAGE_SCHEMA.fieldNames())
    (_first_reports(new).hint("rebalance", PARTITION).write.mode("overwrite")
     .partitionBy(PARTITION).parquet(f"{path}/load={load}"))


def read_history_once(spark: SparkSession, path: str) -> DataFrame:
    return _first_reports(spark.read.schema(LINEAGE_SCHEMA).parquet(path)).select(*feed.HISTORY_COLUMNS)


def rerun_safe_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """The whole snapshot table loaded twice into a rerun-safe history, read back."""
    path = job_dir(spark, "station_history_once", fresh=True)
    snaps = snapshots(spark, folder)
    load_history_once(spark, snaps, path)
    load_history_once(spark, snaps, path)
    return read_history_once(spark, path)


def outage_episodes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Spells without bikes or free docks, over a history that holds every report once."""
    path = job_dir(spark, "station_outages", fresh=True)
    load_history_once(spark, snapshots(spark, folder), path)
    return feed.outage_episodes(read_history_once(spark, path))
