"""Streaming sources over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeloom.sinks.files import hadoop_fs


def file_stream(spark: SparkSession, path: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or a folder glob), read as a stream
    with a fixed schema; ``file_glob`` keeps only file names matching it."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a folder of ``{name}.parquet`` tables as a stream. A table is one file or a
    folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    fs, p = hadoop_fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, folder, schema, f"{name}.parquet", max_files_per_trigger)


def run_available(query) -> None:
    """Wait for an availableNow query and surface its failure. Rows that came too late for the
    watermark would be missing from the result, so they fail the run too.

    A query remembers only its last triggers (100 by default), so they are counted while it runs."""
    late: dict[int, int] = {}
    running = True
    while running:
        running = not query.awaitTermination(1)
        for p in query.recentProgress:
            late[p["batchId"]] = max(late.get(p["batchId"], 0), sum(op["numRowsDroppedByWatermark"] for op in p["stateOperators"]))
    if query.exception() is not None:
        raise query.exception()
    if sum(late.values()):
        raise RuntimeError(f"{sum(late.values())} rows arrived behind the watermark; allow more lateness or read them in order")
