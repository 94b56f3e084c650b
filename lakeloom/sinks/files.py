"""File sinks: Parquet overwrite, partitioned append and JSON-lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """(FileSystem, Path) for any Hadoop URI (local, HDFS, S3A...)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path`` (recursive), skipping hidden and marker files."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    # Listed files carry the full URI, so the root must too.
    root = fs.makeQualified(p).toString().rstrip("/")
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        full = it.next().getPath().toString()
        segments = full[len(root):].strip("/").split("/")
        if any(seg.startswith(("_", ".")) for seg in segments):
            continue
        out.append(full)
    return out


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the directory's contents with ``df`` (no index column is ever added).
    Give each table its own directory: the whole directory is replaced."""
    df.write.mode("overwrite").parquet(path)


def append_partitioned(df: DataFrame, path: str, column: str, skip_empty: bool = True) -> bool:
    """Append under ``column=value`` directories, one file per value per write.

    Rows are hash-partitioned by the column first, so each value is written by one task.
    A null value lands in the default partition. An empty batch writes nothing, not even
    a directory. Returns whether anything was written."""
    if skip_empty and df.isEmpty():
        return False
    df.repartition(column).write.mode("append").partitionBy(column).parquet(path)
    return True


def write_json_lines(json_df: DataFrame, path: str, column: str = "json") -> None:
    """Write one JSON document per line (text files), replacing earlier contents."""
    json_df.select(column).write.mode("overwrite").text(path)
