"""Partitioned file writes that a replayed batch overwrites in place."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COL = "batch"

# Hidden folder that names the batches which a compaction has merged: ``_merged/<batch>/<partition>``.
MERGED = "_merged"


def batch_key(checkpoint: str, epoch_id: int) -> str:
    """Stable key of one micro-batch: a hash of the checkpoint path plus the epoch.

    Epoch numbers restart at 0 with a new checkpoint, so the checkpoint's
    hash keeps two runs from overwriting each other's batches.
    """
    return f"{hashlib.sha1(checkpoint.encode()).hexdigest()[:10]}-{epoch_id:010d}"


def write_batch(df: DataFrame, path: str, partition_cols: list[str], key: str, fmt: str = "parquet") -> None:
    """Write ``df`` under ``partition_cols`` + batch, replacing only this batch's partitions.

    Partitions in which a compaction has merged this batch hold its rows
    already, so a replay leaves them out.
    """
    merged = merged_values(df.sparkSession, path, key)
    if merged:
        df = df.filter(~F.coalesce(F.col(partition_cols[0]).cast("string").isin(merged), F.lit(False)))
    if partition_cols:
        df = df.hint("rebalance", *partition_cols)  # few files per partition, not one per task
    (df.withColumn(BATCH_COL, F.lit(key))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, BATCH_COL).format(fmt).save(path))


@lru_cache(maxsize=1)
def _hadoop(context):
    """Hadoop's path class and settings; looking a class up takes longer than most file operations."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _on_store(spark, path: str):
    """``path`` as a Hadoop path, with its file system (local, HDFS or object store)."""
    path_class, settings = _hadoop(spark.sparkContext)
    hpath = path_class(path)
    return hpath, hpath.getFileSystem(settings)


def path_exists(spark, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    hpath, fs = _on_store(spark, path)
    return bool(fs.exists(hpath))


def read_written(spark, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a table that jobs write; without rows when nothing has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path)


def write_batches(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Like ``write_batch`` for rows that already carry their ``batch`` column."""
    spark = df.sparkSession
    merged = [(unquote(name), value) for name in list_dirs(spark, f"{path}/{MERGED}")
              for value in merged_values(spark, path, unquote(name))]
    if merged:
        known = spark.createDataFrame(merged, "merged_batch string, merged_value string")
        df = df.join(known, (F.col(BATCH_COL) == F.col("merged_batch"))
                     & (F.col(partition_cols[0]).cast("string") == F.col("merged_value")), "left_anti")
    (df.hint("rebalance", *partition_cols, BATCH_COL)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, BATCH_COL).format(fmt).save(path))


def mark_merged(spark, path: str, folders: set[tuple[str, str]]) -> None:
    """Note that the rows of these batch folders, pairs such as ``('logDate=2026-03-15', 'batch=a-1')``, live on in a compacted one."""
    def mark(names: tuple[str, str]) -> None:
        value, batch = (quote(folder_value(name), safe="") for name in names)
        folder, fs = _on_store(spark, f"{path}/{MERGED}/{batch}/{value}")
        fs.mkdirs(folder)

    # A store takes some time for each folder, and there may be many thousand.
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(mark, sorted(folders)))


def merged_values(spark, path: str, key: str) -> list[str]:
    """The partition values in which the batch ``key`` has been merged."""
    return [unquote(name) for name in list_dirs(spark, f"{path}/{MERGED}/{quote(key, safe='')}")]


def folder_value(folder: str) -> str:
    """The value in a partition folder's name, where Spark writes some characters as ``%`` codes."""
    return unquote(folder.split("=", 1)[1])


def rename(spark, src: str, dst: str) -> None:
    """Move a folder with the Hadoop file system (one metadata operation on HDFS)."""
    (s, fs), (d, _) = _on_store(spark, src), _on_store(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def list_dirs(spark, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    hpath, fs = _on_store(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def matching_dirs(spark, pattern: str) -> list[str]:
    """Names of the parents of the folders that match a path pattern."""
    hpath, fs = _on_store(spark, pattern)
    return [st.getPath().getParent().getName() for st in fs.globStatus(hpath) or []]
