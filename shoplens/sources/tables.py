"""Batch and streaming readers for the raw input tables.

Every table is one Parquet dataset named ``<data_dir>/<name>.parquet`` and is
read with its declared schema, so columns are pruned and filters on plain
columns (``topic``, ``schema_name``...) are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import TABLES


# Files that one micro-batch of a stream reads, so a backlog is worked off in parts.
FILES_PER_TRIGGER = 16


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read one input table with its declared schema.

    ``partitions`` deals the rows out anew, for a table stored as one small
    file that a single task would otherwise parse.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return df.repartition(partitions) if partitions else df


def read_topic(spark: SparkSession, data_dir: str, table: str, topic: str | None = None,
               partitions: int | None = None) -> DataFrame:
    """Messages of a topic table, optionally one topic; the filter reaches the scan."""
    df = spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))
    df = df if topic is None else df.filter(F.col("topic") == topic)
    return df.repartition(partitions) if partitions else df


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Read an input table as a stream of its files.

    The table may be one file or a folder of files; a folder that receives
    new files keeps feeding the stream. With ``glob``, all files of
    ``data_dir`` itself that match it are read.
    """
    reader = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER)
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(data_dir)
    # As a pattern, the path may name a file; a plain path to a stream must be a folder.
    return reader.parquet(f"{table_path(data_dir, name)[:-1]}[t]")
