"""Day-partitioned fact tables, the daily archive and the active-user sets."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import ACTIVE_USERS, ORDER_FACT, STARTUP_FACT
from shoplens.sinks.files import BATCH_COL, path_exists, read_written, write_batch
from shoplens.sinks.versions import read_live

# Orders are filed under the day of their creation time. That is free text: whatever isn't a date shares
# one folder, and the text itself stays a column.
ORDER_DAY = "orderDay"
NO_DATE = "other"


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COL, T.StringType())])


STARTUP_FACT_STORED = _with_batch(STARTUP_FACT)
ORDER_FACT_STORED = _with_batch(T.StructType(ORDER_FACT.fields + [T.StructField(ORDER_DAY, T.StringType())]))
ACTIVE_USERS_STORED = _with_batch(ACTIVE_USERS)
ARCHIVE_STORED = T.StructType([T.StructField("value", T.StringType()),
                               T.StructField("archive_date", T.StringType()),
                               T.StructField(BATCH_COL, T.StringType())])


_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def order_day(create_date: Column) -> Column:
    """The partition of an order fact: its creation date, or ``other`` for any text that is no date."""
    return F.when(create_date.rlike(rf"^{_DATE}\z"), create_date).otherwise(F.lit(NO_DATE)).alias(ORDER_DAY)


def append_startup_facts(startups: DataFrame, path: str, key: str) -> None:
    """Append startup facts under logDate/batch; repeated records are kept."""
    write_batch(startups.select(*STARTUP_FACT.fieldNames()), path, ["logDate"], key)


def append_order_facts(orders: DataFrame, path: str, key: str) -> None:
    """Append order facts under orderDay/batch."""
    write_batch(orders.select(*ORDER_FACT.fieldNames(), order_day(F.col("createDate"))), path, [ORDER_DAY], key)


def read_startup_facts(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """The startup fact table with its declared schema; a day reads only that partition."""
    return read_live(spark, path, STARTUP_FACT_STORED, "logDate", day)


def read_order_facts(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """The order fact table; a day reads only the partition that files it."""
    if day is None:
        return read_live(spark, path, ORDER_FACT_STORED, ORDER_DAY).drop(ORDER_DAY)
    filed = day if re.fullmatch(_DATE, day) else NO_DATE
    return read_live(spark, path, ORDER_FACT_STORED, ORDER_DAY, filed).filter(F.col("createDate") == day).drop(ORDER_DAY)


def archive_logs(logs: DataFrame, path: str, key: str) -> None:
    """One JSON line per stamped log under its arrival day (``archive_date``)."""
    write_batch(logs.select(F.col("stamped").alias("value"), "archive_date"), path, ["archive_date"], key,
                fmt="text")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path, ARCHIVE_STORED, "text")


def read_active_users(spark: SparkSession, path: str) -> DataFrame:
    """Stored (logDate, uid) pairs with the batch that added them."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ACTIVE_USERS_STORED)
    return read_written(spark, path, ACTIVE_USERS_STORED)


def merge_active_users(spark: SparkSession, pairs: DataFrame, path: str, key: str) -> DataFrame:
    """Append the pairs not stored yet, under logDate/batch; returns what was added.

    The stored side leaves out this batch's own earlier output, so a replay
    computes the same additions and overwrites them in place. The additions
    are checkpointed before the write, so the table is never read and
    overwritten by one plan. ``pairs`` is read twice (its days, then the
    additions); callers pass a persisted batch.
    """
    new = pairs.filter(F.col("uid").isNotNull()).select("logDate", "uid").distinct()
    # Only the days this batch touches are read from the stored set: their
    # list is small (one micro-batch spans a few days), and filtering on the
    # partition column prunes every other day's folder from the scan.
    days = [r.logDate for r in new.select("logDate").distinct().collect()]
    stored = (read_active_users(spark, path).filter(F.col("logDate").isin(days) & (F.col(BATCH_COL) != key))
              .select("logDate", "uid"))
    # The stored set grows with the table: its small files must not make Spark send it to every task.
    added = new.join(stored.hint("merge"), ["logDate", "uid"], "left_anti").checkpoint()
    write_batch(added, path, ["logDate"], key)
    return added
