"""Streaming counts kept current per micro-batch.

Each micro-batch is aggregated on its own and written as a partial keyed
by day and batch (one small file per day: partials are aggregates, a few
rows per hour); the stored counts are the sum of the partials. Late rows
simply land in a later partial, so nothing is dropped for lateness and past
hours keep changing. A replayed batch overwrites its own partial, and the
stored state never needs a read-modify-write. ``fold_closed_days`` sums
the partials of closed days into one, so their number stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.logs import classify_startups
from shoplens.operators.metrics import amount_parts, order_amount
from shoplens.operators.orders import classify_order_facts
from shoplens.schemas import AMOUNT_TYPE
from shoplens.sinks.compaction import compact_days, sum_partials
from shoplens.sinks.facts import ORDER_DAY, order_day
from shoplens.sinks.files import write_batch
from shoplens.sinks.versions import read_live
from shoplens.streaming.dedup import dedup_daily_users


def startup_hour_partials(path: str, quarantine: str):
    def handle(batch: DataFrame, key: str) -> None:
        parsed = classify_startups(batch).persist()
        try:
            hours = parsed.filter(F.col("reject_reason").isNull()).groupBy("logDate", "logHour").agg(
                F.count(F.lit(1)).alias("startups"))
            write_batch(hours.repartition("logDate"), path, ["logDate"], key)
            write_batch(parsed.filter(F.col("reject_reason").isNotNull())
                        .select("kafka_partition", "kafka_offset", F.col("value").alias("raw"), "reject_reason"),
                        quarantine, [], key)
        finally:
            parsed.unpersist()
    return handle


STARTUP_HOUR_PARTIALS = T.StructType([T.StructField("logHour", T.StringType()), T.StructField("startups", T.LongType()),
                                     T.StructField("logDate", T.StringType()), T.StructField("batch", T.StringType())])
ORDER_HOUR_PARTIALS = T.StructType([T.StructField("createHour", T.StringType()), T.StructField("orders", T.LongType()),
                                   T.StructField("totalAmount", AMOUNT_TYPE), T.StructField("largeAmount", T.DoubleType()),
                                   T.StructField("createDate", T.StringType()), T.StructField(ORDER_DAY, T.StringType()),
                                   T.StructField("batch", T.StringType())])
DAILY_USER_PARTIALS = T.StructType([T.StructField("users", T.LongType()), T.StructField("logDate", T.StringType()),
                                   T.StructField("batch", T.StringType())])


def read_startup_hour_counts(spark: SparkSession, path: str) -> DataFrame:
    parts = read_live(spark, path, STARTUP_HOUR_PARTIALS, "logDate")
    return parts.groupBy("logDate", "logHour").agg(F.sum("startups").alias("startups"))


def _fold_order_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy(ORDER_DAY, "createDate", "createHour").agg(F.sum("orders").alias("orders"), *amount_parts())


def order_hour_partials(path: str, quarantine: str):
    def handle(batch: DataFrame, key: str) -> None:
        parsed = classify_order_facts(batch).persist()
        try:
            hours = (parsed.filter(F.col("reject_reason").isNull()).groupBy("createDate", "createHour")
                     .agg(F.count(F.lit(1)).alias("orders"), *amount_parts())
                     .withColumn(ORDER_DAY, order_day(F.col("createDate"))))
            write_batch(hours.repartition(ORDER_DAY), path, [ORDER_DAY], key)
            write_batch(parsed.filter(F.col("reject_reason").isNotNull())
                        .select("kafka_partition", "kafka_offset", F.col("value").alias("raw"), "reject_reason"),
                        quarantine, [], key)
        finally:
            parsed.unpersist()
    return handle


def read_order_hour_totals(spark: SparkSession, path: str) -> DataFrame:
    parts = read_live(spark, path, ORDER_HOUR_PARTIALS, ORDER_DAY)
    return parts.groupBy("createDate", "createHour").agg(
        F.sum("orders").alias("orders"), order_amount(parts).alias("amount"))


def daily_user_partials(path: str):
    """Per batch of deduplicated startups: new users per day."""
    def handle(batch: DataFrame, key: str) -> None:
        users = batch.groupBy("logDate").agg(F.count(F.lit(1)).alias("users"))
        write_batch(users.repartition("logDate"), path, ["logDate"], key)
    return handle


def read_daily_users(spark: SparkSession, path: str) -> DataFrame:
    parts = read_live(spark, path, DAILY_USER_PARTIALS, "logDate")
    return parts.groupBy("logDate").agg(F.sum("users").alias("users"))


def fold_closed_days(spark: SparkSession, path: str, kind: str, cutoff: str) -> list[str]:
    """Sum the partials of each day before ``cutoff`` into one partial per key.

    ``kind`` is 'startup_hours', 'order_hours' or 'daily_users'. Run it from a
    maintenance job once days are closed; the stored totals do not change.
    """
    layouts = {
        "startup_hours": (STARTUP_HOUR_PARTIALS, "logDate", sum_partials(["logDate", "logHour"], ["startups"])),
        "order_hours": (ORDER_HOUR_PARTIALS, ORDER_DAY, _fold_order_hours),
        "daily_users": (DAILY_USER_PARTIALS, "logDate", sum_partials(["logDate"], ["users"])),
    }
    schema, day_col, fold = layouts[kind]
    return compact_days(spark, path, schema, day_col, cutoff, fold=fold)


__all__ = ["dedup_daily_users", "startup_hour_partials", "order_hour_partials", "daily_user_partials",
           "fold_closed_days"]
