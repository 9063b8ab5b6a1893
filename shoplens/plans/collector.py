"""Collector queries: landed request bodies to stamped, routed app logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import collector as c
from shoplens.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_posts")


def src_log_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded JSON log of every accepted body; retries stay separate rows."""
    return c.accepted_logs(_posts(spark, data_dir)).select("post_id", "received_at", "log_json")


def src_log_intake_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies without a usable log, with post_id and reason."""
    return c.post_rejects(_posts(spark, data_dir))


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted log with ``ts`` set to its receive time, other keys untouched."""
    return c.stamp(c.accepted_logs(_posts(spark, data_dir))).select("post_id", "ts", "stamped")


def route_logs_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic of each accepted log: startup only for type exactly 'startup'."""
    return c.route(c.accepted_logs(_posts(spark, data_dir))).select("post_id", "topic")


def collector_dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and distinct users per receive day, from collector bodies end to end."""
    logs = c.routed_logs(_posts(spark, data_dir)).filter(F.col("topic") == c.STARTUP_TOPIC)
    users = c.variant_text(F.col("log")["uid"])
    return (logs.select(F.col("archive_date").alias("logDate"), users.alias("uid"))
            .groupBy("logDate").agg(F.count(F.lit(1)).alias("startups"), F.count_distinct("uid").alias("dau")))
