"""Replacing stored facts: erasing people's contact data, and rebuilding lost days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sinks.facts import ORDER_DAY, ORDER_FACT_STORED, STARTUP_FACT_STORED, read_archive
from shoplens.operators.logs import parse_startups
from shoplens.schemas import STARTUP_FACT
from shoplens.sinks.files import BATCH_COL, list_dirs, path_exists, read_written
from shoplens.sinks.versions import RETIRED, latest_version, live_batches, read_live, replace_batches

CONTACTS = ["consignee", "consigneeTel", "deliveryAddress"]


def _with_contacts(orders: DataFrame, users: list[str]) -> set[tuple[str, str]]:
    """The batches, as pairs of folder names, that hold contact data of ``users``."""
    held = F.coalesce(*[F.col(c) for c in CONTACTS]).isNotNull()
    found = orders.filter(F.col("userId").isin(users) & held).select(ORDER_DAY, BATCH_COL).distinct()
    return {(f"{ORDER_DAY}={r[0]}", f"{BATCH_COL}={r[1]}") for r in found.collect()}


def _erased(spark: SparkSession, path: str, batches: set[tuple[str, str]], users: list[str]) -> DataFrame:
    rows = (spark.read.schema(ORDER_FACT_STORED).option("basePath", path)
            .parquet(*[f"{path}/{folder}/{batch}" for folder, batch in sorted(batches)]))
    theirs = F.coalesce(F.col("userId").isin(users), F.lit(False))
    return rows.withColumns({c: F.when(~theirs, F.col(c)) for c in CONTACTS})


def erase_contacts(spark: SparkSession, path: str, users: list[str]) -> int:
    """Set names, phones and addresses of ``users`` to NULL in the order facts at ``path``.

    Returns the number of stored batches that held any. Only those are
    rewritten. Readers get the erased rows in one step; then the replaced
    batches, and those that earlier replacements left behind, are overwritten
    with their erased rows too, so no file keeps a value. A run that stopped
    halfway has lost no order, and the next run finishes the work.
    """
    version = latest_version(spark, path)
    current = _with_contacts(read_live(spark, path, ORDER_FACT_STORED, ORDER_DAY), users)
    if current:
        replace_batches(_erased(spark, path, current, users).drop(BATCH_COL), path, ORDER_DAY, version, current)
    for tree in [path, *(f"{path}/{RETIRED}/{run}" for run in list_dirs(spark, f"{path}/{RETIRED}"))]:
        left = _with_contacts(read_written(spark, tree, ORDER_FACT_STORED), users)
        if left:
            (_erased(spark, tree, left, users).hint("rebalance", ORDER_DAY, BATCH_COL)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(ORDER_DAY, BATCH_COL).parquet(tree))
    return len(current)


def rebuild_startup_days(spark: SparkSession, facts: str, archive: str, first_day: str, last_day: str) -> list[str]:
    """Replace the startup facts of the days from ``first_day`` to ``last_day`` by the archived launches.

    A day counts as archived when its archive holds a log of type ``startup``;
    other days keep their facts. Returns the days replaced.
    """
    version = latest_version(spark, facts)
    lines = read_archive(spark, archive).filter(F.col("archive_date").between(first_day, last_day))
    launches = parse_startups(lines).filter(F.col("logType") == "startup")
    for name in STARTUP_FACT.fieldNames():
        if name not in launches.columns:  # archived logs never had a place in a topic
            launches = launches.withColumn(name, F.lit(None).cast(STARTUP_FACT[name].dataType))
    launches = launches.select(*STARTUP_FACT.fieldNames()).filter(F.col("logDate").between(first_day, last_day))
    days = sorted(r.logDate for r in launches.select("logDate").distinct().collect())
    if days:
        old = {(f"logDate={day}", batch) for day in days for batch in live_batches(spark, facts, version, f"logDate={day}")}
        replace_batches(launches, facts, "logDate", version, old)
    return days
