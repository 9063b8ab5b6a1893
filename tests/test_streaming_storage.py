"""Streams, replays, restarts and the idempotent sinks."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shoplens.schemas import TABLES
from shoplens.sinks import facts as fx
from shoplens.sinks.topics import publish, read_topics
from shoplens.streaming.dedup import dedup_daily_users


def _ms(day: int, hour: int) -> int:
    return int(dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _rows(items, start=0):
    out = []
    for i, (uid, day, hour) in enumerate(items):
        value = json.dumps({"type": "startup", "mid": f"m_{uid}", "uid": uid, "ts": _ms(day, hour)})
        out.append(("app_startup", 0, start + i, dt.datetime(2024, 1, day, hour), value))
    return out


def _land(spark, folder, n, rows):
    spark.createDataFrame(rows, TABLES["log_messages"]).coalesce(1).write.parquet(f"{folder}/f{n:02d}")


# Seven files, one per trigger, restarting after the third (times are January 2024).
DEDUP_FILES = [
    [("a", 1, 1), ("a", 1, 1), ("b", 1, 9)],
    [("c", 1, 20)],
    [("e", 1, 21)],
    [("a", 1, 23), ("slow", 1, 2)],
    [("a", 4, 12)],
    [("d", 4, 13)],
    [("late", 1, 5)],
]


def test_watermark_under_a_day_is_refused(spark):
    df = spark.createDataFrame([(1, "u", "2024-01-01")], "ts bigint, uid string, logDate string")
    with pytest.raises(ValueError):
        dedup_daily_users(df, delay_hours=6)


def test_publish_twice_same_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/topics"
    msgs = spark.createDataFrame([("t1", "a"), ("t1", ""), ("t2", "b\nc"), ("t2", None)], "topic string, value string")
    publish(msgs, root, "b0")
    publish(msgs, root, "b0")
    got = sorted((r.topic, r.value) for r in read_topics(spark, root).collect())
    assert got == [("t1", ""), ("t1", "a"), ("t2", "b\nc")]
    assert sorted(os.listdir(root)) == ["topic=t1", "topic=t2"]


def test_day_scan_prunes_partitions(spark, sf_small):
    from shoplens.plans.inputs import startups
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/facts"
    fx.append_startup_facts(startups(spark, sf_small), path, "b0")
    df = fx.read_startup_facts(spark, path, "2026-03-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-03-15" in plan
    assert df.schema["logHour"].dataType.simpleString() == "string"


class Stopped(Exception):
    """Raised by the tests to stop a job halfway."""


def _land_split(spark, df, folder, key, parts):
    """Write ``df`` as ``parts`` files in key order: f00, f01, ... (made for the test)."""
    import math
    n = df.count()
    size = max(1, math.ceil(n / parts))
    ordered = df.withColumn("_i", F.row_number().over(Window.orderBy(key)) - 1)
    for p in range(parts):
        (ordered.filter((F.col("_i") >= p * size) & (F.col("_i") < (p + 1) * size)).drop("_i")
         .coalesce(1).write.parquet(f"{folder}/f{p:02d}"))


def test_report_from_fact_tables_equals_report_from_topics(spark, sf_small):
    from shoplens.plans import dashboard, inputs
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fx.append_startup_facts(inputs.startups(spark, sf_small), f"{base}/startups", "b0")
    fx.append_order_facts(inputs.orders(spark, sf_small), f"{base}/orders", "b0")
    from_facts = dashboard.day_report_from_facts(spark, f"{base}/startups", f"{base}/orders")
    plan = from_facts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(") >= 2
    assert sorted(tuple(r) for r in from_facts.collect()) == \
        sorted(tuple(r) for r in dashboard.dashboard_day_report(spark, sf_small).collect())


def test_command_line_jobs(spark, sf_small):
    from shoplens import jobs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(sf_small)
    jobs.run(["startup-ingest", "--root", root, "--source", f"{source}/log_messages.parquet", "--available-now"],
             spark)
    jobs.run(["order-ingest", "--root", root, "--source", f"{source}/order_messages.parquet", "--available-now"],
             spark)
    from shoplens.plans import dashboard, inputs
    report = dashboard.day_report_from_facts(spark, f"{root}/startup_fact", f"{root}/order_fact")
    assert sorted(tuple(r) for r in report.collect()) == \
        sorted(tuple(r) for r in dashboard.dashboard_day_report(spark, sf_small).collect())
    before = fx.read_startup_facts(spark, f"{root}/startup_fact").count()
    jobs.run(["compact", "--root", root, "--cutoff", "2026-03-29"], spark)
    assert fx.read_startup_facts(spark, f"{root}/startup_fact").count() == before == inputs.startups(spark, sf_small).count()
    jobs.run(["order-counts", "--root", root, "--source", f"{source}/order_messages.parquet", "--available-now"],
             spark)
    from shoplens.streaming.aggregates import read_order_hour_totals
    counts = sorted(tuple(r) for r in read_order_hour_totals(spark, f"{root}/counts/order_hours").collect())
    jobs.run(["fold-counts", "--root", root, "--cutoff", "2026-03-29"], spark)
    assert sorted(tuple(r) for r in read_order_hour_totals(spark, f"{root}/counts/order_hours").collect()) == counts


def test_daily_users_job_with_rocksdb_state(spark, sf_small):
    from shoplens import jobs
    from shoplens.plans import activity
    from shoplens.streaming.aggregates import read_daily_users
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = spark.conf.get(jobs.STATE_STORE_KEY, None)
    try:
        jobs.run(["daily-users", "--root", root, "--source", f"{sf_small}/log_messages.parquet", "--available-now"],
                 spark)
        assert spark.conf.get(jobs.STATE_STORE_KEY) == jobs.ROCKSDB_STATE_STORE
    finally:
        if before is None:
            spark.conf.unset(jobs.STATE_STORE_KEY)
        else:
            spark.conf.set(jobs.STATE_STORE_KEY, before)
    got = {r.logDate: r.users for r in read_daily_users(spark, f"{root}/counts/daily_users").collect()}
    exact = {r.logDate: r.dau for r in activity.dau_by_day(spark, sf_small).collect()}
    assert got == exact


def test_stored_users_are_not_sent_to_every_task(spark, tmp_path, monkeypatch):
    plans = []
    pairs = spark.createDataFrame([("2026-03-01", "a"), ("2026-03-01", "b")], "logDate string, uid string")
    fx.merge_active_users(spark, pairs.limit(1), f"{tmp_path}/users", "b0")
    checkpoint = type(pairs).checkpoint
    monkeypatch.setattr(type(pairs), "checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or checkpoint(df))
    assert fx.merge_active_users(spark, pairs, f"{tmp_path}/users", "b1").count() == 1
    assert len(plans) == 1 and "Broadcast" not in plans[0]
