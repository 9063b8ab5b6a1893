"""Command line for the long-running jobs and their maintenance.

Run with ``spark-submit -m``-style launchers or ``python -m shoplens.jobs``:

    python -m shoplens.jobs startup-ingest --kafka broker:9092 --root hdfs:///shop
    python -m shoplens.jobs order-ingest --kafka broker:9092 --root hdfs:///shop
    python -m shoplens.jobs collector-routing --source hdfs:///landing/posts --root hdfs:///shop
    python -m shoplens.jobs order-relay --source hdfs:///landing/changelog --root hdfs:///shop
    python -m shoplens.jobs startup-counts --kafka broker:9092 --root hdfs:///shop
    python -m shoplens.jobs daily-users --kafka broker:9092 --root hdfs:///shop
    python -m shoplens.jobs app-sessions --kafka broker:9092 --root hdfs:///shop
    python -m shoplens.jobs sale-details --source hdfs:///landing/changelog --root hdfs:///shop
    python -m shoplens.jobs erase-contacts --root hdfs:///shop --users 4711,4712
    python -m shoplens.jobs compact --root hdfs:///shop --cutoff 2026-03-29
    python -m shoplens.jobs fold-counts --root hdfs:///shop --cutoff 2026-03-29

Every job keeps its outputs and its checkpoint below ``--root``. Without
``--kafka`` the topics are read from Parquet files under ``--source``.
``--available-now`` drains what is there and stops instead of running
5-second micro-batches forever.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoplens.operators.cdc import ORDER_SCHEMA, ORDER_TABLE, subscribe
from shoplens.schemas import TABLES
from shoplens.sinks import facts as fx
from shoplens.sinks.compaction import compact_days
from shoplens.sinks.files import path_exists
from shoplens.sinks.repairs import erase_contacts
from shoplens.sources.streams import topic_stream
from shoplens.sources.tables import FILES_PER_TRIGGER
from shoplens.operators.logs import parse_startups
from shoplens.streaming.aggregates import (daily_user_partials, fold_closed_days, order_hour_partials,
                                           startup_hour_partials)
from shoplens.streaming.dedup import dedup_daily_users
from shoplens.streaming.ingest import IngestPaths, start_order_ingest, start_startup_ingest
from shoplens.streaming.relays import RelayPaths, start_collector_routing, start_order_relay
from shoplens.streaming.runner import start_batches
from shoplens.streaming.sale_details import SalePaths, start_sale_details
from shoplens.streaming.sessions import store_sessions


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _topic(spark: SparkSession, args, topic: str, table: str):
    if args.kafka:
        return topic_stream(spark, topic=topic, kafka_servers=args.kafka, max_per_trigger=args.max_per_trigger)
    return _files(spark, args, table).filter(f"topic = '{topic}'")


def _files(spark: SparkSession, args, table: str):
    return (spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", args.max_files).parquet(args.source))


def run(argv: list[str] | None = None, spark: SparkSession | None = None):
    parser = argparse.ArgumentParser(prog="shoplens.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["startup-ingest", "order-ingest", "collector-routing", "order-relay",
                                        "startup-counts", "order-counts", "daily-users", "app-sessions", "sale-details", "compact", "fold-counts",
                                        "erase-contacts"])
    parser.add_argument("--root", required=True, help="folder holding the tables, topics and checkpoints")
    parser.add_argument("--kafka", help="Kafka bootstrap servers; topics are read from --source without it")
    parser.add_argument("--source", help="input folder of Parquet files (topics, posts or change log)")
    parser.add_argument("--max-per-trigger", type=int, default=None, help="Kafka offsets per micro-batch")
    parser.add_argument("--max-files", type=int, default=FILES_PER_TRIGGER, help="files per micro-batch for file sources")
    parser.add_argument("--cutoff", help="compact or fold days strictly before this yyyy-MM-dd")
    parser.add_argument("--users", help="users whose contact data is erased, separated by commas")
    parser.add_argument("--available-now", action="store_true", help="drain the input and stop")
    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"shoplens-{args.job}").getOrCreate()
    root = args.root.rstrip("/")

    if args.job == "startup-ingest":
        paths = IngestPaths(facts=f"{root}/startup_fact", quarantine=f"{root}/rejects/startup",
                            checkpoint=f"{root}/checkpoints/startup-ingest", active_users=f"{root}/active_users")
        query = start_startup_ingest(spark, _topic(spark, args, "app_startup", "log_messages"), paths,
                                     available_now=args.available_now)
    elif args.job == "order-ingest":
        paths = IngestPaths(facts=f"{root}/order_fact", quarantine=f"{root}/rejects/order",
                            checkpoint=f"{root}/checkpoints/order-ingest")
        query = start_order_ingest(_topic(spark, args, "shop_new_order", "order_messages"), paths,
                                   available_now=args.available_now)
    elif args.job == "collector-routing":
        paths = RelayPaths(topics=f"{root}/topics", quarantine=f"{root}/rejects/collector",
                           checkpoint=f"{root}/checkpoints/collector", archive=f"{root}/archive",
                           kafka_servers=args.kafka)
        query = start_collector_routing(_files(spark, args, "log_posts"), paths, available_now=args.available_now)
    elif args.job == "order-relay":
        paths = RelayPaths(topics=f"{root}/topics", quarantine=f"{root}/rejects/changelog",
                           checkpoint=f"{root}/checkpoints/order-relay", kafka_servers=args.kafka)
        entries = subscribe(_files(spark, args, "change_entries"), ORDER_SCHEMA, ORDER_TABLE)
        query = start_order_relay(entries, paths, available_now=args.available_now)
    elif args.job == "startup-counts":
        query = start_batches(_topic(spark, args, "app_startup", "log_messages"),
                              f"{root}/checkpoints/startup-counts",
                              startup_hour_partials(f"{root}/counts/startup_hours", f"{root}/rejects/startup-counts"),
                              available_now=args.available_now)
    elif args.job == "order-counts":
        query = start_batches(_topic(spark, args, "shop_new_order", "order_messages"),
                              f"{root}/checkpoints/order-counts",
                              order_hour_partials(f"{root}/counts/order_hours", f"{root}/rejects/order-counts"),
                              available_now=args.available_now)
    elif args.job == "daily-users":
        # The dedup keeps one state row per (day, user) until the watermark passes; RocksDB keeps
        # that state off the JVM heap. An explicit choice in the session wins.
        if spark.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
            spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
        deduped = dedup_daily_users(parse_startups(_topic(spark, args, "app_startup", "log_messages")))
        query = start_batches(deduped, f"{root}/checkpoints/daily-users",
                              daily_user_partials(f"{root}/counts/daily_users"), available_now=args.available_now)
    elif args.job == "app-sessions":
        launches, events = (_topic(spark, args, topic, "log_messages").select(F.lit(topic).alias("topic"), "value")
                            for topic in ("app_startup", "app_event"))
        query = start_batches(launches.unionByName(events), f"{root}/checkpoints/app-sessions",
                              store_sessions(f"{root}/app_sessions"), available_now=args.available_now)
    elif args.job == "sale-details":
        paths = SalePaths(changes=f"{root}/sale_changes", details=f"{root}/sale_details",
                          quarantine=f"{root}/rejects/sale-details", checkpoint=f"{root}/checkpoints/sale-details")
        query = start_sale_details(_files(spark, args, "change_entries"), paths, available_now=args.available_now)
    elif args.job == "erase-contacts":
        if not args.users:
            parser.error("erase-contacts needs --users")
        erase_contacts(spark, f"{root}/order_fact", args.users.split(","))
        return None
    elif args.job == "compact":
        for table, schema, day_col in (("startup_fact", fx.STARTUP_FACT_STORED, "logDate"),
                                       ("order_fact", fx.ORDER_FACT_STORED, fx.ORDER_DAY)):
            if path_exists(spark, f"{root}/{table}"):
                compact_days(spark, f"{root}/{table}", schema, day_col, args.cutoff)
        return None
    else:
        for kind in ("startup_hours", "order_hours", "daily_users"):
            if path_exists(spark, f"{root}/counts/{kind}"):
                fold_closed_days(spark, f"{root}/counts/{kind}", kind, args.cutoff)
        return None
    query.awaitTermination()
    return query


if __name__ == "__main__":
    run()
