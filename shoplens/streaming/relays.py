"""Collector routing and the change-log order relay as streams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.timeparts import utc_date
from shoplens.operators import cdc
from shoplens.operators.collector import classify_posts, route, stamp
from shoplens.sinks.facts import archive_logs
from shoplens.sinks.files import write_batch
from shoplens.sinks.topics import publish
from shoplens.streaming.runner import start_batches

NEW_ORDER_TOPIC = "shop_new_order"


@dataclass
class RelayPaths:
    topics: str
    quarantine: str
    checkpoint: str
    archive: str | None = None
    kafka_servers: str | None = None


def collector_batch(paths: RelayPaths):
    """Per batch: stamp and route accepted logs, publish, archive by arrival day, quarantine."""
    def handle(batch: DataFrame, key: str) -> None:
        posts = classify_posts(batch).persist()
        try:
            ok = route(stamp(posts.filter(F.col("reject_reason").isNull())))
            ok = ok.withColumn("archive_date", utc_date(F.col("ts")))
            publish(ok.select("topic", F.col("stamped").alias("value"), F.col("post_id").cast("string").alias("key")),
                    paths.topics, key, paths.kafka_servers)
            if paths.archive:
                archive_logs(ok, paths.archive, key)
            write_batch(posts.filter(F.col("reject_reason").isNotNull())
                        .select("post_id", F.col("body").alias("raw"), "reject_reason"), paths.quarantine, [], key)
        finally:
            posts.unpersist()
    return handle


def start_collector_routing(posts: DataFrame, paths: RelayPaths, available_now: bool = False) -> StreamingQuery:
    """Continuously extract, stamp, route and archive collector logs."""
    return start_batches(posts, paths.checkpoint, collector_batch(paths), available_now=available_now)


def relay_batch(paths: RelayPaths, schema: str = cdc.ORDER_SCHEMA, table: str = cdc.ORDER_TABLE):
    """Per batch: decode the subscription's entries, publish one message per inserted row."""
    def handle(batch: DataFrame, key: str) -> None:
        changes = cdc.classify_changes(cdc.subscribe(batch, schema, table)).persist()
        try:
            inserts = changes.filter(F.col("reject_reason").isNull() & (F.col("event_type") == "INSERT"))
            msgs = cdc.relay_messages(cdc.after_images(inserts)).persist()
            publish(msgs.filter(F.col("reject_reason").isNull())
                    .select(F.lit(NEW_ORDER_TOPIC).alias("topic"), F.col("message").alias("value"),
                            F.concat_ws(":", "seq", "row_index").alias("key")),
                    paths.topics, key, paths.kafka_servers)
            write_batch(msgs.filter(F.col("reject_reason").isNotNull())
                        .select("seq", "row_index", "reject_reason"), paths.quarantine + "/rows", [], key)
            write_batch(changes.filter(F.col("reject_reason").isNotNull())
                        .select("seq", F.col("store_value").alias("raw"), "reject_reason"),
                        paths.quarantine + "/entries", [], key)
            msgs.unpersist()
        finally:
            changes.unpersist()
    return handle


def start_order_relay(entries: DataFrame, paths: RelayPaths, available_now: bool = False) -> StreamingQuery:
    """Continuously turn change-log INSERTs on shopdb.order_info into new-order messages."""
    return start_batches(entries, paths.checkpoint, relay_batch(paths), available_now=available_now)
