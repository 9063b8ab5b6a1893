"""Parsed inputs shared by the queries: startups, events and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.logs import parse_events, parse_startups
from shoplens.operators.orders import order_facts, parse_orders
from shoplens.sources.tables import read_table, read_topic

STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"
ORDER_TOPIC = "shop_new_order"


def startups(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Accepted startup rows of the startup topic, with time parts in ``tz``."""
    return parse_startups(read_topic(spark, data_dir, "log_messages", STARTUP_TOPIC), tz)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted behaviour events of the event topic."""
    return parse_events(read_topic(spark, data_dir, "log_messages", EVENT_TOPIC))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts: accepted orders with a usable ``createTime`` and its cut parts."""
    return order_facts(read_table(spark, data_dir, "order_messages"))


def parsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders (JSON object, valid amount), whatever their ``createTime``."""
    return parse_orders(read_table(spark, data_dir, "order_messages"))
