"""Order queries: parsing, time parts, JSON messages and per-day totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.json import evaluate_once, parse_record, variant_kind, variant_text
from shoplens.functions.timeparts import text_parts, text_time_ok
from shoplens.operators import metrics as m
from shoplens.operators.orders import order_rejects, orders_to_json
from shoplens.plans import inputs
from shoplens.plans.sql_views import ORDER_ROWS_SQL
from shoplens.schemas import ORDER_RECORD
from shoplens.sources.tables import read_table


def parse_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows: text fields as given, the amount as its exact value in DOUBLE."""
    return inputs.parsed_orders(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "id", "userId", "orderStatus", "paymentWay", "consignee",
        "consigneeTel", "deliveryAddress", "area", "createTime", m.amount_value())


def order_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages rejected by the fact parser, with raw text and reason."""
    return order_rejects(read_table(spark, data_dir, "order_messages"))


def time_parts_from_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, hour and hour-minute cut from each order's ``createTime`` text."""
    df = evaluate_once(read_table(spark, data_dir, "order_messages").select("kafka_partition", "kafka_offset", "value"),
                       r=parse_record(F.col("value"), ORDER_RECORD))
    ct = F.when(variant_kind(F.col("r.createTime")) == "STRING", variant_text(F.col("r.createTime")))
    return (df.filter(F.col("r").isNotNull() & text_time_ok(ct, pieces=True))
            .select("kafka_partition", "kafka_offset", ct.alias("createTime"), *text_parts(ct, pieces=True)))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted order back as one JSON message of its 18 fields."""
    return orders_to_json(inputs.parsed_orders(spark, data_dir)).select("kafka_partition", "kafka_offset", "json")


def orders_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and exact amount for every (creation day, hour)."""
    return m.order_grid(inputs.orders(spark, data_dir), ["createDate", "createHour"])


def orders_by_status_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and exact amount per (creation day, order status)."""
    return m.order_grid(inputs.orders(spark, data_dir), ["createDate", "orderStatus"])


def order_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amounts with every subtotal over creation day, status, area and payment way."""
    return m.order_subtotals(inputs.orders(spark, data_dir))


# ---- reference SQL ------------------------------------------------------------

PARSE_ORDER_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT kafka_partition, kafka_offset, id, userId, orderStatus, paymentWay, consignee, consigneeTel,
       deliveryAddress, area, createTime, CAST(totalAmount AS DOUBLE) AS totalAmount FROM order_rows"""

TIME_PARTS_FROM_STRING_SQL = r"""WITH order_json AS (
  SELECT kafka_partition, kafka_offset, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM order_messages),
t AS (SELECT kafka_partition, kafka_offset, j->>'$.createTime' AS createTime FROM order_json
      WHERE json_type(j) = 'OBJECT')
SELECT kafka_partition, kafka_offset, createTime, split_part(createTime, ' ', 1) AS createDate,
       split_part(split_part(createTime, ' ', 2), ':', 1) AS createHour,
       split_part(split_part(createTime, ' ', 2), ':', 1) || ':' || split_part(split_part(createTime, ' ', 2), ':', 2)
         AS createHourMinute
FROM t WHERE strpos(split_part(createTime, ' ', 2), ':') > 0"""

ORDERS_BY_DAY_HOUR_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT createDate, createHour, count(*) AS orders, CAST(coalesce(sum(totalAmount), 0) AS DOUBLE) AS amount
FROM order_fact_rows GROUP BY createDate, createHour"""

ORDERS_BY_STATUS_DAY_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT createDate, orderStatus, count(*) AS orders, CAST(coalesce(sum(totalAmount), 0) AS DOUBLE) AS amount
FROM order_fact_rows GROUP BY createDate, orderStatus"""

ORDER_CUBE_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT concat_ws(',', CASE WHEN grouping(createDate) = 0 THEN 'createDate' END,
                 CASE WHEN grouping(orderStatus) = 0 THEN 'orderStatus' END, CASE WHEN grouping(area) = 0 THEN 'area' END,
                 CASE WHEN grouping(paymentWay) = 0 THEN 'paymentWay' END) AS grouped_by,
       createDate, orderStatus, area, paymentWay, count(*) AS orders,
       CAST(coalesce(sum(totalAmount), 0) AS DOUBLE) AS amount
FROM order_fact_rows GROUP BY CUBE (createDate, orderStatus, area, paymentWay)"""
