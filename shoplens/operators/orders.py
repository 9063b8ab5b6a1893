"""New-order messages: parse, validate the amount, cut time parts, back to JSON.

Orders travel with every field as a JSON string. ``totalAmount`` may also be
a JSON number; NULL, absent or '' means no amount (the order still counts),
a plain decimal is its exact value and anything else is rejected. The amount
is kept as an exact decimal so sums do not depend on row order; one with more
digits than a decimal holds goes to ``largeAmount`` as a DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import (amount_reject_reason, decimal_amount, evaluate_once, large_amount, parse_record,
                                     text_reject_reason, variant_kind, variant_text)
from shoplens.functions.timeparts import text_parts, text_time_ok
from shoplens.schemas import ORDER_FIELDS, ORDER_RECORD

POSITION = ["kafka_partition", "kafka_offset", "broker_time"]


def _classified(messages: DataFrame) -> DataFrame:
    """All 18 fields as text, ``totalAmount`` as a decimal, ``reject_reason`` and ``_time_kind``."""
    keep = [c for c in POSITION if c in messages.columns]
    parsed = evaluate_once(messages.select(*keep, "value"), _r=parse_record(F.col("value"), ORDER_RECORD))
    own = {"totalAmount": decimal_amount, "createTime": variant_text}
    fields = [own.get(f, lambda x: x)(F.col(f"_r.{f}")).alias(f) for f in ORDER_FIELDS]
    reason = F.coalesce(
        text_reject_reason(F.col("value"), F.col("_r")),
        amount_reject_reason(F.col("_r.totalAmount"), F.col("value")),
    )
    large = large_amount(F.col("_r.totalAmount"), F.col("value")).alias("largeAmount")
    return parsed.select(*keep, "value", *fields, large, reason.alias("reject_reason"),
                         variant_kind(F.col("_r.createTime")).alias("_time_kind"))


def classify_orders(messages: DataFrame) -> DataFrame:
    """All 18 fields as text, ``totalAmount`` as a decimal, and ``reject_reason``."""
    return _classified(messages).drop("_time_kind")


def parse_orders(messages: DataFrame) -> DataFrame:
    """Accepted orders: JSON objects with a valid or empty amount."""
    return (classify_orders(messages).filter(F.col("reject_reason").isNull())
            .drop("reject_reason", "value"))


def classify_order_facts(messages: DataFrame) -> DataFrame:
    """Orders plus the cut time parts; a ``createTime`` without 'date HH:mm' is rejected."""
    df = _classified(messages)
    is_text = F.coalesce(F.col("_time_kind") == "STRING", F.lit(False))
    reason = F.coalesce(
        F.col("reject_reason"),
        F.when(~(is_text & text_time_ok(F.col("createTime"))), F.lit("createTime has no 'date HH:mm' part")),
    )
    return df.select(*[c for c in df.columns if c not in ("reject_reason", "_time_kind")], *text_parts(F.col("createTime")),
                     reason.alias("reject_reason"))


def order_facts(messages: DataFrame) -> DataFrame:
    """Order fact rows: accepted orders with ``createDate``, ``createHour``, ``createHourMinute``."""
    return (classify_order_facts(messages).filter(F.col("reject_reason").isNull())
            .drop("reject_reason", "value"))


def order_rejects(messages: DataFrame) -> DataFrame:
    """Rejected order messages with the raw text and the reason."""
    keep = [c for c in ("kafka_partition", "kafka_offset") if c in messages.columns]
    return (classify_order_facts(messages).filter(F.col("reject_reason").isNotNull())
            .select(*keep, F.col("value").alias("raw"), "reject_reason"))


def orders_to_json(orders: DataFrame) -> DataFrame:
    """One JSON message per order: the 18 fields, NULL fields left out.

    ``to_json`` omits NULL struct fields, writes text as JSON strings and the
    decimal amount as a JSON number.
    """
    others = [c for c in orders.columns if c not in (*ORDER_FIELDS, "largeAmount")]
    large = F.struct(*[F.col("largeAmount").alias(f) if f == "totalAmount" else F.col(f) for f in ORDER_FIELDS])
    text = F.when(F.col("largeAmount").isNull(), F.to_json(F.struct(*ORDER_FIELDS))).otherwise(F.to_json(large))
    return orders.select(*others, text.alias("json"))
