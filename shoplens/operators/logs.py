"""App log parsing: startup and behaviour-event messages.

A message is accepted when its text is a JSON object whose ``ts`` is a JSON
integer or a string of digits (epoch milliseconds). Every field is read as
text, so a numeric ``uid`` becomes its digits and text keeps its case and
spaces. Rejected rows keep their raw text and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import (epoch_millis, evaluate_once, is_json_integer, is_json_null, parse_record,
                                     text_reject_reason)
from shoplens.functions.timeparts import epoch_parts
from shoplens.schemas import EVENT_FIELDS, EVENT_RECORD, STARTUP_FIELDS, STARTUP_RECORD

POSITION = ["kafka_partition", "kafka_offset", "broker_time"]


def _log_reject(value: Column, rec: Column, ts: Column) -> Column:
    return F.coalesce(
        text_reject_reason(value, rec),
        F.when(is_json_null(rec["ts"]), F.lit("ts missing or null")),
        F.when(~is_json_integer(rec["ts"]), F.lit("ts is not an integer")),
        F.when(ts.isNull(), F.lit("ts is beyond any date")),
    )


def classify_startups(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Parse startup messages; adds the typed fields, time parts and ``reject_reason``.

    Keeps the message position columns that are present. ``logType`` is the
    message's ``type``. Accepted rows have a NULL ``reject_reason``.
    """
    keep = [c for c in POSITION if c in messages.columns]
    parsed = evaluate_once(messages.select(*keep, "value"), _r=parse_record(F.col("value"), STARTUP_RECORD))
    parsed = parsed.withColumn("_ts", epoch_millis(F.col("_r.ts")))
    ts = F.col("_ts")
    fields = [F.col(f"_r.{f}").alias(f) for f in STARTUP_FIELDS if f not in ("type", "ts")]
    return parsed.select(
        *keep, "value", *fields,
        F.col("_r.type").alias("logType"),
        ts.alias("ts"),
        *epoch_parts(ts, tz),
        _log_reject(F.col("value"), F.col("_r"), ts).alias("reject_reason"),
    )


def parse_startups(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Accepted startup rows only (without the raw text)."""
    return (classify_startups(messages, tz)
            .filter(F.col("reject_reason").isNull())
            .drop("reject_reason", "value"))


def startup_rejects(messages: DataFrame) -> DataFrame:
    """Rejected startup messages with their raw text and the reason."""
    keep = [c for c in ("kafka_partition", "kafka_offset") if c in messages.columns]
    return (classify_startups(messages)
            .filter(F.col("reject_reason").isNotNull())
            .select(*keep, F.col("value").alias("raw"), "reject_reason"))


def parse_events(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Behaviour events: JSON objects with ``type`` exactly 'event' and a valid ``ts``."""
    keep = [c for c in POSITION if c in messages.columns]
    parsed = evaluate_once(messages.select(*keep, "value"), _r=parse_record(F.col("value"), EVENT_RECORD))
    parsed = parsed.withColumn("_ts", epoch_millis(F.col("_r.ts")))
    ts = F.col("_ts")
    fields = [F.col(f"_r.{f}").alias(f) for f in EVENT_FIELDS if f != "ts"]
    out = parsed.select(*keep, *fields, ts.alias("ts"), *epoch_parts(ts, tz),
                        _log_reject(F.col("value"), F.col("_r"), ts).alias("reject_reason"))
    return (out.filter(F.col("reject_reason").isNull() & (F.col("type") == "event"))
            .drop("reject_reason"))
