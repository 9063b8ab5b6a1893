"""Stateful daily deduplication of startups.

Each (logDate, uid) is emitted at most once across micro-batches and
restarts. State is kept per key by ``dropDuplicatesWithinWatermark`` and
evicted once the event-time watermark passes it. The delay must cover a
whole day plus the clock skew of late rows: with less than a day, a key's
state could be evicted while rows of the same day can still arrive on time,
and the user would be emitted twice; so delays under 25 hours are refused.

A time in the far future (a ``ts`` in microseconds, say) must not move the
watermark there, which would drop all later users: for the watermark, a
startup is never later than a day after its message arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DELAY_HOURS = 25
DEFAULT_DELAY_HOURS = 30


def event_time(rows: DataFrame) -> Column:
    """The time of a row for watermarks: its ``ts``, at most a day after ``broker_time`` where that is known."""
    ts = F.timestamp_millis("ts")
    return F.least(ts, F.col("broker_time") + F.expr("INTERVAL 1 DAY")) if "broker_time" in rows.columns else ts


def dedup_daily_users(startups: DataFrame, delay_hours: int = DEFAULT_DELAY_HOURS) -> DataFrame:
    """One startup per (logDate, uid); NULL uid dropped; late rows beyond the watermark dropped."""
    if delay_hours < MIN_DELAY_HOURS:
        raise ValueError(f"watermark delay {delay_hours} h is under {MIN_DELAY_HOURS} h: "
                         "state would expire inside a day and users could be counted twice")
    return (startups.filter(F.col("uid").isNotNull())
            .withColumn("eventTime", event_time(startups))
            .withWatermark("eventTime", f"{delay_hours} hours")
            .dropDuplicatesWithinWatermark(["logDate", "uid"]))
