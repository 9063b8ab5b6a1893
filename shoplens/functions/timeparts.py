"""Day, hour and minute text from epoch milliseconds or from time text.

Both forms avoid the session time zone: epoch values are turned into a UTC
wall-clock ``TIMESTAMP_NTZ`` by adding milliseconds to the epoch, then moved
to the requested zone with ``convert_timezone``. Text times are cut, never
parsed, so they keep exactly the digits the source wrote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def local_wall_clock(ts_millis: Column, tz: str = "UTC") -> Column:
    """Wall-clock time of an epoch-millisecond instant in zone ``tz``."""
    utc = F.timestamp_add("MILLISECOND", ts_millis, _epoch())
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def epoch_parts(ts_millis: Column, tz: str = "UTC", prefix: str = "log") -> list[Column]:
    """``<prefix>Date`` (yyyy-MM-dd), ``<prefix>Hour`` (HH) and ``<prefix>HourMinute`` (HH:mm)."""
    wall = local_wall_clock(ts_millis, tz)
    return [
        F.date_format(wall, "yyyy-MM-dd").alias(f"{prefix}Date"),
        F.date_format(wall, "HH").alias(f"{prefix}Hour"),
        F.date_format(wall, "HH:mm").alias(f"{prefix}HourMinute"),
    ]


def utc_date(ts_millis: Column) -> Column:
    """UTC yyyy-MM-dd of an epoch-millisecond instant."""
    return F.date_format(local_wall_clock(ts_millis), "yyyy-MM-dd")


def _cut(create_time: Column, pieces: bool) -> tuple[Column, Column]:
    """The date and the clock text: at the first space, or the first two space-separated pieces."""
    parts = F.split(create_time, " ", -1 if pieces else 2)
    return F.get(parts, 0), F.get(parts, 1)


def text_time_ok(create_time: Column, pieces: bool = False) -> Column:
    """True when the text after the first space (or, with ``pieces``, the second piece) holds ':'."""
    return F.coalesce(F.instr(_cut(create_time, pieces)[1], ":") > 0, F.lit(False))


def text_parts(create_time: Column, prefix: str = "create", pieces: bool = False) -> list[Column]:
    """Cut ``yyyy-MM-dd HH:mm[:ss]`` text into date, hour and hour-minute text.

    The text before the first space is the date; that between the space and
    the first ':' after it is the hour, and the hour plus the text after that
    ':' up to the next ':' is the hour-minute. With ``pieces`` the clock is
    the second space-separated piece only. No digit checks, no zones.
    """
    date, clock = _cut(create_time, pieces)
    hour = F.substring_index(clock, ":", 1)
    minute = F.coalesce(F.get(F.split(clock, ":"), 1), F.lit(""))
    return [
        date.alias(f"{prefix}Date"),
        hour.alias(f"{prefix}Hour"),
        F.concat(hour, F.lit(":"), minute).alias(f"{prefix}HourMinute"),
    ]
