"""App sessions: a device's launches and events with no long pause between them.

Each micro-batch stores the sessions of its own messages. Stored sessions of a
device belong together when the pause between them is short enough, whichever
batch they came from, so readers merge them. A late message thus joins or
bridges stored sessions without any of them being rewritten, nothing has to be
kept in memory between batches, and a replayed batch overwrites its own part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.json import epoch_millis, evaluate_once, parse_record
from shoplens.functions.timeparts import utc_date
from shoplens.sinks.files import write_batch
from shoplens.sinks.versions import read_live

GAP_MS = 30 * 60 * 1000
_MESSAGE = T.StructType([T.StructField("mid", T.StringType()), T.StructField("ts", T.VariantType())])
_STORED = T.StructType([*[T.StructField(c, T.StringType() if c == "mid" else T.LongType())
                          for c in ("mid", "start_ts", "end_ts", "launches", "events")],
                        T.StructField("startDate", T.StringType()), T.StructField("batch", T.StringType())])


def merge_sessions(parts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Join the sessions of a device that lie at most ``gap_ms`` apart or overlap."""
    in_order = Window.partitionBy("mid").orderBy("start_ts", "end_ts")
    before = F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_ts") - before > gap_ms, F.lit(True))
    # Parts with equal times count as one step, so it doesn't matter which of them comes first.
    session = F.sum(F.col("begins").cast("int")).over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (parts.withColumn("begins", begins).withColumn("session", session).groupBy("mid", "session")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("launches").alias("launches"), F.sum("events").alias("events")).drop("session"))


def find_sessions(messages: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """(mid, start_ts, end_ts, launches, events) of log messages with their ``topic``.

    Messages that are no JSON object, or have no device or no valid time, are
    left out. Messages of one stretch of ``gap_ms`` belong together in any
    case. They are added up before anything is sorted, so a busy device is a
    few rows.
    """
    read = evaluate_once(messages.select("topic", "value"), r=parse_record(F.col("value"), _MESSAGE))
    times = read.select("topic", "r.mid", epoch_millis(F.col("r.ts")).alias("ts")).filter("mid IS NOT NULL AND ts IS NOT NULL")
    stretch = F.col("ts") - F.pmod("ts", F.lit(max(gap_ms, 1)))
    parts = times.groupBy("mid", stretch.alias("stretch")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count_if(F.col("topic") == "app_startup").alias("launches"), F.count_if(F.col("topic") == "app_event").alias("events"))
    return merge_sessions(parts.drop("stretch"), gap_ms)


def store_sessions(path: str, gap_ms: int = GAP_MS) -> Callable[[DataFrame, str], None]:
    """A batch handler that stores the sessions of each batch by the day on which they start."""
    def handle(batch: DataFrame, key: str) -> None:
        write_batch(find_sessions(batch, gap_ms).withColumn("startDate", utc_date(F.col("start_ts"))), path, ["startDate"], key)
    return handle


def read_sessions(spark: SparkSession, path: str, gap_ms: int = GAP_MS) -> DataFrame:
    """The sessions over all stored batches; ``gap_ms`` must be that of the stored ones or longer."""
    return merge_sessions(read_live(spark, path, _STORED, "startDate").drop("startDate", "batch"), gap_ms).select(
        "mid", "start_ts", "end_ts", "launches", "events")
