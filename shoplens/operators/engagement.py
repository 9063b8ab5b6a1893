"""Which app launch a behaviour event followed: an as-of join per device, in time order.

Launches and events of a device are sorted together, so each is read once. A
busy device is split by the hour, and what its last launch before an hour was
comes from a small table of one row per device and hour. So no task sorts more
than one hour of one device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOUR_MS = 3_600_000


def last_launches(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Each event with ``launch``: (ts, ch) of its device's last launch not after it, or NULL.

    Of launches with equal times the one with the smallest ``ch`` counts, NULL
    last. Events without a device have no launch.
    """
    known = launches.filter(F.col("mid").isNotNull()).groupBy("mid", "ts").agg(F.min("ch").alias("ch"))
    sides = (known.select("mid", "ts", F.struct("ts", "ch").alias("launch"), F.lit(None).cast("string").alias("evid"))
             .unionByName(events.filter(F.col("mid").isNotNull())
                          .select("mid", "ts", F.lit(None).cast("struct<ts:bigint,ch:string>").alias("launch"), "evid")
                          .withColumn("event", F.lit(True)), allowMissingColumns=True)
             .withColumn("hour", F.floor(F.col("ts") / HOUR_MS)))
    # Launches sort before the events of the same time.
    in_hour = Window.partitionBy("mid", "hour").orderBy("ts", F.col("event").asc_nulls_first())
    hours = Window.partitionBy("mid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (sides.groupBy("mid", "hour").agg(F.max_by("launch", F.col("launch.ts")).alias("launch"))
               .select("mid", "hour", F.last("launch", ignorenulls=True).over(hours).alias("earlier"))
               .filter(F.col("earlier").isNotNull()))
    within = F.last("launch", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0))
    joined = (sides.withColumn("within", within).filter("event").join(earlier, ["mid", "hour"], "left")
              .select("mid", "ts", "evid", F.coalesce("within", "earlier").alias("launch")))
    nobody = events.filter(F.col("mid").isNull()).select(
        "mid", "ts", "evid", F.lit(None).cast("struct<ts:bigint,ch:string>").alias("launch"))
    return joined.unionByName(nobody)


def engagement_by_channel(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Events and devices per download channel of the launch that each event followed, and action."""
    credited = F.col("launch").isNotNull().alias("credited")
    return (last_launches(launches, events).groupBy(credited, F.col("launch.ch").alias("ch"), "evid")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("mid").alias("devices")))
