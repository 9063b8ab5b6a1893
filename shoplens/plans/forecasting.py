"""Forecasts and anomaly flags learned from the order and launch history.

Both are closed-form statistics computed with aggregates, so they run in
one or two shuffles whatever the history length:

* the hourly order forecast fits, for each hour of the day, a least-squares
  line through the daily order counts and amounts of that hour and
  extends it over the coming days;
* launch anomaly flags compare each (day, hour, area, channel) launch count
  with the mean and standard deviation of the same (hour, area, channel)
  over the other days, and flag cells more than ``z`` deviations away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions.json import evaluate_once
from shoplens.operators.metrics import order_grid
from shoplens.plans import inputs

# Days that an order's date may lie after its message's arrival (time zones, clocks) and before it (late deliveries,
# histories loaded at once); any other date is a mistake.
AHEAD_DAYS, BEHIND_DAYS = 2, 3653


def hourly_order_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 7) -> DataFrame:
    """Orders and amount per hour for the ``horizon_days`` days after the last order day.

    Orders dated more than ``AHEAD_DAYS`` after or ``BEHIND_DAYS`` before their
    own message arrived are mistakes and left out; without an arrival time an
    order counts. Days without orders in an hour count as zero for that hour's
    line. The forecast is clipped at zero. Output: forecastDate, createHour,
    orders_forecast, amount_forecast, history_days.
    """
    od = inputs.orders(spark, data_dir).withColumn("d", F.try_to_date("createDate", "yyyy-MM-dd"))
    od = od.filter(F.col("d").isNotNull() & F.col("createHour").rlike("^[0-9]{2}$"))
    ahead = F.datediff("d", F.to_date("broker_time"))
    od = od.filter(F.coalesce(ahead.between(-BEHIND_DAYS, AHEAD_DAYS), F.lit(True)))
    cells = order_grid(od, ["d", "createHour"]).withColumn("x", F.unix_date("d").cast("double"))
    # The history span and its zero-filled sums of x and x^2 (closed forms) in one scalar subquery,
    # bound once per row so every expression below reads the same value.
    first, last = F.min("x"), F.max("x")
    n = last - first + 1
    span = cells.select(F.struct(
        last.alias("last"), n.alias("n"), (n * (first + last) / 2).alias("sx"),
        ((last * (last + 1) * (2 * last + 1) - (first - 1) * first * (2 * first - 1)) / 6).alias("sxx"),
    )).scalar()
    fit = evaluate_once(cells.groupBy("createHour").agg(
        F.sum("orders").alias("sy"), F.sum(F.col("x") * F.col("orders")).alias("sxy"),
        F.sum("amount").alias("sa"), F.sum(F.col("x") * F.col("amount")).alias("sxa")), g=span)
    days, sum_x, sum_xx, last = F.col("g.n"), F.col("g.sx"), F.col("g.sxx"), F.col("g.last")
    denom = days * sum_xx - sum_x * sum_x
    slope_o = F.when(denom != 0, (days * F.col("sxy") - sum_x * F.col("sy")) / denom).otherwise(0.0)
    slope_a = F.when(denom != 0, (days * F.col("sxa") - sum_x * F.col("sa")) / denom).otherwise(0.0)
    fit = fit.select("createHour", "g", slope_o.alias("bo"), ((F.col("sy") - slope_o * sum_x) / days).alias("ao"),
                     slope_a.alias("ba"), ((F.col("sa") - slope_a * sum_x) / days).alias("aa"),
                     days.cast("bigint").alias("history_days"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("k")
    out = fit.select("*", ahead).withColumn("x", F.col("g.last") + F.col("k"))
    return out.select(
        F.date_from_unix_date(F.col("x").cast("int")).cast("string").alias("forecastDate"), "createHour",
        F.greatest(F.lit(0.0), F.col("ao") + F.col("bo") * F.col("x")).alias("orders_forecast"),
        F.greatest(F.lit(0.0), F.col("aa") + F.col("ba") * F.col("x")).alias("amount_forecast"),
        "history_days")


def launch_anomaly_flags(spark: SparkSession, data_dir: str, z: float = 3.0, min_days: int = 3) -> DataFrame:
    """Launch counts per (day, hour, area, channel) with their baseline and a flag.

    The baseline of a cell is the mean and standard deviation of the same
    (hour, area, channel) over the other days that had launches there
    (leave-one-out, so a spike does not hide itself). Only cells with at
    least ``min_days`` other days are judged. Output: logDate, logHour,
    area, ch, startups, expected, stddev, zscore, flagged.
    """
    cells = (inputs.startups(spark, data_dir).groupBy("logDate", "logHour", "area", "ch")
             .agg(F.count(F.lit(1)).cast("double").alias("startups")))
    alike = Window.partitionBy("logHour", "area", "ch")  # NULLs form cells of their own
    j = (cells.withColumn("n", F.count(F.lit(1)).over(alike)).withColumn("s", F.sum("startups").over(alike))
         .withColumn("ss", F.sum(F.col("startups") ** 2).over(alike)))
    n = F.col("n") - 1
    mean = F.try_divide(F.col("s") - F.col("startups"), n)
    var = F.try_divide(F.col("ss") - F.col("startups") ** 2, n) - mean * mean
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    # A steady cell has no deviation of its own: counts vary by about the root of their mean.
    zscore = (F.col("startups") - mean) / F.when(sd > 1e-6, sd).otherwise(F.greatest(F.sqrt(mean), F.lit(1.0)))
    judged = n >= min_days
    return j.select(
        "logDate", "logHour", "area", "ch", "startups",
        F.when(judged, mean).alias("expected"), F.when(judged, sd).alias("stddev"),
        F.when(judged, zscore).alias("zscore"),
        F.coalesce(judged & (F.abs(zscore) > z), F.lit(False)).alias("flagged"))
