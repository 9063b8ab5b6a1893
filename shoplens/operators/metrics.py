"""Dashboard metrics over startup and order rows.

All metrics are plain aggregates: a filter on the day column (which prunes
partitions when the input is a day-partitioned fact table), a partial
aggregate before the shuffle and a final aggregate after it. Totals are
global aggregates, so a day with no rows still gives one row with zero.
Hourly results return every non-empty hour; the legacy capped top-N view
is ``top_buckets``.

Distinct users per hour count each user once, at the hour of their first
launch that day, so the hours add up to the day's distinct users. Within
one day the earliest launch's hour is the smallest hour text of that user,
which lets one ``(uid, hour)`` aggregate serve launches and users at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

DEFAULT_DAY = "2026-03-15"


def on_day(df: DataFrame, day_col: str, day: str | None) -> DataFrame:
    """Exact text equality on the day column; no filter when ``day`` is None."""
    return df if day is None else df.filter(F.col(day_col) == F.lit(day))


def order_amount(orders: DataFrame) -> Column:
    """The sum of the orders' amounts as DOUBLE: exact, but for amounts or sums beyond an exact decimal."""
    amount = F.col("totalAmount")
    exact = F.coalesce(F.try_sum(amount).cast("double"), F.sum(amount.cast("double")), F.lit(0.0))
    return exact + F.coalesce(F.sum("largeAmount"), F.lit(0.0)) if "largeAmount" in orders.columns else exact


def amount_parts() -> list[Column]:
    """Both parts of the amount added up; a sum beyond the exact type goes to the DOUBLE part."""
    exact = F.try_sum("totalAmount")
    beyond = F.when(exact.isNull(), F.sum(F.col("totalAmount").cast("double")))
    return [exact.alias("totalAmount"),
            (F.coalesce(F.sum("largeAmount"), F.lit(0.0)) + F.coalesce(beyond, F.lit(0.0))).alias("largeAmount")]


def amount_value() -> Column:
    """An order's amount as DOUBLE, however many digits it has."""
    return F.coalesce(F.col("totalAmount").cast("double"), F.col("largeAmount")).alias("totalAmount")


def _keys(day_col: str, day: str | None) -> list[str]:
    """Group by day as well when no day is given."""
    return [] if day is not None else [day_col]


def cap_hours(hourly: DataFrame, hour_col: str, by: str, size: int | None, day_col: str) -> DataFrame:
    """Keep the ``size`` hours with the largest ``by`` per day, ties by smaller hour text.

    This is the legacy dashboard's bucket cap; ``None`` keeps every hour.
    The ranking runs over already aggregated hours: a few dozen per day.
    """
    if size is None:
        return hourly
    keys = [day_col] if day_col in hourly.columns else []
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(by), F.asc(hour_col)))
    return hourly.withColumn("_rank", rank).filter(F.col("_rank") <= size).drop("_rank")


# ---- launches and users -----------------------------------------------------

def launch_total(startups: DataFrame, day: str | None) -> DataFrame:
    """Launches on ``day`` (one row, 0 when empty), or per day when ``day`` is None."""
    keys = _keys("logDate", day)
    return on_day(startups, "logDate", day).groupBy(*keys).agg(F.count(F.lit(1)).alias("startups"))


def launches_by_hour(startups: DataFrame, day: str | None, size: int | None = None) -> DataFrame:
    keys = _keys("logDate", day)
    hourly = on_day(startups, "logDate", day).groupBy(*keys, "logHour").agg(F.count(F.lit(1)).alias("startups"))
    return cap_hours(hourly, "logHour", "startups", size, "logDate")


def distinct_users_total(startups: DataFrame, day: str | None) -> DataFrame:
    keys = _keys("logDate", day)
    return on_day(startups, "logDate", day).groupBy(*keys).agg(F.count_distinct("uid").alias("dau"))


def launch_hours(startups: DataFrame, keys: list[str]) -> DataFrame:
    """Launches and first-launch users per (``keys``, logHour), in one pipeline.

    Launches are first counted per (keys, uid, hour); each user's hours,
    at most 24 of them per day, are then gathered with the user's first
    hour, so one more aggregate per (keys, hour) yields both the launches
    and the users whose first launch falls in that hour. Every step is a
    partial-then-final aggregate: a user with a third of all launches is
    reduced to 24 rows per day before any shuffle.
    """
    pairs = startups.groupBy(*keys, "uid", "logHour").agg(F.count(F.lit(1)).alias("n"))
    users = pairs.groupBy(*keys, "uid").agg(F.min("logHour").alias("first"),
                                            F.collect_list(F.struct("logHour", "n")).alias("hours"))
    rows = users.select(*keys, "uid", "first", F.inline("hours"))
    first = (F.col("logHour") == F.col("first")) & F.col("uid").isNotNull()
    return rows.groupBy(*keys, "logHour").agg(F.sum("n").alias("startups"), F.count_if(first).alias("dau"))


def users_by_first_hour(startups: DataFrame, day: str | None, size: int | None = None) -> DataFrame:
    keys = _keys("logDate", day)
    hourly = (launch_hours(on_day(startups, "logDate", day), keys).filter(F.col("dau") > 0)
              .select(*keys, "logHour", "dau"))
    return cap_hours(hourly, "logHour", "dau", size, "logDate")


def launch_grid(startups: DataFrame, day: str | None = None) -> DataFrame:
    """Launches and first-launch users for every (day, hour) with launches."""
    return launch_hours(on_day(startups, "logDate", day), ["logDate"]).select(
        "logDate", "logHour", "startups", "dau")


def launches_and_users_by_day(startups: DataFrame) -> DataFrame:
    return startups.groupBy("logDate").agg(F.count(F.lit(1)).alias("startups"),
                                           F.count_distinct("uid").alias("dau"))


# ---- orders -----------------------------------------------------------------

def order_total(orders: DataFrame, day: str | None) -> DataFrame:
    keys = _keys("createDate", day)
    return on_day(orders, "createDate", day).groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"))


def orders_by_hour(orders: DataFrame, day: str | None, size: int | None = None) -> DataFrame:
    keys = _keys("createDate", day)
    hourly = on_day(orders, "createDate", day).groupBy(*keys, "createHour").agg(F.count(F.lit(1)).alias("orders"))
    return cap_hours(hourly, "createHour", "orders", size, "createDate")


def amount_total(orders: DataFrame, day: str | None) -> DataFrame:
    keys = _keys("createDate", day)
    return on_day(orders, "createDate", day).groupBy(*keys).agg(order_amount(orders).alias("amount"))


def amount_by_hour(orders: DataFrame, day: str | None, size: int | None = None) -> DataFrame:
    """Exact amount per hour; with ``size`` the hours are chosen by order count, as the cap did."""
    keys = _keys("createDate", day)
    hourly = on_day(orders, "createDate", day).groupBy(*keys, "createHour").agg(
        F.count(F.lit(1)).alias("orders"), order_amount(orders).alias("amount"))
    return cap_hours(hourly, "createHour", "orders", size, "createDate").select(*keys, "createHour", "amount")


def order_grid(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Order count and exact amount per group of ``keys``."""
    return orders.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"),
                                     order_amount(orders).alias("amount"))


def top_buckets(orders: DataFrame, day: str | None, size: int = 10) -> DataFrame:
    """The ``size`` hours with the most orders (per day when ``day`` is None), with their rank.

    The amount of each kept hour rides along: hours are chosen by count, as
    the legacy capped bucket query does. The ranking window runs over the
    already aggregated hours of a day, a few dozen rows at most.
    """
    keys = _keys("createDate", day)
    hours = order_grid(on_day(orders, "createDate", day), [*keys, "createHour"])
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("orders"), F.asc("createHour")))
    return (hours.withColumn("rank", rank).filter(F.col("rank") <= size)
            .select(*keys, "createHour", "orders", "amount", F.col("rank").cast("int")))


# ---- one-day report and hour maps ---------------------------------------------

def _long_rows(hourly: DataFrame, hour: str, metrics: dict[str, Column]) -> DataFrame:
    """(metric, hour, value) rows of hourly aggregates plus an 'all' row per metric.

    A global aggregate always yields one row, even for an empty day, so the
    totals exist whatever the input. The hourly rows of one day (a few
    dozen at most) travel in that row and are unpacked again.
    """
    packed = hourly.agg(
        F.collect_list(F.struct(F.col(hour).alias("h"), *[v.alias(m) for m, v in metrics.items()])).alias("hs"),
        *[F.coalesce(F.sum(v), F.lit(0)).cast("double").alias(f"total_{m}") for m, v in metrics.items()])
    def present(m: str):
        # An hour with launches can have no first-launch user; such hours have no 'dau' row.
        return (lambda e: e[m].isNotNull() & (e[m] != 0)) if m == "dau" else (lambda e: e[m].isNotNull())

    def as_row(m: str):
        return lambda e: F.struct(F.lit(m).alias("metric"), e["h"].alias("hour"), e[m].cast("double").alias("value"))

    entries = []
    for m in metrics:
        entries.append(F.transform(F.filter("hs", present(m)), as_row(m)))
        entries.append(F.array(F.struct(F.lit(m).alias("metric"), F.lit("all").alias("hour"),
                                        F.col(f"total_{m}").alias("value"))))
    return packed.select(F.inline(F.concat(*entries)))


def day_report_rows(startups: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Long form (metric, hour, value) of the four metrics; hour 'all' is the total.

    One linear pipeline per input: launches and first-launch users per hour
    from ``launch_hours``, orders and exact amounts per hour from one
    aggregate. Each input is scanned once; totals always exist, hourly rows
    only for non-empty hours.
    """
    launches = launch_hours(on_day(startups, "logDate", day), [])
    hours = on_day(orders, "createDate", day).groupBy("createHour").agg(
        F.count(F.lit(1)).alias("orders"), order_amount(orders).alias("amount"))
    return (_long_rows(launches, "logHour", {"startups": F.col("startups"), "dau": F.col("dau")})
            .unionByName(_long_rows(hours, "createHour", {"orders": F.col("orders"), "amount": F.col("amount")})))


def hour_maps(report_rows: DataFrame) -> DataFrame:
    """Fold hourly (metric, hour, value) rows into one hour -> value map per metric.

    Each metric has at most one entry per distinct hour, so the collected
    list is bounded by the day's hours. Metrics with no hourly row still get
    a row, with an empty map, because the totals row is always present.
    """
    entries = F.when(F.col("hour") != "all", F.struct(F.col("hour"), F.col("value")))
    return (report_rows.groupBy("metric")
            .agg(F.array_sort(F.collect_list(entries)).alias("entries"))
            .select("metric", F.map_from_entries("entries").alias("buckets")))


# ---- dashboard answers and subtotals --------------------------------------------

def dashboard_answers(startups: DataFrame, orders: DataFrame) -> DataFrame:
    """The six dashboard answers for the launches and orders of one day, as (query, hour, value).

    Totals have the hour ``all`` and exist for an empty day too; each hour with facts has its own row.
    """
    def answers(rows: DataFrame, hour: str, values: dict[str, Column]) -> DataFrame:
        total = rows.agg(*[v.alias(name) for name, v in values.items()]).withColumn("hour", F.lit("all"))
        hours = rows.groupBy(F.col(hour).alias("hour")).agg(*[v.alias(name) for name, v in values.items()])
        each = lambda ending: F.inline(F.array(*[
            F.struct(F.lit(name + ending).alias("query"), F.col("hour"), F.col(name).cast("double").alias("value"))
            for name in values]))
        return total.select(each("_total")).unionByName(hours.select(each("_by_hour")))

    count = F.count(F.lit(1))
    return answers(startups, "logHour", {"startup_count": count}).unionByName(
        answers(orders, "createHour", {"order_count": count, "order_amount": order_amount(orders)}))


CUBE = ["createDate", "orderStatus", "area", "paymentWay"]


def order_subtotals(orders: DataFrame, dimensions: list[str] = CUBE) -> DataFrame:
    """Orders and amounts for every combination of ``dimensions``; ``grouped_by`` names those of a row.

    The orders are first added up per combination of all dimensions, so only
    these sums, and not the orders, are multiplied by the number of subsets.
    """
    cells = orders.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("orders"), *amount_parts())
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    return cells.cube(*dimensions).agg(named.alias("grouped_by"), F.sum("orders").alias("orders"),
                                       order_amount(cells).alias("amount")).select("grouped_by", *dimensions, "orders", "amount")
