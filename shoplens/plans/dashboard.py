"""The day dashboard: launches, distinct users, orders and revenue.

The dashboard asks six questions (launches and orders in total and per
hour, revenue in total and per hour), plus the daily active-user numbers
(distinct users, and users by the hour of their first launch), the capped
top-hours view of the legacy dashboard, and a one-call day report.

With ``day=None`` every query answers for all days at once (the day becomes
a key); hourly queries take ``size`` to keep only the busiest hours per
day, as the legacy dashboard's 10-bucket cap does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import metrics as m
from shoplens.plans import inputs
from shoplens.plans.sql_views import ORDER_ROWS_SQL, STARTUP_ROWS_SQL
from shoplens.session import work_dir
from shoplens.sinks.facts import append_order_facts, append_startup_facts, read_order_facts, read_startup_facts

DEFAULT_DAY = m.DEFAULT_DAY


def startup_count_total(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_DAY) -> DataFrame:
    """Launches on ``day``: every accepted startup, repeats and NULL users included."""
    return m.launch_total(inputs.startups(spark, data_dir), day)


def startup_count_by_hour(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_DAY,
                          size: int | None = None) -> DataFrame:
    """Launches per UTC hour of ``day``; every non-empty hour, no cap."""
    return m.launches_by_hour(inputs.startups(spark, data_dir), day, size)


def dau_total(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_DAY) -> DataFrame:
    """Distinct non-null users with a launch on ``day``."""
    return m.distinct_users_total(inputs.startups(spark, data_dir), day)


def dau_by_hour(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_DAY,
                size: int | None = None) -> DataFrame:
    """Users per hour of their first launch on ``day``; sums to ``dau_total``."""
    return m.users_by_first_hour(inputs.startups(spark, data_dir), day, size)


def order_count_total(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_DAY) -> DataFrame:
    """Orders created on ``day``, any status, repeats and NULL amounts included."""
    return m.order_total(inputs.orders(spark, data_dir), day)


def order_count_by_hour(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_DAY,
                        size: int | None = None) -> DataFrame:
    """Orders per creation hour of ``day``."""
    return m.orders_by_hour(inputs.orders(spark, data_dir), day, size)


def order_amount_total(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_DAY) -> DataFrame:
    """Exact sum of the amounts of ``day``'s orders, as DOUBLE (0.0 when none)."""
    return m.amount_total(inputs.orders(spark, data_dir), day)


def order_amount_by_hour(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_DAY,
                         size: int | None = None) -> DataFrame:
    """Exact sum of amounts per creation hour of ``day``."""
    return m.amount_by_hour(inputs.orders(spark, data_dir), day, size)


def top_hour_buckets(spark: SparkSession, data_dir: str, day: str | None = DEFAULT_DAY, size: int = 10) -> DataFrame:
    """The legacy capped view: the ``size`` busiest hours by order count."""
    return m.top_buckets(inputs.orders(spark, data_dir), day, size)


def dashboard_day_report(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """All four metrics of ``day`` as (metric, hour, value); hour 'all' is the total."""
    return m.day_report_rows(inputs.startups(spark, data_dir), inputs.orders(spark, data_dir), day)


def day_report_from_facts(spark: SparkSession, startup_facts: str, order_facts: str,
                          day: str = DEFAULT_DAY) -> DataFrame:
    """The day report read from the stored fact tables instead of the topics.

    This is the production read path: the day filter prunes both tables to
    one day partition each, so the work depends on one day's rows and not
    on the history kept.
    """
    return m.day_report_rows(read_startup_facts(spark, startup_facts, day),
                             read_order_facts(spark, order_facts, day), day)


def dashboard_from_facts(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Both topics stored as facts by day, and the six dashboard answers for ``day`` read from that day alone."""
    base = work_dir(spark, "dashboard-facts")
    append_startup_facts(inputs.startups(spark, data_dir), f"{base}/startups", "load")
    append_order_facts(inputs.orders(spark, data_dir), f"{base}/orders", "load")
    return m.dashboard_answers(read_startup_facts(spark, f"{base}/startups", day),
                               read_order_facts(spark, f"{base}/orders", day))


def buckets_to_map(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One hour -> value map per metric for ``day``; always four rows."""
    return m.hour_maps(dashboard_day_report(spark, data_dir, day))


# ---- reference SQL ------------------------------------------------------------

STARTUP_COUNT_TOTAL_SQL = f"""WITH {STARTUP_ROWS_SQL}
SELECT count(*) AS startups FROM startup_rows WHERE logDate = '{DEFAULT_DAY}'"""

STARTUP_COUNT_BY_HOUR_SQL = f"""WITH {STARTUP_ROWS_SQL}
SELECT logHour, count(*) AS startups FROM startup_rows WHERE logDate = '{DEFAULT_DAY}' GROUP BY logHour"""

DAU_TOTAL_SQL = f"""WITH {STARTUP_ROWS_SQL}
SELECT count(DISTINCT uid) AS dau FROM startup_rows WHERE logDate = '{DEFAULT_DAY}'"""

DAU_BY_HOUR_SQL = f"""WITH {STARTUP_ROWS_SQL},
firsts AS (SELECT uid, arg_min(logHour, ts) AS logHour FROM startup_rows
           WHERE logDate = '{DEFAULT_DAY}' AND uid IS NOT NULL GROUP BY uid)
SELECT logHour, count(*) AS dau FROM firsts GROUP BY logHour"""

ORDER_COUNT_TOTAL_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT count(*) AS orders FROM order_fact_rows WHERE createDate = '{DEFAULT_DAY}'"""

ORDER_COUNT_BY_HOUR_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT createHour, count(*) AS orders FROM order_fact_rows WHERE createDate = '{DEFAULT_DAY}'
GROUP BY createHour"""

ORDER_AMOUNT_TOTAL_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT CAST(coalesce(sum(totalAmount), 0) AS DOUBLE) AS amount FROM order_fact_rows
WHERE createDate = '{DEFAULT_DAY}'"""

ORDER_AMOUNT_BY_HOUR_SQL = f"""WITH {ORDER_ROWS_SQL}
SELECT createHour, CAST(coalesce(sum(totalAmount), 0) AS DOUBLE) AS amount FROM order_fact_rows
WHERE createDate = '{DEFAULT_DAY}' GROUP BY createHour"""

TOP_HOUR_BUCKETS_SQL = f"""WITH {ORDER_ROWS_SQL},
hours AS (SELECT createHour, count(*) AS orders, CAST(coalesce(sum(totalAmount), 0) AS DOUBLE) AS amount
          FROM order_fact_rows WHERE createDate = '{DEFAULT_DAY}' GROUP BY createHour),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY orders DESC, createHour) AS INTEGER) AS rank FROM hours)
SELECT createHour, orders, amount, rank FROM ranked WHERE rank <= 10"""

DASHBOARD_FROM_FACTS_SQL = f"""WITH {STARTUP_ROWS_SQL}, {ORDER_ROWS_SQL.lstrip()},
s AS (SELECT * FROM startup_rows WHERE logDate = '{DEFAULT_DAY}'),
o AS (SELECT * FROM order_fact_rows WHERE createDate = '{DEFAULT_DAY}')
SELECT 'startup_count_total' AS query, 'all' AS hour, CAST(count(*) AS DOUBLE) AS value FROM s
UNION ALL SELECT 'startup_count_by_hour', logHour, CAST(count(*) AS DOUBLE) FROM s GROUP BY logHour
UNION ALL SELECT 'order_count_total', 'all', CAST(count(*) AS DOUBLE) FROM o
UNION ALL SELECT 'order_count_by_hour', createHour, CAST(count(*) AS DOUBLE) FROM o GROUP BY createHour
UNION ALL SELECT 'order_amount_total', 'all', CAST(coalesce(sum(totalAmount), 0) AS DOUBLE) FROM o
UNION ALL SELECT 'order_amount_by_hour', createHour, CAST(coalesce(sum(totalAmount), 0) AS DOUBLE) FROM o
GROUP BY createHour"""

DASHBOARD_DAY_REPORT_SQL = f"""WITH {STARTUP_ROWS_SQL}, {ORDER_ROWS_SQL.lstrip()},
day_startups AS (SELECT * FROM startup_rows WHERE logDate = '{DEFAULT_DAY}'),
day_orders AS (SELECT * FROM order_fact_rows WHERE createDate = '{DEFAULT_DAY}'),
firsts AS (SELECT uid, arg_min(logHour, ts) AS logHour FROM day_startups WHERE uid IS NOT NULL GROUP BY uid)
SELECT 'startups' AS metric, 'all' AS hour, CAST(count(*) AS DOUBLE) AS value FROM day_startups
UNION ALL SELECT 'startups', logHour, CAST(count(*) AS DOUBLE) FROM day_startups GROUP BY logHour
UNION ALL SELECT 'dau', 'all', CAST(count(*) AS DOUBLE) FROM firsts
UNION ALL SELECT 'dau', logHour, CAST(count(*) AS DOUBLE) FROM firsts GROUP BY logHour
UNION ALL SELECT 'orders', 'all', CAST(count(*) AS DOUBLE) FROM day_orders
UNION ALL SELECT 'orders', createHour, CAST(count(*) AS DOUBLE) FROM day_orders GROUP BY createHour
UNION ALL SELECT 'amount', 'all', CAST(coalesce(sum(totalAmount), 0) AS DOUBLE) FROM day_orders
UNION ALL SELECT 'amount', createHour, CAST(coalesce(sum(totalAmount), 0) AS DOUBLE) FROM day_orders
GROUP BY createHour"""
