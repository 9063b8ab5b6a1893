"""Launch activity: parsed startups, active-user sets and per-day breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.json import (INTEGER_KINDS, epoch_millis, evaluate_once, is_object, parse_record, variant_kind,
                                     variant_text)
from shoplens.functions.timeparts import epoch_parts
from shoplens.operators import activity as a
from shoplens.operators import metrics as m
from shoplens.operators.engagement import engagement_by_channel
from shoplens.operators.logs import classify_startups, startup_rejects
from shoplens.operators.paths import common_paths
from shoplens.operators.recommendations import recommend
from shoplens.plans import inputs
from shoplens.plans.sql_views import ORDER_ROWS_SQL, STARTUP_ROWS_SQL
from shoplens.session import work_dir
from shoplens.sinks.facts import merge_active_users, read_active_users
from shoplens.sources.tables import read_table, read_topic


def parse_startup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed startup rows of the startup topic (rejects are in ``startup_log_rejects``)."""
    return inputs.startups(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "mid", "uid", "os", "appid", "area", "ch", "vs", "logType", "ts")


def startup_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup-topic messages that are not startups, with the raw text and a reason."""
    return startup_rejects(read_topic(spark, data_dir, "log_messages", inputs.STARTUP_TOPIC))


def time_parts_from_epoch(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Local date, hour and hour-minute of each startup's ts in zone ``tz``."""
    rows = classify_startups(read_topic(spark, data_dir, "log_messages", inputs.STARTUP_TOPIC))
    rows = rows.filter(F.col("reject_reason").isNull())
    return rows.select("kafka_partition", "kafka_offset", "ts", *epoch_parts(F.col("ts"), tz))


def daily_active_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (logDate, uid) over all days, NULL uid excluded."""
    return a.active_pairs(inputs.startups(spark, data_dir))


def first_startup_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest startup of each user on each day."""
    return a.first_startups(inputs.startups(spark, data_dir))


def dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and distinct users for every day."""
    return m.launches_and_users_by_day(inputs.startups(spark, data_dir))


def startups_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and first-launch users for every (day, hour): the dashboard grid for all days."""
    return m.launch_grid(inputs.startups(spark, data_dir))


def startup_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and users per day by os, area, channel and app version."""
    return a.launch_mix(inputs.startups(spark, data_dir))


def new_devices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices counted on the day of their first launch."""
    return a.new_devices(inputs.startups(spark, data_dir))


def new_device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices new on each day, and how many of them launch again 1, 7 and 30 days later."""
    return a.device_retention(inputs.startups(spark, data_dir))


def event_actions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events and distinct users per (day, action) from the event topic."""
    return (inputs.events(spark, data_dir).groupBy("logDate", "evid")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("uid").alias("users")))


def launch_order_conversion_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: active users, buyers, and buyers who were also active that day.

    Both sides are distinct (day, user) sets; one full outer join on
    (day, user) lines them up and one aggregate counts each side and both.
    """
    active = (a.active_pairs(inputs.startups(spark, data_dir))
              .select(F.col("logDate").alias("day"), "uid", F.lit(True).alias("is_active")))
    buyers = (inputs.orders(spark, data_dir).filter(F.col("userId").isNotNull())
              .select(F.col("createDate").alias("day"), F.col("userId").alias("uid")).distinct()
              .withColumn("is_buyer", F.lit(True)))
    both = active.join(buyers, ["day", "uid"], "full")
    return both.groupBy("day").agg(
        F.count_if(F.col("is_active")).alias("active_users"),
        F.count_if(F.col("is_buyer")).alias("buyers"),
        F.count_if(F.col("is_active") & F.col("is_buyer")).alias("active_buyers"))


def active_set_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily sets of the dump as (logDate, uid) pairs, each once."""
    return a.stored_pairs(read_table(spark, data_dir, "active_user_sets")).distinct()


def anti_join_seen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startups of users not already in the stored set of their day."""
    seen = a.stored_pairs(read_table(spark, data_dir, "active_user_sets"))
    return (a.drop_seen(inputs.startups(spark, data_dir), seen)
            .select("kafka_partition", "kafka_offset", "logDate", "uid"))


def active_set_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pairs merged with the startups' pairs; ``added`` marks the new ones.

    The dumped sets are loaded into an active-users table, then the
    startups' pairs are merged as one batch, and that batch is replayed:
    only pairs not stored yet are appended, and the replay adds nothing.
    """
    path = work_dir(spark, "active-users")
    merge_active_users(spark, a.stored_pairs(read_table(spark, data_dir, "active_user_sets")), path, "stored")
    new = a.active_pairs(inputs.startups(spark, data_dir))
    merge_active_users(spark, new, path, "batch-1")
    merge_active_users(spark, new, path, "batch-1")
    return read_active_users(spark, path).select("logDate", "uid", (F.col("batch") != "stored").alias("added"))


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events and devices per action and download channel of the launch that each event followed."""
    return engagement_by_channel(inputs.startups(spark, data_dir), inputs.events(spark, data_dir))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten shop items to offer each user, learned from who acted on which items."""
    # An item given as text or a fraction fails the record.
    logs = evaluate_once(read_topic(spark, data_dir, "log_messages", "app_event").select("value"),
                         r=parse_record(F.col("value"), T.StructType.fromDDL("type string, uid string, itemid bigint")))
    acted = is_object(F.col("r")) & (F.col("r.type") == "event") & F.col("r.uid").isNotNull() & F.col("r.itemid").isNotNull()
    uses = logs.filter(acted).groupBy("r.uid", "r.itemid").agg(F.count(F.lit(1)).alias("n"))
    path = f"{work_dir(spark, 'item-uses')}/uses"
    uses.write.parquet(path)  # many steps read it
    return recommend(spark.read.schema(uses.schema).parquet(path))


def active_users_any_range(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Exact users of the last 1, 7 and 30 days up to each day, from the stored sets of daily users."""
    path = work_dir(spark, "daily-users")
    merge_active_users(spark, a.active_pairs(inputs.startups(spark, data_dir)), path, "startups")
    return a.users_in_ranges(read_active_users(spark, path), lengths)


def page_path_patterns(spark: SparkSession, data_dir: str, min_users: int = 3) -> DataFrame:
    """The page sequences that at least ``min_users`` users walked through in the app."""
    record = T.StructType.fromDDL("type string, uid string, pgid variant, ts variant")
    logs = evaluate_once(read_topic(spark, data_dir, "log_messages", inputs.EVENT_TOPIC).select("value"),
                         r=parse_record(F.col("value"), record)).filter(F.col("r.type") == "event")
    page = F.when(variant_kind(F.col("r.pgid")).isin(*INTEGER_KINDS), variant_text(F.col("r.pgid")).cast("bigint"))
    visits = logs.select("r.uid", epoch_millis(F.col("r.ts")).alias("ts"), page.alias("page"))
    return common_paths(visits.dropna(), min_users)


# ---- reference SQL ------------------------------------------------------------

ACTIVE_USERS_ANY_RANGE_SQL = f"""WITH {STARTUP_ROWS_SQL},
pairs AS (SELECT DISTINCT CAST(logDate AS DATE) AS d, uid FROM startup_rows WHERE uid IS NOT NULL),
ranges AS (SELECT d AS last_day, days FROM (SELECT DISTINCT d FROM pairs), (VALUES (1), (7), (30)) AS l(days))
SELECT CAST(last_day AS VARCHAR) AS last_day, days, count(DISTINCT uid) AS users
FROM ranges JOIN pairs ON d <= last_day AND d > last_day - days GROUP BY ALL"""

NEW_DEVICE_RETENTION_SQL = f"""WITH {STARTUP_ROWS_SQL},
days AS (SELECT DISTINCT mid, CAST(logDate AS DATE) AS d FROM startup_rows WHERE mid IS NOT NULL),
firsts AS (SELECT mid, min(d) AS first FROM days GROUP BY mid),
j AS (SELECT f.first, date_diff('day', f.first, d.d) AS gap FROM days d JOIN firsts f USING (mid)),
counts AS (SELECT first, count(*) FILTER (WHERE gap = 0) AS new_devices,
  CASE WHEN first + 1 <= (SELECT max(d) FROM days) THEN count(*) FILTER (WHERE gap = 1) END AS day1,
  CASE WHEN first + 7 <= (SELECT max(d) FROM days) THEN count(*) FILTER (WHERE gap = 7) END AS day7,
  CASE WHEN first + 30 <= (SELECT max(d) FROM days) THEN count(*) FILTER (WHERE gap = 30) END AS day30
  FROM j GROUP BY first)
SELECT CAST(first AS VARCHAR) AS logDate, new_devices, day1, day7, day30, day1::DOUBLE / new_devices AS day1_rate,
       day7::DOUBLE / new_devices AS day7_rate, day30::DOUBLE / new_devices AS day30_rate FROM counts"""

PARSE_STARTUP_LOG_SQL = f"""WITH {STARTUP_ROWS_SQL}
SELECT kafka_partition, kafka_offset, mid, uid, os, appid, area, ch, vs, logType, ts FROM startup_rows"""

TIME_PARTS_FROM_EPOCH_SQL = f"""WITH {STARTUP_ROWS_SQL}
SELECT kafka_partition, kafka_offset, ts, logDate, logHour, logHourMinute FROM startup_rows"""

DAILY_ACTIVE_SET_SQL = f"""WITH {STARTUP_ROWS_SQL}
SELECT DISTINCT logDate, uid FROM startup_rows WHERE uid IS NOT NULL"""

FIRST_STARTUP_PER_USER_SQL = f"""WITH {STARTUP_ROWS_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY logDate, uid
           ORDER BY ts, logHour, mid, os, area, ch, vs) AS rn
           FROM startup_rows WHERE uid IS NOT NULL)
SELECT logDate, uid, ts, logHour, mid, os, area, ch, vs FROM ranked WHERE rn = 1"""

DAU_BY_DAY_SQL = f"""WITH {STARTUP_ROWS_SQL}
SELECT logDate, count(*) AS startups, count(DISTINCT uid) AS dau FROM startup_rows GROUP BY logDate"""

STARTUPS_BY_DAY_HOUR_SQL = f"""WITH {STARTUP_ROWS_SQL},
firsts AS (SELECT logDate, uid, arg_min(logHour, ts) AS logHour FROM startup_rows
           WHERE uid IS NOT NULL GROUP BY logDate, uid),
launches AS (SELECT logDate, logHour, count(*) AS startups FROM startup_rows GROUP BY logDate, logHour),
users AS (SELECT logDate, logHour, count(*) AS dau FROM firsts GROUP BY logDate, logHour)
SELECT l.logDate, l.logHour, l.startups, coalesce(u.dau, 0) AS dau
FROM launches l LEFT JOIN users u USING (logDate, logHour)"""

STARTUP_MIX_BY_DAY_SQL = f"""WITH {STARTUP_ROWS_SQL},
stacked AS (
  SELECT logDate, uid, 'os' AS dimension, os AS value FROM startup_rows
  UNION ALL SELECT logDate, uid, 'area', area FROM startup_rows
  UNION ALL SELECT logDate, uid, 'ch', ch FROM startup_rows
  UNION ALL SELECT logDate, uid, 'vs', vs FROM startup_rows)
SELECT logDate, dimension, value, count(*) AS startups, count(DISTINCT uid) AS users
FROM stacked GROUP BY logDate, dimension, value"""

NEW_DEVICES_BY_DAY_SQL = f"""WITH {STARTUP_ROWS_SQL},
firsts AS (SELECT mid, arg_min(logDate, ts) AS logDate FROM startup_rows WHERE mid IS NOT NULL GROUP BY mid)
SELECT logDate, count(*) AS new_devices FROM firsts GROUP BY logDate"""

EVENT_ACTIONS_BY_DAY_SQL = r"""WITH event_json AS (
  SELECT CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM log_messages WHERE topic = 'app_event'),
event_rows AS (
  SELECT j->>'$.evid' AS evid, j->>'$.uid' AS uid,
         strftime(epoch_ms(CAST(j->>'$.ts' AS BIGINT)), '%Y-%m-%d') AS logDate
  FROM event_json
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' = 'event'
    AND (json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
         OR (json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(j->>'$.ts', '[0-9]+'))))
SELECT logDate, evid, count(*) AS events, count(DISTINCT uid) AS users FROM event_rows GROUP BY logDate, evid"""

LAUNCH_ORDER_CONVERSION_BY_DAY_SQL = f"""WITH {STARTUP_ROWS_SQL}, {ORDER_ROWS_SQL.lstrip()},
active AS (SELECT DISTINCT logDate AS day, uid FROM startup_rows WHERE uid IS NOT NULL),
buyers AS (SELECT DISTINCT createDate AS day, userId AS uid FROM order_fact_rows WHERE userId IS NOT NULL),
a AS (SELECT day, count(*) AS n FROM active GROUP BY day),
b AS (SELECT day, count(*) AS n FROM buyers GROUP BY day),
ab AS (SELECT day, count(*) AS n FROM buyers JOIN active USING (day, uid) GROUP BY day)
SELECT coalesce(a.day, b.day) AS day, coalesce(a.n, 0) AS active_users, coalesce(b.n, 0) AS buyers,
       coalesce(ab.n, 0) AS active_buyers
FROM a FULL JOIN b ON a.day = b.day LEFT JOIN ab ON ab.day = coalesce(a.day, b.day)"""

STORED_PAIRS_SQL = r"""stored AS (
  SELECT DISTINCT substr(set_key, 5) AS logDate, member AS uid FROM active_user_sets
  WHERE starts_with(set_key, 'dau:') AND regexp_full_match(substr(set_key, 5), '[0-9]{4}-[0-9]{2}-[0-9]{2}'))"""

ACTIVE_SET_PAIRS_SQL = f"""WITH {STORED_PAIRS_SQL} SELECT logDate, uid FROM stored"""

ANTI_JOIN_SEEN_USERS_SQL = f"""WITH {STARTUP_ROWS_SQL}, {STORED_PAIRS_SQL}
SELECT kafka_partition, kafka_offset, logDate, uid FROM startup_rows s
WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.logDate = s.logDate AND t.uid = s.uid)"""

ACTIVE_SET_MERGE_SQL = f"""WITH {STARTUP_ROWS_SQL}, {STORED_PAIRS_SQL},
new AS (SELECT DISTINCT logDate, uid FROM startup_rows WHERE uid IS NOT NULL)
SELECT logDate, uid, false AS added FROM stored
UNION ALL
SELECT logDate, uid, true FROM new n
WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.logDate = n.logDate AND t.uid = n.uid)"""


CHANNEL_ENGAGEMENT_SQL = f"""WITH {STARTUP_ROWS_SQL},
event_json AS (SELECT CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
               FROM log_messages WHERE topic = 'app_event'),
events AS (
  SELECT j->>'$.mid' AS mid, j->>'$.evid' AS evid, CAST(j->>'$.ts' AS BIGINT) AS ts FROM event_json
  WHERE json_type(j) = 'OBJECT' AND j->>'$.type' = 'event'
    AND (json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
         OR (json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(j->>'$.ts', '[0-9]+')))),
launches AS (SELECT mid, ts, min(ch) AS ch FROM startup_rows WHERE mid IS NOT NULL GROUP BY mid, ts)
SELECT l.ts IS NOT NULL AS credited, l.ch, e.evid, count(*) AS events, count(DISTINCT e.mid) AS devices
FROM events e ASOF LEFT JOIN launches l ON e.mid = l.mid AND e.ts >= l.ts GROUP BY ALL"""
