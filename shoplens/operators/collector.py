"""Collector logs: extract from form bodies, stamp the receive time, route by type.

The log is parsed once into ``map<string, variant>``: NULL means the text is
not a JSON object, and the map keeps every key with its JSON type, so the
stamped log can be written back with numbers, objects and arrays intact
and only ``ts`` replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.forms import form_field, url_decode
from shoplens.functions.json import evaluate_once, parse_record, variant_text
from shoplens.functions.timeparts import utc_date

LOG_MAP = T.MapType(T.StringType(), T.VariantType())
STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"


def _last_of_each_key(log: Column) -> Column:
    """The map without repeated keys, which JSON text may hold: the last entry counts.

    Looking for later entries takes time with the square of the number of keys,
    so only maps that do repeat a key pay for it.
    """
    entries = F.map_entries(log)
    later = lambda i: F.slice(entries, i + 2, F.size(entries))
    last = F.map_from_entries(F.filter(entries, lambda e, i: ~F.exists(later(i), lambda x: x["key"] == e["key"])))
    return F.when(F.size(F.array_distinct(F.map_keys(log))) == F.size(log), log).otherwise(last)


def classify_posts(posts: DataFrame) -> DataFrame:
    """Adds ``log_json`` (decoded text), ``log`` (parsed map) and ``reject_reason``."""
    once = evaluate_once(posts, _raw=form_field(F.col("body"), "log"))
    once = evaluate_once(once, _decoded=url_decode(F.col("_raw")))
    once = evaluate_once(once, _log=parse_record(F.col("_decoded"), LOG_MAP))
    once = evaluate_once(once, log=_last_of_each_key(F.col("_log")))
    raw, decoded, parsed = F.col("_raw"), F.col("_decoded"), F.col("log")
    reason = (F.when(F.col("body").isNull(), F.lit("null body"))
              .when(F.col("body") == "", F.lit("empty body"))
              .when(raw.isNull(), F.lit("no log field"))
              .when(decoded.isNull(), F.lit("log field does not decode"))
              .when(parsed.isNull(), F.lit("log is not a JSON object")))
    return once.select(*posts.columns, decoded.alias("log_json"), parsed.alias("log"), reason.alias("reject_reason"))


def accepted_logs(posts: DataFrame) -> DataFrame:
    return classify_posts(posts).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def post_rejects(posts: DataFrame) -> DataFrame:
    return (classify_posts(posts).filter(F.col("reject_reason").isNotNull())
            .select("post_id", F.col("body").alias("raw"), "reject_reason"))


def stamp(logs: DataFrame, clock: Column | None = None) -> DataFrame:
    """Set ``ts`` to the receive time in epoch ms; adds ``ts`` and ``stamped`` (JSON text).

    The clock defaults to the ``received_at`` column; pass another column to
    stamp with a different server time.
    """
    millis = F.unix_millis(clock if clock is not None else F.col("received_at"))
    stamped = F.map_concat(F.map_filter("log", lambda k, v: k != "ts"),
                           F.create_map(F.lit("ts"), millis.cast("variant")))
    return logs.select("*", millis.alias("ts"), F.to_json(stamped).alias("stamped"))


def route(logs: DataFrame) -> DataFrame:
    """``topic``: the startup topic only when ``type`` is the JSON string 'startup' exactly."""
    is_startup = F.coalesce(variant_text(F.col("log")["type"]) == "startup", F.lit(False)) & \
        (F.schema_of_variant(F.col("log")["type"]) == "STRING")
    return logs.withColumn("topic", F.when(is_startup, F.lit(STARTUP_TOPIC)).otherwise(F.lit(EVENT_TOPIC)))


def routed_logs(posts: DataFrame) -> DataFrame:
    """Accepted, stamped and routed logs with their arrival day (``archive_date``)."""
    return route(stamp(accepted_logs(posts))).withColumn("archive_date", utc_date(F.col("ts")))
