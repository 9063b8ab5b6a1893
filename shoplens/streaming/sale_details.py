"""The sale-detail table: order lines joined to their orders, kept current from the change log.

A line may come before or after its order, and both may change later. The
latest image of every line and order in a micro-batch is appended to a table
of changes. Then the lines that the batch touches, directly or through their
order, are joined to their orders anew and appended to the detail table, where
the newest version of a line counts. Both tables are divided by the order that
a row belongs to, so a batch reads only the buckets of its own orders, and a
replayed batch replaces its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.cdc import classify_changes, image_value
from shoplens.sinks.compaction import compact_days
from shoplens.sinks.files import write_batch
from shoplens.sinks.versions import read_live
from shoplens.streaming.runner import start_batches

BUCKETS = 256
LINE, ORDER = "order_detail", "order_info"
LINE_FIELDS = ["sku_name", "sku_num"]
ORDER_FIELDS = ["user_id", "order_status", "create_time", "area"]

_TEXTS = [T.StructField(c, T.StringType()) for c in [*LINE_FIELDS, *ORDER_FIELDS]]
_PLACE = [T.StructField("bucket", T.IntegerType()), T.StructField("batch", T.StringType())]
_VERSION = T.StructType([T.StructField("seq", T.LongType()), T.StructField("row", T.IntegerType())])
CHANGES = T.StructType([T.StructField("kind", T.StringType()), T.StructField("id", T.StringType()),
                        T.StructField("order_id", T.StringType()), T.StructField("version", _VERSION),
                        T.StructField("gone", T.BooleanType()), *_TEXTS, *_PLACE])
DETAILS = T.StructType([T.StructField("detail_id", T.StringType()), T.StructField("order_id", T.StringType()), *_TEXTS,
                        T.StructField("order_found", T.BooleanType()), T.StructField("gone", T.BooleanType()),
                        T.StructField("line_version", _VERSION), T.StructField("order_version", _VERSION), *_PLACE])


@dataclass
class SalePaths:
    changes: str
    details: str
    quarantine: str
    checkpoint: str


def _bucket() -> Column:
    return F.pmod(F.xxhash64(F.coalesce("order_id", "id")), F.lit(BUCKETS)).cast("int").alias("bucket")


def latest_changes(decoded: DataFrame) -> DataFrame:
    """The newest image of every line and order among decoded changes, a DELETE's before-image included."""
    rows = (decoded.filter(F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
            .select("seq", "table_name", "event_type", F.posexplode("rows").alias("row", "change")))
    deleted = F.col("event_type") == "DELETE"
    image = F.when(deleted, F.col("change.beforeColumns")).otherwise(F.col("change.afterColumns"))
    value = lambda name: image_value(F.col("image"), name)
    images = rows.withColumn("image", image).select(
        F.col("table_name").alias("kind"), value("id").alias("id"),
        F.when(F.col("table_name") == LINE, value("order_id")).otherwise(value("id")).alias("order_id"),
        F.struct("seq", "row").alias("version"), deleted.alias("gone"),
        *[value(c).alias(c) for c in [*LINE_FIELDS, *ORDER_FIELDS]])
    return newest(images.filter(F.col("id").isNotNull()), ["kind", "id"], "version")


def newest(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Of the rows with equal ``keys``, the one with the largest ``version``."""
    others = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(version)).alias("_newest"))
            .select(*keys, "_newest.*").select(*rows.columns))


def join_details(changes: DataFrame) -> DataFrame:
    """Every line of ``changes`` (one row per line and order) with the fields of its order."""
    lines = changes.filter(F.col("kind") == LINE)
    orders = changes.filter(F.col("kind") == ORDER).select(
        F.col("id").alias("order_id"), F.col("gone").alias("order_gone"), F.col("version").alias("order_version"),
        *[F.when(~F.col("gone"), F.col(c)).alias(c) for c in ORDER_FIELDS])
    return lines.drop(*ORDER_FIELDS).join(orders, "order_id", "left").select(
        F.col("id").alias("detail_id"), "order_id", *LINE_FIELDS, *ORDER_FIELDS,
        F.coalesce(~F.col("order_gone"), F.lit(False)).alias("order_found"), "gone",
        F.col("version").alias("line_version"), "order_version", "bucket")


def sale_batch(paths: SalePaths, schema: str = "shopdb"):
    """Per batch: store its changes, then the lines they touch, joined anew."""
    def handle(batch: DataFrame, key: str) -> None:
        spark = batch.sparkSession
        ours = batch.filter((F.col("schema_name") == schema) & F.col("table_name").isin(LINE, ORDER))
        decoded = classify_changes(ours).persist()
        try:
            write_batch(decoded.filter(F.col("reject_reason").isNotNull())
                        .select("seq", F.col("store_value").alias("raw"), "reject_reason"), paths.quarantine, [], key)
            changes = latest_changes(decoded.filter(F.col("reject_reason").isNull())).withColumn("bucket", _bucket())
            write_batch(changes, paths.changes, ["bucket"], key)
        finally:
            decoded.unpersist()
        stored = read_live(spark, paths.changes, CHANGES, "bucket")
        new = stored.filter(F.col("batch") == key)
        buckets = [r.bucket for r in new.select("bucket").distinct().collect()]  # at most BUCKETS
        touched = new.select(F.coalesce("order_id", "id").alias("touched")).distinct()
        rows = (stored.filter(F.col("bucket").isin(buckets)).drop("batch")
                .join(touched, F.coalesce("order_id", "id") == F.col("touched"), "left_semi"))
        write_batch(join_details(newest(rows, ["kind", "id"], "version")), paths.details, ["bucket"], key)
    return handle


def start_sale_details(entries: DataFrame, paths: SalePaths, available_now: bool = False) -> StreamingQuery:
    """Continuously join order lines of the change log to their orders."""
    return start_batches(entries, paths.checkpoint, sale_batch(paths), available_now=available_now)


def _newest_details(rows: DataFrame, keys: list[str]) -> DataFrame:
    # A line without its order has no order version, which sorts before all others.
    ranked = rows.withColumn("version", F.struct("line_version", "order_version"))
    return newest(ranked, keys, "version").drop("version")


def read_sale_details(spark: SparkSession, path: str) -> DataFrame:
    """The stored sale details: each line that is not deleted, once."""
    rows = read_live(spark, path, DETAILS, "bucket").drop("batch", "bucket")
    return _newest_details(rows, ["detail_id"]).filter(~F.col("gone")).select(
        "detail_id", "order_id", *LINE_FIELDS, *ORDER_FIELDS, "order_found")


def fold_sale_details(spark: SparkSession, paths: SalePaths) -> None:
    """Keep only the newest version of each row in both tables; a maintenance job, results don't change."""
    beyond = "~"  # sorts after every bucket number
    compact_days(spark, paths.changes, CHANGES, "bucket", beyond,
                 fold=lambda rows: newest(rows, ["bucket", "kind", "id"], "version"))
    compact_days(spark, paths.details, DETAILS, "bucket", beyond,
                 fold=lambda rows: _newest_details(rows, ["bucket", "detail_id"]))
