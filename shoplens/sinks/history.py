"""The order history: every past state of every order, with the time it held.

The table is stored in buckets by order id. New changes rewrite only the
buckets of their orders, and readers see them in one step. Deletions are stored
too, since they end the state before them, but are no state of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sinks.files import BATCH_COL
from shoplens.sinks.versions import latest_version, live_batches, read_live, replace_batches

BUCKET = "bucket"
CHANGE = ["id", "seq", "order_status", "total_amount", "deleted", "valid_from"]
_TYPES = {"seq": T.LongType(), "deleted": T.BooleanType(), "valid_from": T.TimestampType(), "valid_to": T.TimestampType()}
_STORED = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in [*CHANGE, "valid_to", BUCKET, BATCH_COL]])


def add_changes(changes: DataFrame, path: str, buckets: int = 64) -> int:
    """Add order changes (see ``cdc.order_changes``) to the history at ``path``, in any order of arrival.

    Changes that are stored already change nothing. Returns the number of
    buckets rewritten. Keep ``buckets`` the same for the life of a table.
    """
    spark = changes.sparkSession
    version = latest_version(spark, path)
    stored = read_live(spark, path, _STORED, BUCKET).drop(BATCH_COL)
    new = (changes.select(*CHANGE).dropDuplicates(["id", "seq"]).join(stored.select("id", "seq"), ["id", "seq"], "left_anti")
           .withColumn(BUCKET, F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("string")))
    touched = sorted(r[0] for r in new.select(BUCKET).distinct().collect())
    if touched:
        rows = stored.filter(F.col(BUCKET).isin(touched)).drop("valid_to").unionByName(new)
        following = F.lead("valid_from").over(Window.partitionBy(BUCKET, "id").orderBy("seq"))
        old = {(f"{BUCKET}={b}", batch) for b in touched for batch in live_batches(spark, path, version, f"{BUCKET}={b}")}
        replace_batches(rows.withColumn("valid_to", following), path, BUCKET, version, old)
    return len(touched)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """(id, seq, order_status, total_amount, valid_from, valid_to); the state that still holds has no ``valid_to``."""
    return read_live(spark, path, _STORED, BUCKET).filter(~F.col("deleted")).select(
        "id", "seq", "order_status", "total_amount", "valid_from", "valid_to")
