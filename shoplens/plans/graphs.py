"""Graph queries: device/user identity groups and page ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.json import evaluate_once, is_object, parse_record
from shoplens.operators.graphs import connected_components, pagerank
from shoplens.sources.tables import read_table, read_topic

_IDS = T.StructType([T.StructField("mid", T.StringType()), T.StructField("uid", T.StringType())])
# Integer page fields: a page id given as text or a fraction fails the record.
_PAGES = T.StructType([T.StructField("type", T.StringType()), T.StructField("pgid", T.IntegerType()),
                       T.StructField("npgid", T.IntegerType())])


def _log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed ids ``r`` (mid, uid) of every log that is a JSON object."""
    df = evaluate_once(read_table(spark, data_dir, "log_messages").select("value"),
                       r=parse_record(F.col("value"), _IDS))
    return df.filter(is_object(F.col("r")))


def device_user_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst) = ('m:' + mid, 'u:' + uid) for every log naming both, each pair once."""
    return (_log_ids(spark, data_dir).filter(F.col("r.mid").isNotNull() & F.col("r.uid").isNotNull())
            .select(F.concat(F.lit("m:"), "r.mid").alias("src"), F.concat(F.lit("u:"), "r.uid").alias("dst"))
            .distinct())


def device_user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity groups: each device or user node with the smallest node of its group.

    A device or user that never appears with a partner is a group of its own.
    """
    groups = connected_components(device_user_edges(spark, data_dir))
    ids = F.array(F.concat(F.lit("m:"), "r.mid"), F.concat(F.lit("u:"), "r.uid"))
    nodes = (_log_ids(spark, data_dir).select(F.explode(ids).alias("id")).filter("id IS NOT NULL").distinct())
    return nodes.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("node"), F.coalesce("component", "id").alias("component"))


def page_transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, w): behaviour events moving from page pgid to page npgid, counted."""
    df = evaluate_once(read_topic(spark, data_dir, "log_messages", "app_event").select("value"),
                       r=parse_record(F.col("value"), _PAGES))
    ok = is_object(F.col("r")) & (F.col("r.type") == "event") & F.col("r.pgid").isNotNull() & \
        F.col("r.npgid").isNotNull()
    return (df.filter(ok).groupBy(F.col("r.pgid").alias("src"), F.col("r.npgid").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def page_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of app pages over page-to-next-page transitions."""
    return pagerank(page_transition_weights(spark, data_dir)).select(F.col("page").cast("int"), "rank")
