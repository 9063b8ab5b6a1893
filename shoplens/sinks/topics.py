"""Publishing keyless string messages to topics.

Offline a topic is a folder: ``<root>/topic=<name>/batch=<key>/`` holding
Parquet files with one ``value`` column, so values keep newlines and empty
strings exactly. With ``kafka_servers`` set the same rows go to Kafka
through Spark's Kafka sink instead (that connector must be on the class
path; it is not exercised by the tests here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sinks.files import BATCH_COL, read_written, write_batch

TOPIC_FOLDER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
                             T.StructField("topic", T.StringType()), T.StructField(BATCH_COL, T.StringType())])


def publish(messages: DataFrame, root: str, batch: str, kafka_servers: str | None = None) -> None:
    """Publish (topic, value[, key]) rows; NULL values are not messages and are skipped.

    The optional key (for example the source position of a relayed row)
    travels like a Kafka message key; the messages themselves stay keyless.
    """
    key_col = messages["key"] if "key" in messages.columns else F.lit(None).cast("string")
    rows = messages.filter(messages["value"].isNotNull()).select("topic", key_col.alias("key"), "value")
    if kafka_servers:
        rows.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        return
    write_batch(rows, root, ["topic"], batch)


def read_topics(spark: SparkSession, root: str) -> DataFrame:
    """All published messages of a topic folder root: key, value, topic, batch."""
    return read_written(spark, root, TOPIC_FOLDER)
