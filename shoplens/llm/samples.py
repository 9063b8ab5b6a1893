"""Bounded samples of documents for training small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


# Texts of each label that a sample holds at least, as far as there are so many.
OF_EACH = 50


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, characters: int) -> list[tuple[str, object]]:
    """About ``rows`` pairs (text, label) and at least ``OF_EACH`` of every label, the same ones at each call.

    ``labels`` has (doc_id, label). A longer text gives a stretch of
    ``characters`` characters at a random place. The chosen ids are few
    enough to travel to every task, so no text is shuffled.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    known = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    in_label = F.row_number().over(Window.partitionBy("label").orderBy(order, "doc_id"))
    of_each = known.withColumn("n", in_label).filter(F.col("n") <= OF_EACH).drop("n")
    chosen = known.orderBy(order, "doc_id", "label").limit(rows).unionByName(of_each).distinct()
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - characters, F.lit(1)))
    found = (docs.filter("text IS NOT NULL").select("doc_id", _stretch(start, characters).alias("text"))
             .join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").orderBy(F.xxhash64("doc_id"), "text"))
    return [(r["text"], r["label"]) for r in found.select("text", "label").toPandas().to_dict("records")]


def _stretch(start: Column, characters: int) -> Column:
    return F.col("text").substr(start.cast("int"), F.lit(characters))
