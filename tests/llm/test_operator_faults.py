"""Shard numbers, NULL turns, entropy targets and rare labels. All rows are made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import chat_transcripts, mixing, samples, sharding


@pytest.mark.parametrize("shards", [3, 8])
def test_as_many_near_equal_shards_as_asked_for(make_documents, shards):
    pick = random.Random(2)
    docs = make_documents([(i, "x" * pick.randint(1, 900), "en", pick.choice(["a", "a", "b"])) for i in range(1500)])
    sizes = [r[1] for r in sharding.shard_documents(docs, shards).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == shards and max(sizes) < 1.03 * min(sizes)


def test_a_turn_without_text_is_not_one_without_role(spark):
    turns = spark.createDataFrame([(1, 0, "user", None), (2, 0, None, "user"), (2, 1, "assistant", "hello")],
                                  "conv_id long, turn int, role string, text string")
    assert {r.conv_id for r in chat_transcripts.render(turns).collect()} == {1, 2}


def test_entropy_below_that_of_the_sources_is_met(make_documents):
    tokens = {"a": 60, "b": 30, "c": 10}
    rates = mixing.passes(tokens, entropy=0.8)
    mixed = [tokens[s] * rates[s] for s in tokens]
    assert -sum(x / sum(mixed) * math.log2(x / sum(mixed)) for x in mixed) == pytest.approx(0.8, abs=1e-6)
    with pytest.raises(ValueError):
        mixing.passes({"a": 1, "b": 1}, entropy=0.5)
    docs = make_documents(["one", "two"]).withColumn("mix_at", F.lit("kept"))
    assert {r.mix_at for r in mixing.mix(docs).collect()} == {"kept"}


def test_rare_labels_are_in_the_sample(make_documents):
    docs = make_documents([(i, f"text {i}", "rare" if i == 7 else "en", "web") for i in range(500)])
    sample = samples.labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), rows=5, characters=20)
    assert ("text 7", "rare") in sample and len(sample) < 60
