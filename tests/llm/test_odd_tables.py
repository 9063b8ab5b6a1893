"""Operators on odd rows and empty tables, and against plain Python on small texts made up for the tests."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (chat_transcripts, decontamination, language_id, language_model, mixing, quality_classifier,
                          quality_rules, sharding)

PROSE = "The cat sat on the mat and it looked at the dog in the garden for a while."
ODD = [(1, PROSE, "en", "a"), (1, PROSE, "en", "a"), (None, PROSE, None, None), (3, None, None, "b"), (4, "", "en", "b"),
       (5, " \n\t", "en", "b"), (6, "### $$$ &&&", "de", None), (7, "word " * 40_000, "en", "a"), (8, "x" * 300_000, "fr", "a")]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, make_documents):
    rows = make_documents(ODD) if request.param == "odd" else make_documents(ODD).limit(0)
    return rows.withColumn("size", F.lit("clash")).withColumn("score", F.lit(None).cast("int"))


def test_every_row_gets_a_result(spark, docs):
    n = docs.count()
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 1), (7, None)], "doc_id long, quality int")
    never = F.lit(False)
    assert quality_rules.judge(docs).count() == n
    assert quality_rules.kept_documents(docs).columns == docs.columns
    assert quality_classifier.score_quality(docs, labels, never).filter("score BETWEEN 0 AND 1").count() == n
    assert language_id.identify(docs, never).filter("lang_pred IS NOT NULL").count() == n
    assert language_model.score(docs, never).filter("score <= 0 AND n_tokens >= 1").count() == n
    shards = sharding.shard_documents(docs, 3)
    assert shards.count() == n and shards.select("shard", "slot").distinct().count() == n
    mixed = mixing.mix(docs)
    assert mixed.filter("mix_pass = 0").count() == n
    benchmark = spark.createDataFrame([(1, PROSE), (2, None), (None, "a b c d e f"), (3, "too short")], "item_id long, text string")
    assert decontamination.find_leaks(docs, benchmark).count() == (3 if n else 0)
    assert decontamination.without_leaks(docs, benchmark).count() == (n - 3 if n else 0)


def test_repeated_words_match_plain_python(make_documents):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(list("abc"), rng.integers(1, 40))) for _ in range(60)]

    def repeated(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = collections.Counter(windows)
        return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)})

    got = quality_rules.judge(make_documents(texts)).select("text", "quality.n_repeat_words").collect()
    assert all(r.n_repeat_words == repeated(r.text) for r in got)


def test_snapshots_collapse_to_the_longest_conversation(spark):
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, t, *said[t]) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other"), (5, 1, "assistant", "other"), (6, None, None, None), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.n_equal) for r in chat_transcripts.render(turns).collect()}
    assert got == {2: (3, 2), 5: (2, 1), 6: (1, 1)}
    assert chat_transcripts.render(turns.limit(0)).count() == 0


def test_changed_passage_is_found_and_other_text_is_not(spark, make_documents):
    words = [f"w{i}" for i in range(200)]
    changed = words[20:60]
    changed[38] = "other"
    docs = make_documents([" ".join(words[100:] + changed + words[:10]), " ".join(words[:40])])
    got = decontamination.find_leaks(docs, spark.createDataFrame([(9, " ".join(words[20:60]))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.first_word) for r in got] == [(0, 9, 100)]


def test_passage_in_capitals_is_found_whatever_its_letters(spark, make_documents):
    passage = "después él bebió café con azúcar où l'été français größer als die straße był żółty"  # made up
    docs = make_documents([f"x y {passage.upper()} z", "other words that stand in no benchmark item"])
    benchmark = spark.createDataFrame([(9, passage)], "item_id long, text string")
    assert [(r.doc_id, r.similarity, r.first_word) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(0, 1.0, 2)]
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [1]


def test_rare_pairs_count_in_a_large_corpus(make_documents):
    docs = make_documents(["filler " * 1_500_000, *["amber falcon"] * 4])  # made up
    got = language_model.score(docs, F.col("doc_id") == 4).filter("held_out").first()
    # "amber" was seen 3 times at the start of a text, and "falcon" only after it.
    assert got.n_known == 3 and got.score > got.base_score + 10


def test_passes_meet_the_limit_and_the_entropy():
    tokens = {"big": 1000, "small": 10}
    assert mixing.passes(tokens, repeats=4) == pytest.approx({"big": 1, "small": 4})
    rates = mixing.passes(tokens, entropy=0.5)
    share = np.array([1000 * rates["big"], 10 * rates["small"]]) / (1000 * rates["big"] + 10 * rates["small"])
    assert -(share * np.log2(share)).sum() == pytest.approx(0.5, abs=1e-6)


def test_gradients_match_differences():
    model, rng = language_id.ByteTagger(["a", "b", "c"]), np.random.default_rng(1)
    x, labels = rng.integers(0, 256, (5, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    _, slopes = model.gradients(x, labels)
    for name, weights in model.weights.items():
        at, step = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape), np.float32(1e-2)
        weights[at] += step
        above = model.gradients(x, labels)[0]
        weights[at] -= 2 * step
        below = model.gradients(x, labels)[0]
        weights[at] += step
        assert (above - below) / (2 * step) == pytest.approx(slopes[name][at], rel=0.02)
