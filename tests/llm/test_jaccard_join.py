"""The Jaccard join against a comparison of every two documents."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import jaccard_join
from shoplens.llm.jaccard_join import Similarity, near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, how):
    sets = [shingles(text, how.words) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= how.percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {c: min(rows[i][0] for i in range(len(rows)) if label[i] == c) for c in set(label)}
    return sorted((rows[i][0], len(sets[i]), least[label[i]]) for i in range(len(rows)))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(40)}"
    return " ".join(words)


@pytest.fixture
def made_up_texts():
    """Invented texts: clusters of edited copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = [None, "", " \n\t ", "One", "one", "ONE two", "É a b", "é a b", "a b c", "the " * 50, "the " * 90]
    for length in (12, 60, 61, 200):
        base = rng.choices(vocabulary, k=length)
        texts += [edited(rng, base, rng.randrange(6)) for _ in range(25)]
        texts += [" ".join(base)] * 3
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=rng.randrange(3, 80))) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize("how", [Similarity(), Similarity(4, 85), Similarity(2, 50)])
@pytest.mark.parametrize("block", [512, 7])
def test_same_classes_as_comparing_all(spark, monkeypatch, made_up_texts, how, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    docs = spark.createDataFrame(made_up_texts, "doc_id long, text string").repartition(5)
    got = near_duplicates(docs, how).select("doc_id", "size", "component_id").collect()
    assert sorted(map(tuple, got)) == brute_force(made_up_texts, how)


def test_odd_rows(spark):
    text = "one two three four five six seven"
    docs = (spark.createDataFrame([(3, text), (3, text), (3, "other words here"), (None, text), (None, None), (1, "")],
                                  "doc_id long, text string")
            .withColumn("set_id", F.lit("mine")).withColumn("size", F.lit(None).cast("int")))
    got = near_duplicates(docs).select("doc_id", "size", "component_id").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (3, 3, 3), (3, 3, 3), (3, 1, 3), (None, 3, 3), (None, 0, None), (1, 0, 1)]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []


@pytest.mark.parametrize("block, rows", [(1024, 4), (3, 5)])
def test_neighbourhoods_that_share_sets_are_merged(spark, monkeypatch, block, rows):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    hubs = {1: "ab", 2: "bc", 3: "cd"}
    members = spark.createDataFrame([(hub, ord(s), s.encode(), 9) for hub, sets in hubs.items() for s in sets],
                                    "hub long, doc_id long, set_id binary, size long")
    got = jaccard_join.merged_neighbourhoods(members).collect()
    met = [{bytes(r.set_id).decode() for r in got if r.hub == hub} for hub in {r.hub for r in got}]
    assert len(got) == rows
    assert all(any(set(sets) <= m for m in met) for sets in hubs.values())


def test_a_set_that_many_neighbourhoods_share_is_sent_once(spark, monkeypatch, made_up_texts):
    sent = []
    links = jaccard_join.links
    monkeypatch.setattr(jaccard_join, "links", lambda docs, members, how: sent.append(members) or links(docs, members, how))
    docs = spark.createDataFrame(made_up_texts, "doc_id long, text string")
    near_duplicates(docs, Similarity(4, 85)).collect()
    assert sent[0].count() == sent[0].select("set_id").distinct().count()
