"""Ranked search against a plain scorer. All texts are made up for the test."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from shoplens.llm import lexical_search
from shoplens.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items):
    counted = [(i, collections.Counter(_terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, length = len(counted), sum(n for _, _, n in counted)
    holding = collections.Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc_id, c, n in counted:
            m = 100 - 90 + 90 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(_terms(text)) if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:10], 1)]
    return out


@pytest.mark.parametrize("indexed", [1, 2_000, 1 << 24])
def test_ranks_equal_a_plain_scorer(spark, monkeypatch, indexed):
    pick = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Über", "naïve", "x_y", "A1", "漢字"]
    text = lambda longest: " ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=pick.randint(1, longest)))
    docs = [(i, text(60)) for i in range(250)]
    docs += [(250, None), (251, ""), (252, "-- !?"), (None, text(9)), (253, docs[3][1]), (254, docs[3][1]), (255, "w1 " * 3000)]
    items = [(i, text(12)) for i in range(40)] + [(40, None), (41, "unheard"), (42, "w0 W0 w0")]
    monkeypatch.setattr(lexical_search, "INDEXED", indexed)
    monkeypatch.setattr(lexical_search, "QUERIES", 15)
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' AS score").repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(_plain(docs, items))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word"), (1, "word"), (1, "a"), (None, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert sorted(r.item_id or 0 for r in rank_documents(docs, items).collect()) == [0, 1]
