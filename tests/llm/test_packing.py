"""Packing: every id in exactly one place, full sequences, near-equal parts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm.packing import difference, pack_documents, sequences

END = 2


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _texts():
    pick = random.Random(7)
    made = [" ".join(pick.choices(["sun", "moon", "stars", "über", "x9!"], k=pick.choice([1, 20, 60, 300]))) for _ in range(400)]
    return [*made, None, "", "long " * 3000]


@pytest.mark.parametrize("capacity", [1, 256, 4096])
def test_every_id_is_in_one_piece_and_little_is_padded(spark, vocabulary, capacity):
    texts = _texts() if capacity > 1 else _texts()[:5]
    rows = [*((i, t) for i, t in enumerate(texts)), (None, "no id"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2).selectExpr("*", "'clash' AS start")
    pieces = pack_documents(docs, vocabulary, END, capacity, by_word=True).persist()
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [END] for i, t in rows if i != 3}
    got, used = {}, {}
    for p in pieces.orderBy("doc_id", "start").collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id != 3:
            own = got.setdefault(p.doc_id, [])
            assert p.start == len(own) and p.doc_tokens == len(expected[p.doc_id])
            own += ids
    assert got == expected
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity and (at == capacity or at & (at - 1) == 0)
    whole = sequences(pieces).collect()
    assert {(r.sequence_id, r.length) for r in whole} == {(s, sum(n for _, n in places)) for s, places in used.items()}
    assert all(len(r.ids) == 4 * r.length for r in whole)


def test_parts_are_near_equal():
    sizes = np.random.default_rng(5).integers(1, 4000, 300)
    parts = difference(sizes, 12)
    sums = np.bincount(parts, sizes, 12)
    assert sums.sum() == sizes.sum() and np.ptp(sums) < 0.002 * sums.mean()
    assert difference(np.array([5, 5, 5]), 1).tolist() == [0, 0, 0] and len(difference(sizes[:0], 3)) == 0


def test_no_documents(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary, END).count() == 0
