"""Collocations against plain counting. All texts are made up for the test."""

from __future__ import annotations

import collections
import random
import re

import pytest

from shoplens.llm import phrases
from shoplens.llm.phrases import find_phrases


def _plain(docs, min_count, top):
    total, seen = collections.Counter(), collections.Counter()
    for _, text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang] += len(words)
            seen.update((lang, words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    good = {p: a for p, a in seen.items() if a >= min_count and len(p[1]) > 1}
    inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
    rows = collections.defaultdict(list)
    for (lang, words), a in good.items():
        if any(m == lang and len(q) > len(words) and 100 * b >= 80 * a and inside(words, q) for (m, q), b in good.items()):
            continue
        score, _, l, r = min((2_000_000 * a // (seen[lang, words[:k]] + seen[lang, words[k:]]), k,
                              seen[lang, words[:k]], seen[lang, words[k:]]) for k in range(1, len(words)))
        rows[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, total[lang], -score) for lang, found in rows.items()
                  for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1))


def _documents(size):
    pick = random.Random(size)
    words = ["the", "The", "cat", "sat", "on", "mat", "über", "漢字", "(so", "x\xa0y"]
    fixed = ["new york city hall", "by and large", "ad hoc"]
    ends = [" ", "  ", "\t", ". ", ", ", "\n", "!", " \r\n"]
    text = lambda n: "".join(pick.choice(fixed if pick.random() < 0.2 else words) + pick.choices(ends, [9, 1, 1, 1, 1, 1, 1, 1])[0]
                             for _ in range(n))
    return [(i, text(pick.randint(0, size)), pick.choice(["en", "de", None, "und"])) for i in range(300)]


@pytest.mark.parametrize("size,min_count,top,sample", [(30, 8, 2000, 8), (60, 30, 12, 8), (30, 5, 40, 1_000_000)])
def test_phrases_equal_plain_counting(spark, monkeypatch, size, min_count, top, sample):
    # With the last sample, which is empty, every frequent phrase is found by the further passes alone.
    monkeypatch.setattr(phrases, "SAMPLE", sample)
    docs = [*_documents(size), (None, None, "en"), (None, "", None), (1, "new york " * 2000, "fr"), (1, "new york " * 2000, "fr")]
    got = find_phrases(spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(3)
                       .selectExpr("*", "0 AS key", "'clash' AS n"), min_count, top)
    assert sorted(map(tuple, got.collect())) == _plain(docs, min_count, top)


def test_no_documents(spark):
    assert find_phrases(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
