"""Search and graph jobs against brute-force Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import regex

from shoplens.operators.graphs import connected_components, pagerank
from shoplens.operators.search import bm25_top, matching_docs
from shoplens.sources.tables import read_table

_TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", flags=regex.V1)


def _tokens(text):
    return _TOKEN.findall(text.lower()) if text else []


def _docs(spark, docs):
    rows = [(i, [(None, n) for n in names] if names is not None else None) for i, names in docs]
    return spark.createDataFrame(rows, "id bigint, actor_list array<struct<id:bigint,name:string>>")


def test_nested_match_case(spark):
    docs = _docs(spark, [(1, ["red bolt"]), (2, ["blue widget"]), (3, ["bored"]), (4, ["张三"]), (5, []),
                         (6, None), (7, [None])])
    queries = spark.createDataFrame([(1, "Red widget 张"), (2, "  "), (3, None)], "query_id bigint, query_text string")
    got = sorted(tuple(r) for r in matching_docs(docs, queries).collect())
    assert got == [(1, 1), (1, 2), (1, 4)]


def _bm25_python(docs, queries, k=10):
    terms = {i: [t for n in (names or []) if n is not None for t in _tokens(n)] for i, names in docs}
    terms = {i: t for i, t in terms.items() if t}
    n = len(terms)
    avgdl = sum(len(t) for t in terms.values()) / n
    df = Counter(t for ts in terms.values() for t in set(ts))
    out = {}
    for qid, text in queries:
        q = _tokens(text)
        scores = {}
        for i, ts in terms.items():
            tf = Counter(ts)
            s = 0.0
            for t in q:
                if tf[t]:
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    s += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(ts) / avgdl))
            s = round(s, 6)
            if s > 0:
                scores[i] = s
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out[qid] = ranked
    return out


def test_bm25_matches_brute_force(spark, sf_small):
    docs_df = read_table(spark, sf_small, "movie_docs")
    queries_df = read_table(spark, sf_small, "search_queries")
    docs = [(r.id, None if r.actor_list is None else [a.name for a in r.actor_list]) for r in docs_df.collect()]
    queries = [(r.query_id, r.query_text) for r in queries_df.collect()]
    expected = _bm25_python(docs, queries)
    got = defaultdict(list)
    for r in bm25_top(docs_df, queries_df).collect():
        got[r.query_id].append((r.rank, r.id, r.score))
    for qid, ranked in expected.items():
        mine = sorted(got.get(qid, []))
        assert [i for _, i, _ in mine] == [i for i, _ in ranked], qid
        assert all(abs(a[2] - b[1]) < 1e-9 for a, b in zip(mine, ranked))
    assert set(got) <= set(expected)


def test_components_match_union_find(spark):
    edges = [("m:a", "u:1"), ("m:b", "u:1"), ("m:c", "u:2"), ("m:d", "u:3"), ("m:d", "u:2"), ("m:e", "u:9"),
             ("m:a", "u:1")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for s, d in edges:
        rs, rd = find(s), find(d)
        if rs != rd:
            parent[max(rs, rd)] = min(rs, rd)
    expected = {node: find(node) for e in edges for node in e}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0), (2, 5, 1.0)]  # page 5 is dangling
    pages = sorted({p for e in edges for p in e[:2]})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                contrib += r[i] * w[i] / out[i]
        new = 0.15 / n + 0.85 * (contrib + dangling / n)
        done = np.abs(new - r).sum() < 1e-12
        r = new
        if done:
            break
    df = spark.createDataFrame(edges, "src int, dst int, w double")
    got = {row.page: row.rank for row in pagerank(df).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p in pages:
        assert abs(got[p] - r[idx[p]]) < 1e-9


def test_pagerank_long_step_chains_stay_linear(spark):
    edges = [(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0), (2, 5, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, w double")
    short = {r.page: r.rank for r in pagerank(df, check_every=2).collect()}
    long = {r.page: r.rank for r in pagerank(df, check_every=25).collect()}
    assert set(short) == set(long)
    assert all(abs(short[p] - long[p]) < 1e-9 for p in short)
