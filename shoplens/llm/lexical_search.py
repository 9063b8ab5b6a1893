"""Ranked search of all documents for each item of a query set, term at a time with a limit on accumulators.

A first pass counts documents, terms and how many documents hold each term of
the queries. In the second, every task indexes the documents it reads, some
megabytes at a time, and answers all queries on them: terms are taken from the
rarest on, and a document gets an accumulator when it holds one of them, until
the terms that remain together could not lift a new document to the k-th best
score known. From then on only the documents that have an accumulator are
updated. Their scores are exact, so the best of all tasks are the best of all.

A term is a run of ASCII letters, digits and characters beyond ASCII; only A-Z
are lower-cased. Scores are integers: for each distinct term of a query, its
weight times a saturating function of its count in the document, which falls
with the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.words import byte_codes, documents, texts_of, word_spans

TOP = 10
# Queries that are answered in one pass over the documents, and bytes of text that a task indexes at a time.
QUERIES, INDEXED = 5_000, 1 << 24

_CODES = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass(frozen=True)
class Queries:
    """A bounded set of queries: their ids, their distinct terms and the numbers of each query's terms."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, items: pd.DataFrame) -> Queries:
        """Rows that share an ``item_id`` form one query with the terms of all their texts."""
        found: dict[int | None, list[np.ndarray]] = {}
        for item_id, text in items.itertuples(index=False):
            key = None if pd.isna(item_id) else int(item_id)
            found.setdefault(key, []).append(word_spans((text or "").encode(), _CODES)[2])
        sets = [np.unique(np.concatenate(hashes)) for hashes in found.values()]
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]))
        return cls(list(found), vocabulary, [np.searchsorted(vocabulary, x) for x in sets])


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, their terms with repeats, and the documents that hold each term of the queries."""

    documents: int
    length: int
    holding: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * self.holding + 1))).astype(np.int64)

    def impacts(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of ``lengths`` terms that holds it ``counts`` times."""
        longer = 100 - 90 + 90 * lengths * self.documents // self.length
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * longer))


class _Index:
    """The queries' terms in some documents: for each term, the documents that hold it and how often."""

    def __init__(self, texts: list[bytes | None], vocabulary: np.ndarray):
        starts, _, hashes = word_spans(b" ".join(t or b"" for t in texts), _CODES)
        ends = np.cumsum([len(t or b"") + 1 for t in texts])
        self.lengths = np.diff(np.searchsorted(starts, ends), prepend=0)
        at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        document = np.repeat(np.arange(len(texts)), self.lengths)[known]
        pairs, self.counts = np.unique(at[known] * len(texts) + document, return_counts=True)
        self.terms, self.documents = pairs // max(len(texts), 1), pairs % max(len(texts), 1)


def _parts(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[tuple[np.ndarray, list[bytes | None]]]:
    """Ids and texts of the documents, ``at_once`` bytes at a time or one longer text."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
            ids.append(doc_id)
            texts.append(text)
            size += len(text or b"")
            if size >= at_once:
                yield np.array(ids, dtype=np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, dtype=np.int64), texts


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> Statistics:
    """One pass over all documents; each task sends one row for each term it met."""
    shared, at_once = docs.sparkSession.sparkContext.broadcast(vocabulary), INDEXED

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        holding, n, length = np.zeros(len(words), np.int64), 0, 0
        for _, texts in _parts(batches, at_once):
            index = _Index(texts, words)
            holding += np.bincount(index.terms, minlength=len(words))
            n, length = n + np.count_nonzero(index.lengths), length + int(index.lengths.sum())
        met = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *met], pa.int64()), pa.array([n, length, *holding[met]], pa.int64())],
                                         ["term", "n"])

    rows = docs.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(count, "term long, n long")
    sums = rows.groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    totals[sums["term"].to_numpy(np.int64) + 2] = sums["n"].to_numpy(np.int64)
    return Statistics(int(totals[0]), int(totals[1]), totals[2:])


class _Best:
    """The best documents of one query so far."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document must reach to count."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort([ids, -scores])[:self.top]
        self.scores, self.ids = scores[order], ids[order]


def _answer(terms: np.ndarray, postings: dict[int, tuple[np.ndarray, np.ndarray]], bounds: np.ndarray,
            holding: np.ndarray, scores: np.ndarray, ids: np.ndarray, best: _Best) -> None:
    """Offer ``best`` every document whose score may count. ``scores`` has a 0 for each document, and is left so."""
    terms = [t for t in terms[np.argsort(holding[terms], kind="stable")].tolist() if t in postings]
    remaining = np.cumsum(bounds[terms][::-1])[::-1]
    least, met, done = best.least, [], 0
    # Documents get accumulators while one with all remaining terms could still reach the k-th best score.
    while done < len(terms) and remaining[done] >= least:
        held, impacts = postings[terms[done]]
        scores[held] += impacts
        met.append(held)
        done += 1
        if done < len(terms) and remaining[done] >= least:
            partial = scores[held]
            if len(partial) >= best.top:
                least = max(least, int(np.partition(partial, -best.top)[-best.top]))
    if not met:
        return
    survivors = np.unique(np.concatenate(met))
    for term in terms[done:]:
        held, impacts = postings[term]
        at = np.minimum(np.searchsorted(held, survivors), len(held) - 1)
        hit = held[at] == survivors
        scores[survivors[hit]] += impacts[at[hit]]
    best.offer(scores[survivors], ids[survivors])
    scores[survivors] = 0


def _rank_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    spark = docs.sparkSession
    statistics = count_terms(docs, queries.vocabulary)
    shared, at_once = spark.sparkContext.broadcast((queries, statistics)), INDEXED

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, statistics = shared.value
        best = [_Best(top) for _ in queries.ids]
        for ids, texts in _parts(batches, at_once):
            index = _Index(texts, queries.vocabulary)
            if not len(index.terms):
                continue
            impacts = statistics.impacts(index.terms, index.counts, index.lengths[index.documents])
            firsts = np.flatnonzero(np.diff(index.terms, prepend=-1))
            bounds = np.zeros(len(queries.vocabulary), np.int64)
            bounds[index.terms[firsts]] = np.maximum.reduceat(impacts, firsts)
            postings = dict(zip(index.terms[firsts].tolist(),
                                zip(np.split(index.documents, firsts[1:]), np.split(impacts, firsts[1:]))))
            scores = np.zeros(len(ids), np.int64)
            for terms, own in zip(queries.terms, best):
                _answer(terms, postings, bounds, statistics.holding, scores, ids, own)
        number = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        if len(number):
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(np.concatenate([b.ids for b in best])),
                                              pa.array(np.concatenate([b.scores for b in best]))], ["query", "doc_id", "score"])

    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
             .mapInArrow(search, "query long, doc_id long, score long"))
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= top)
    ids = spark.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns (item_id, rank, doc_id, score) for scores above 0, equal scores by
    ascending ``doc_id``. Documents without an id count in the statistics but
    are not listed; rows that share an id are listed each. Items without terms
    have no rows, and rows that share an ``item_id`` are one query. All
    documents are read twice for every ``QUERIES`` items.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, -(-items.select("item_id").distinct().count() // QUERIES))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    ranked = [_rank_block(docs, Queries.of(items.filter(block == b).toPandas()), top) for b in range(blocks)]
    out = ranked[0]
    for more in ranked[1:]:
        out = out.unionByName(more)
    return out


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, the ten documents that match its words best."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
