"""Find passages of evaluation benchmarks in documents, also when a few words were changed.

Every window of a document that is as long as a benchmark item gets a 64-bit
SimHash of its weighted word shingles. Fingerprints are cut into blocks, and
an index of the items' blocks, with every value one bit away, returns all
items within the radius: of that many differing bits, some block has at most
one. The exact weighted similarity of the shingles then decides.

A window can only resemble an item if they share a shingle, and the window
that shares most can be taken to begin at a shared one; so only such windows
are fingerprinted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.words import documents, mix, shingle_hashes, texts_of, word_hashes

WORDS, SIMILAR = 5, 0.8

# Shingle sets with a weighted similarity of 0.8 differ in 10 of 64 bits on average, with a
# deviation of 3; blocks are such that RADIUS differing bits leave one with at most one.
RADIUS, BLOCKS = 21, 11

# Items that a task searches for at a time; more are searched in further passes.
ITEMS_AT_ONCE = 20_000

# Windows fingerprinted at a time.
_AT_ONCE = 256

LEAKS = "item_id long, similarity double, first_word int, n_words int"


def _signs(shingles: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash as -1 and 1."""
    bits = np.unpackbits(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def _words(text: bytes | None) -> np.ndarray:
    """Word hashes that ignore the case of all letters, so that a passage in capitals keeps its accented words."""
    if text and not text.isascii():
        text = text.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
    return word_hashes(text)


class BenchmarkIndex:
    """Benchmark items, their fingerprints and the multi-index over the fingerprints' blocks."""

    def __init__(self, ids: list[int], texts: list[str]):
        known = []
        for i, text in zip(ids, texts):
            words = _words(text.encode())
            if len(words) >= WORDS:
                known.append((i, len(words), shingle_hashes(words, WORDS)))
        self.items = known
        found = Counter(s for _, _, shingles in known for s in set(shingles.tolist()))
        self.rarest = float(np.log1p(len(known)))
        self.weights = {s: float(np.log1p(len(known) / n)) for s, n in found.items()}
        self.shingles = np.array(sorted(found), dtype=np.uint64)
        self.shingle_weights = np.array([self.weights[s] for s in self.shingles.tolist()], dtype=np.float32)
        lengths = defaultdict(set)
        for _, n, shingles in known:
            for s in shingles.tolist():
                lengths[s].add(n)
        self.lengths = dict(lengths)
        bits = [self._weigh(s) @ _signs(s) > 0 for _, _, s in known]
        self.bits = np.array(bits, dtype=bool).reshape(len(known), 64)
        self.blocks = np.array_split(np.arange(64), BLOCKS)
        self.near = [self._near(block) for block in self.blocks]

    def _near(self, block: np.ndarray) -> np.ndarray:
        """For every value of a block, which items have it or one that differs in one bit."""
        values = np.arange(1 << len(block))
        own = self._values(self.bits, block)
        differ = np.bitwise_count(values[:, None] ^ own[None, :])
        return differ <= 1

    @staticmethod
    def _values(bits: np.ndarray, block: np.ndarray) -> np.ndarray:
        return bits[:, block] @ (1 << np.arange(len(block)))

    def _weigh(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shingles):
            return np.full(len(shingles), self.rarest, dtype=np.float32)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.shingle_weights[at], np.float32(self.rarest))

    def _similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weighted Jaccard similarity of two bags of shingles."""
        x, y = Counter(a.tolist()), Counter(b.tolist())
        weight = lambda s: self.weights.get(s, self.rarest)
        return sum(weight(s) * min(x[s], y[s]) for s in x) / sum(weight(s) * max(x[s], y[s]) for s in x | y)

    def search(self, text: bytes | None) -> list[tuple[int, float, int, int]]:
        """(item id, similarity, first word, words) of the best window for every item found."""
        words = _words(text)
        if len(words) < WORDS or not self.items:
            return []
        shingles = shingle_hashes(words, WORDS)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        windows = defaultdict(set)
        for i in np.flatnonzero(self.shingles[at] == shingles).tolist():
            for n in self.lengths[int(shingles[i])]:
                windows[n].add(max(0, min(i, len(words) - n)))
        best: dict[int, tuple[float, int, int]] = {}
        for n, starts in windows.items():
            starts, width = np.array(sorted(starts)), min(n, len(words)) - WORDS + 1
            for part in np.array_split(starts, -(-len(starts) // _AT_ONCE)):
                for start, item in self._candidates(shingles, part, width):
                    item_id, n_words, own = self.items[item]
                    if n_words != n:
                        continue
                    found = (self._similarity(shingles[start:start + width], own), -start, n)
                    if found[0] >= SIMILAR and found > best.get(item, (0.0, 0, 0)):
                        best[item] = found
        return [(self.items[k][0], s, -start, n) for k, (s, start, n) in sorted(best.items())]

    def _candidates(self, shingles: np.ndarray, starts: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
        """(start, item) for every window and item within the radius."""
        own = shingles[starts[:, None] + np.arange(width)[None, :]]
        signs = _signs(own.ravel()).reshape(len(starts), width, 64)
        bits = np.einsum("ij,ijk->ik", self._weigh(own.ravel()).reshape(own.shape), signs) > 0
        hit = np.zeros((len(starts), len(self.items)), dtype=bool)
        for block, near in zip(self.blocks, self.near):
            hit |= near[self._values(bits, block)]
        for window, item in zip(*np.nonzero(hit)):
            if np.count_nonzero(bits[window] != self.bits[item]) <= RADIUS:
                yield int(starts[window]), int(item)


def benchmark_indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes over all items, at most ``ITEMS_AT_ONCE`` in each; items without id or text are left out."""
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    parts = -(-items.count() // ITEMS_AT_ONCE)
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text")
        rows = own.toPandas()
        yield BenchmarkIndex(rows["item_id"].tolist(), rows["text"].tolist())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): benchmark items found in documents.

    One row per document row and item, for the most similar window (the first
    of equals). ``docs`` needs ``doc_id`` and ``text``. NULL, empty and short
    texts hold no items; items under five words are too short to tell from
    ordinary text and are not searched for. Equal items are all reported.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = docs.sparkSession.createDataFrame([], f"doc_id long, {LEAKS}")
    for index in benchmark_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, *leak) for i, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch))
                        for leak in shared.value.search(text)]
                if rows:
                    columns = list(zip(*rows))
                    types = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types)],
                        ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        out = out.unionByName(docs.mapInArrow(search, f"doc_id long, {LEAKS}"))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    for index in benchmark_indexes(benchmark):
        docs = docs.filter(_is_clean(docs.sparkSession.sparkContext.broadcast(index))("text"))
    return docs


def _is_clean(index: Broadcast) -> Callable:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not (t and index.value.search(t.encode())) for t in texts], dtype=bool)

    return clean


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place there."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
