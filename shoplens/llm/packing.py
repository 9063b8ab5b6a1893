"""Packing tokenized documents into training sequences of one fixed length, by multiway differencing.

Each task packs the documents it reads, in blocks. Full sequences are cut from
long documents first; what is left of every document is an item. The items of a
block are dealt to as many sequences as they need by the differencing method of
Karmarkar and Karp: two partial partitions at a time are merged so that the
fullest part of one meets the emptiest of the other, the most uneven ones first,
which leaves near-equal sequences. If one of them exceeds the capacity, the
block gets one more sequence and is dealt again. A few of the longest items are
held back and cut to fill the small gaps that remain, so only they are split.

A task ends with fewer ids than one sequence holds. They go to sequences whose
lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.token_files import shared_encoder
from shoplens.llm.words import documents, slices, texts_of

CAPACITY = 4096
# Sequences per block, and the part of a sequence that is left for cut items.
BLOCK, GAP = 64, 1 / 32

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def difference(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part, from 0 to ``parts`` - 1, of each item, so that the parts' sums are near equal.

    A partial partition is a list of sums in falling order. Merging two adds
    the one to the reverse of the other; which part an item is in is read
    afterwards, from the last merge back to the items.
    """
    if not len(sizes):
        return np.empty(0, np.int64)
    heap = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    sums = [np.concatenate([[size], np.zeros(parts - 1, np.int64)]) for size in sizes]
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        merges.append((a, b, order))
        sums[a] = sums[b] = None
        sums.append(both - both[-1])
        heapq.heappush(heap, (-int(both[0] - both[-1]), len(sums) - 1))
    windows = {len(sums) - 1: np.arange(parts)}
    for node, (a, b, order) in zip(range(len(sums) - 1, len(sizes) - 1, -1), reversed(merges)):
        of_a = np.empty(parts, np.int64)
        of_a[order] = windows.pop(node)
        windows[a], windows[b] = of_a, of_a[::-1]
    return np.array([windows[i][0] for i in range(len(sizes))])


class _Item:
    """A stretch of one document's ids."""

    __slots__ = ("doc_id", "start", "ids", "total")

    def __init__(self, doc_id: int | None, start: int, ids: np.ndarray, total: int):
        self.doc_id, self.start, self.ids, self.total = doc_id, start, ids, total

    def cut(self, n: int) -> tuple[_Item, _Item]:
        return (_Item(self.doc_id, self.start, self.ids[:n], self.total),
                _Item(self.doc_id, self.start + n, self.ids[n:], self.total))


class _Packer:
    """Packs items in the order in which they come; sequences are numbered from ``first_id``."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.items: list[_Item] = []
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        item = _Item(doc_id, 0, ids, len(ids))
        while len(item.ids) >= self.capacity:
            full, item = item.cut(self.capacity)
            yield from self._sequence([full])
        if len(item.ids):
            self.items.append(item)
            self.waiting += len(item.ids)
        if self.waiting >= BLOCK * self.capacity:
            yield from self._pack()

    def _sequence(self, items: list[_Item]) -> Iterator[tuple]:
        offset = 0
        for x in items:
            yield x.doc_id, x.start, len(x.ids), x.total, self.next_id, offset, x.ids.astype("<u4").tobytes()
            offset += len(x.ids)
        self.next_id += 1

    def _pack(self) -> Iterator[tuple]:
        """Fill sequences from the waiting items; what fills none goes on waiting."""
        items = sorted(self.items, key=lambda x: -len(x.ids))
        held, n_held = [], 0
        while items and n_held < GAP * self.waiting:
            held.append(items.pop(0))
            n_held += len(held[-1].ids)
        sizes = np.array([len(x.ids) for x in items], np.int64)
        parts = max(1, -(-int(sizes.sum()) // int(self.capacity * (1 - GAP))))
        while np.bincount(part := difference(sizes, parts), sizes, parts).max(initial=0) > self.capacity:
            parts += 1
        sequences = [[] for _ in range(parts)]
        for x, p in zip(items, part):
            sequences[p].append(x)
        self.items, self.waiting = [], 0
        for sequence in sequences:
            gap = self.capacity - sum(len(x.ids) for x in sequence)
            if gap > n_held:
                self.items += sequence
                continue
            n_held -= gap
            while gap:
                filler = held.pop()
                if len(filler.ids) > gap:
                    filler, rest = filler.cut(gap)
                    held.append(rest)
                sequence.append(filler)
                gap -= len(filler.ids)
            yield from self._sequence(sequence)
        self.items += held
        self.waiting = sum(len(x.ids) for x in self.items)

    def finish(self) -> Iterator[tuple]:
        """Pack the rest: full sequences, then one for each power of two that the number of ids holds."""
        if self.waiting >= self.capacity:
            yield from self._pack()
        left = self.items[::-1]
        while self.waiting:
            room = min(self.capacity, 1 << (self.waiting.bit_length() - 1))
            self.waiting -= room
            sequence = []
            while room:
                item = left.pop()
                if len(item.ids) > room:
                    item, rest = item.cut(room)
                    left.append(rest)
                sequence.append(item)
                room -= len(item.ids)
            yield from self._sequence(sequence)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY, by_word: bool = False) -> DataFrame:
    """Pack every text of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    ``vocabulary`` is the JSON text of a tokenizer, and ``end_id`` ends each
    document; NULL and empty texts hold it alone. Rows that share a ``doc_id``
    and rows without one are documents of their own. Returns one row per piece:
    (doc_id, start, length, doc_tokens, sequence_id, offset, ids), with
    ``ids`` as 4 little-endian bytes each. Each id is in exactly one piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        with shared_encoder(shared.value, end_id, by_word) as encoder:
            for batch in batches:
                for some in slices(batch):
                    ids, counts = encoder.encode(texts_of(some))
                    pieces = [piece for doc_id, own in zip(some.column("doc_id").to_pylist(), np.split(ids, np.cumsum(counts)))
                              for piece in packer.add(doc_id, own)]
                    yield from _rows(pieces)
        yield from _rows(list(packer.finish()))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, _PIECES)


def _rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
    if pieces:
        *numbers, ids = zip(*pieces)
        names = [field.split()[0] for field in _PIECES.split(", ")]
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), pa.array(ids, pa.binary())], names)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): whole sequences; each has at most as many pieces as ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Every document's pieces, their places in the packed sequences and a checksum of their ids."""
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as text:
        pieces = pack_documents(documents(spark, data_dir), text.read(), end_id=2, by_word=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
