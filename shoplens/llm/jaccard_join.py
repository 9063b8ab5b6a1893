"""Near-duplicate documents by an exact Jaccard join of their word shingles.

The join is a grouped prefix join:

1. Every document becomes the set of its distinct word shingles, sorted in one
   order for the whole corpus: very common shingles last. Two sets that are
   similar enough must share a shingle in their prefixes.
   Prefix shingles that no other set has are left out from here on.
2. Sets with the same prefix and size collapse into one group, and groups that
   share a prefix shingle and have compatible sizes form a neighbourhood. Each
   neighbourhood is named after its smallest group, so groups that share many
   shingles meet once and not once per shingle.
3. Group pairs whose prefixes alone rule out enough overlap are filtered out.
4. The rest expands into its sets. A short parity bitmap of each set gives a
   lower bound of how much two sets differ, which drops those without a possible
   partner. Neighbourhoods that still share sets are merged, so that few sets are
   sent out more than once, and the overlap of their sets is counted exactly.

No step emits the pairs of a neighbourhood: large ones are cut into blocks,
each pair of blocks is compared inside one task, and a task returns one link
for each set that it joined to another. Connected components of these links
give the classes, the same as those of all similar pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.bitmaps import bitmap, bits_for, held
from shoplens.llm.words import documents, shingle_hashes, stored, texts_of, word_hashes
from shoplens.operators.graphs import connected_components

# Sets that are compared at a time, and shingles that are sent to a task for a neighbourhood at
# most; larger ones are cut into blocks, and a task gets two of them.
BLOCK, SHIPPED = 1024, 2_000_000

# How often neighbourhoods that share sets are merged before whole sets are sent to them.
MERGES = 2

# Up to so many sets to compare, some 100 bytes each, travel to the texts; more are joined by a shuffle.
FEW = 300_000

# A shingle counts as common when this share of the documents that a task counts together
# hold it. At most COMMON_KEPT of them are put last in the order of shingles; the order
# changes speed, never results.
COMMON_SHARE, COMMON_KEPT, COUNTED_AT_ONCE = 0.002, 100_000, 1_000_000


# A shingle's key without so many of its last bits is its short key.
SHORT = 32


@dataclass(frozen=True)
class Similarity:
    """Documents link when ``100 * |both| >= percent * |either|`` over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def needed(self, a, b):
        """The smallest overlap that links sets of these sizes."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def prefix(self, n: int) -> int:
        """How many leading shingles must include one that is shared with any similar set."""
        return n - -(-self.percent * n // 100) + 1


def _as_long(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Hashes of very common shingles, the most common last."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def often() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            enough = counts >= max(8, COMMON_SHARE * len(held))
            return pa.RecordBatch.from_arrays([_as_long(values[enough]), counts[enough]], ["shingle", "n"])

        for batch in batches:
            for text in texts_of(batch):
                held.append(np.unique(shingle_hashes(word_hashes(text), words)))
                n += len(held[-1])
                if n >= COUNTED_AT_ONCE:
                    yield often()
                    held, n = [], 0
        if held:
            yield often()

    counts = docs.select("text").mapInArrow(local, "shingle long, n long")
    top = (counts.groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(COMMON_KEPT).toPandas())
    return top["shingle"].to_numpy(dtype=np.int64)[::-1].view(np.uint64)


def _order(common: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from shingle hashes to sortable keys: common shingles get the largest."""
    by_hash = np.argsort(common)
    hashes = common[by_hash]
    ranks = (np.uint64(1) << np.uint64(62)) + (by_hash.astype(np.uint64) << np.uint64(33))

    def keys(shingles: np.ndarray) -> np.ndarray:
        out = shingles >> np.uint64(2)
        if len(hashes):
            at = np.minimum(np.searchsorted(hashes, shingles), len(hashes) - 1)
            out = np.where(hashes[at] == shingles, ranks[at], out)
        return out

    return keys


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _parities(shingles: np.ndarray) -> bytes:
    """A bitmap of at least one bit a shingle: whether an odd number of shingles fall on each bit.

    Two bitmaps differ in no more bits than their sets differ in shingles.
    """
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    hits = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((hits & 1).astype(np.uint8)).tobytes()


def shingle_sets(docs: DataFrame, how: Similarity, common: np.ndarray) -> DataFrame:
    """(doc_id, set_id, size, group_id, prefix, rest, last, parities): a row per document; ``set_id`` is NULL for empty sets.

    ``rest`` counts the shingles beyond the prefix, with those of equal short keys in it, and ``last`` is its last short key.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = _order(common)
        for batch in batches:
            ids, sizes, groups, prefixes, rests, lasts, parities = [], [], [], [], [], [], []
            for text in texts_of(batch):
                shingles = np.unique(shingle_hashes(word_hashes(text), how.words))
                sizes.append(n := len(shingles))
                keys = np.sort(keys_of(shingles))[:how.prefix(n)] if n else shingles
                ids.append(_set_id(shingles) if n else None)
                prefixes.append(_as_long(keys))
                short = np.unique(keys >> np.uint64(SHORT))
                rests.append(n - len(short))
                lasts.append(int(short[-1]) if n else 0)
                parities.append(_parities(shingles) if n else None)
                digest = hashlib.blake2b(keys.tobytes() + n.to_bytes(8, "little"), digest_size=8).digest()
                groups.append(int.from_bytes(digest, "little", signed=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(groups, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(rests, pa.int64()), pa.array(lasts, pa.int32()), pa.array(parities, pa.binary())],
                ["doc_id", "set_id", "size", "group_id", "prefix", "rest", "last", "parities"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sets, "doc_id long, set_id binary, size long, group_id long, prefix array<long>, rest long, last int, parities binary")


def with_shared_prefixes(sets: DataFrame) -> DataFrame:
    """Leave out the prefix shingles that only one of ``sets`` has, by a bitmap of those that occur twice.

    Shingles are counted by their short keys, so a few that occur once may stay.
    """
    often = stored(sets.select(F.explode("prefix").alias("key")).groupBy(F.shiftright("key", SHORT).cast("int").alias("key"))
                   .agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"), "shared-shingles")
    shared = sets.sparkSession.sparkContext.broadcast(bitmap(often, bits_for(often.count()), width=64 - SHORT - 1))

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            keys = prefix.flatten().to_numpy()
            kept = held(shared.value, keys.view(np.uint64) >> np.uint64(SHORT), width=64 - SHORT - 1)
            ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(prefix.value_lengths().to_numpy())])]
            at = batch.schema.get_field_index("prefix")
            yield batch.set_column(at, "prefix", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[kept])))

    return sets.mapInArrow(prune, sets.schema)


def neighbourhoods(groups: DataFrame, how: Similarity) -> DataFrame:
    """(hub, group_id): groups that share a prefix shingle with a group of compatible size."""
    fits = lambda small, large: 100 * small >= how.percent * large
    by_size = Window.partitionBy("key").orderBy("size", "group_id")
    postings = groups.select("group_id", "size", F.explode("prefix").alias("key"))
    runs = (postings
            .withColumn("after", F.coalesce(fits(F.lag("size").over(by_size), F.col("size")), F.lit(False)))
            .withColumn("before", F.coalesce(fits(F.col("size"), F.lead("size").over(by_size)), F.lit(False)))
            .filter(F.col("after") | F.col("before")))
    first = F.when(~F.col("after"), F.col("group_id"))
    in_run = Window.partitionBy("key", "run")
    return (runs.withColumn("run", F.last(first, ignorenulls=True).over(by_size))
            .withColumn("hub", F.min("group_id").over(in_run)).select("hub", "group_id").distinct())


def _uncovered(members: DataFrame) -> DataFrame:
    """Drop neighbourhoods whose groups all meet in another one: the first that each of them is in."""
    first = members.groupBy("group_id").agg(F.min("hub").alias("first"))
    needed = (members.join(first, "group_id").groupBy("hub")
              .agg(F.min("first").alias("low"), F.max("first").alias("high"))
              .filter("low != high OR low = hub").select("hub"))
    return members.join(needed, "hub", "left_semi")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of these sets share."""
    m = len(sets)
    if m == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    total, width = np.zeros((m, m), dtype=np.float32), 2048
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((m, width), dtype=np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        total += block @ block.T
    return total.astype(np.int64)


def _paired(members: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Deal members of each hub to every pair of blocks, so that any two meet in one (hub, pair)."""
    sizes = members.groupBy("hub").agg(blocks.cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64(key), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (members.join(sizes.filter("blocks > 1"), "hub", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
            .withColumn("own", own).withColumn("other", other)
            .withColumn("pair", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
            .drop("blocks", "own", "other"))


def _compare(rows: DataFrame, judge: Callable, schema: str) -> DataFrame:
    """Call ``judge`` with the rows of each (hub, pair), which arrive in sorted partitions."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            hub, pair = batch.column("hub").to_numpy(), batch.column("pair").to_numpy()
            if not len(hub):
                continue
            cuts = [0, *(np.flatnonzero((np.diff(hub) != 0) | (np.diff(pair) != 0)) + 1), len(hub)]
            out = []
            for a, b in zip(cuts, cuts[1:]):
                name = (hub[a], pair[a])
                if name != last and held:
                    out.append(judge(pa.Table.from_batches(held)))
                    held = []
                last = name
                held.append(batch.slice(a, b - a))
            yield from _joined(out)
        if held:
            yield from _joined([judge(pa.Table.from_batches(held))])

    return (rows.repartition("hub", "pair").sortWithinPartitions("hub", "pair").mapInArrow(compare, schema))


def _joined(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    tables = [t for t in tables if t.num_rows]
    if tables:
        yield from pa.concat_tables(tables).combine_chunks().to_batches()


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [x for chunk in column.chunks for x in
            np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]


def possible_members(members: DataFrame, groups: DataFrame, how: Similarity) -> DataFrame:
    """Drop members whose prefix rules out enough overlap with every other member of the hub."""

    def judge(table: pa.Table) -> pa.Table:
        sizes, rest, ends = (table.column(c).to_numpy() for c in ("size", "rest", "last"))
        if len(sizes) < 2:
            return table.select(["hub", "group_id"]).slice(0, 0)
        prefixes = [np.unique(x) for x in _lists(table.column("prefix"))]
        # What the set may share beyond the shorter prefix, and where short keys coincide, is in ``rest``.
        first = ends[:, None] <= ends[None, :]
        most = _overlaps(prefixes) + np.where(first, rest[:, None], rest[None, :])
        possible = most >= how.needed(sizes[:, None], sizes[None, :])
        np.fill_diagonal(possible, False)
        return table.select(["hub", "group_id"]).filter(pa.array(possible.any(axis=1)))

    short = F.transform("prefix", lambda x: F.shiftright(x, SHORT).cast("int"))
    rows = _paired(members, "group_id", F.ceil(F.count(F.lit(1)) / BLOCK)).join(
        groups.select("group_id", "size", "rest", "last", short.alias("prefix")), "group_id")
    return _compare(rows.select("hub", "pair", "group_id", "size", "rest", "last", "prefix"), judge,
                    "hub long, group_id long").distinct()


def _differing_bits(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many bits each row of one packed matrix differs from each row of another."""
    ones = lambda packed: np.bitwise_count(packed).sum(axis=1, dtype=np.int64)
    both, width = np.zeros((len(own), len(others)), dtype=np.float32), 256
    for start in range(0, own.shape[1], width):
        a, b = (np.unpackbits(x[:, start:start + width], axis=1).astype(np.float32) for x in (own, others))
        both += a @ b.T
    return ones(own)[:, None] + ones(others)[None, :] - 2 * both.astype(np.int64)


def possible_sets(members: DataFrame, parities: DataFrame, how: Similarity) -> DataFrame:
    """Drop sets whose parities differ too much from those of every other set of the hub.

    ``members`` has (hub, doc_id, set_id, size), and ``parities`` one row (set_id, parities) for each set.
    """

    def judge(table: pa.Table) -> pa.Table:
        kept = table.select(["hub", "doc_id", "set_id", "size"])
        sizes = table.column("size").to_numpy()
        maps = [np.frombuffer(x, dtype=np.uint8) for x in table.column("parities").to_pylist()]
        lengths = np.array([len(x) for x in maps])
        possible = np.zeros(len(sizes), dtype=bool)
        for length in np.unique(lengths) if len(sizes) > 1 else ():
            # A longer bitmap folds into that of a shorter length.
            own = np.flatnonzero(lengths == length)
            others = np.flatnonzero((lengths >= length) & (100 * sizes[own].max() >= how.percent * sizes))
            folded = np.stack([np.bitwise_xor.reduce(maps[i].reshape(-1, length), axis=0) for i in others])
            mine = folded[np.searchsorted(others, own)]
            a, b = sizes[own][:, None], sizes[others][None, :]
            near = a + b - _differing_bits(mine, folded) >= 2 * how.needed(a, b)
            near &= own[:, None] != others[None, :]
            possible[own] |= near.any(axis=1)
            possible[others] |= near.any(axis=0)
        return kept.filter(pa.array(possible))

    rows = _paired(members, "set_id", F.ceil(F.count(F.lit(1)) / BLOCK)).join(parities, "set_id")
    return _compare(rows.select("hub", "pair", "doc_id", "set_id", "size", "parities"), judge,
                    "hub long, doc_id long, set_id binary, size long").distinct()


def merged_neighbourhoods(members: DataFrame) -> DataFrame:
    """Merge neighbourhoods that share sets, so that fewer sets are in several of them.

    Sets that met still meet. Neighbourhoods that would get the same name keep their own if they fill more than a block.
    """
    for _ in range(MERGES):
        by_hub, by_name = Window.partitionBy("hub"), Window.partitionBy("name")
        small = (F.count(F.lit(1)).over(by_name) <= BLOCK) & (F.sum("size").over(by_name) <= SHIPPED)
        members = (members.withColumn("first", F.min("hub").over(Window.partitionBy("set_id")))
                   .withColumn("name", F.min("first").over(by_hub))
                   .withColumn("hub", F.when(small, F.col("name")).otherwise(F.col("hub")))
                   .drop("first", "name").distinct())
    return members


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the smallest row that it reaches."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(linked)).min(axis=1)
        new = np.minimum(label, near)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def links(docs: DataFrame, members: DataFrame, how: Similarity) -> DataFrame:
    """(src, dst): links between sets that join every two similar sets, directly or through others.

    ``members`` has (hub, doc_id, set_id, size) with one document for each set.
    """

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [np.unique(shingle_hashes(word_hashes(t), how.words)) for t in texts_of(batch)]
            same = np.array([_set_id(s) == i for s, i in
                             zip(shingles, batch.column("set_id").to_pylist())], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), batch.column("at"), pa.array([_as_long(s) for s in shingles],
                                                                      pa.list_(pa.int64()))],
                ["set_id", "at", "shingles"]).filter(pa.array(same))

    def judge(table: pa.Table) -> pa.Table:
        ids, sets = table.column("set_id").combine_chunks(), _lists(table.column("shingles"))
        sizes = np.array([len(s) for s in sets])
        tiles = np.array_split(np.arange(len(sets)), -(-len(sets) // BLOCK))
        src, dst = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, a in enumerate(tiles):
            for b in tiles[min(i + 1, len(tiles) - 1):]:
                own = np.union1d(a, b)
                if len(own) < 2:
                    continue
                needed = how.needed(sizes[own][:, None], sizes[own][None, :])
                first = _first_reached(_overlaps([sets[k] for k in own]) >= needed)
                moved = np.flatnonzero(first != np.arange(len(first)))
                src.append(own[moved])
                dst.append(own[first[moved]])
        return pa.table({"src": ids.take(pa.array(np.concatenate(src))), "dst": ids.take(pa.array(np.concatenate(dst)))})

    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / (8 * BLOCK)), F.ceil(F.sum("size") / SHIPPED))
    at = (_paired(members, "set_id", blocks).groupBy("doc_id", "set_id")
          .agg(F.collect_list(F.struct("hub", "pair")).alias("at")))
    at = stored(at, "sets-to-compare")
    if at.count() <= FEW:
        at = F.broadcast(at)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sets = (texts.join(at, F.col("id").eqNullSafe(F.col("doc_id"))).select("set_id", "at", "text")
            .mapInArrow(full, "set_id binary, at array<struct<hub:long,pair:long>>, shingles array<long>"))
    return _compare(sets.select("set_id", "shingles", F.explode("at").alias("at"))
                    .select(F.col("at.hub").alias("hub"), F.col("at.pair").alias("pair"), "set_id", "shingles"),
                    judge, "src binary, dst binary").distinct()


def near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """(doc_id, set_id, size, component_id, keeper): the class of near copies of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest ``doc_id`` of the class, and ``keeper``
    the set of a document that has it. Texts without words (NULL, empty,
    blank) have size 0 and a class of their own: their ``doc_id``. Repeated
    rows are copies of each other; rows with a repeated ``doc_id`` and other
    texts are classed by text; a NULL ``doc_id`` never names a class that
    has another id.
    """
    rows = stored(shingle_sets(docs, how, common_shingles(docs, how.words)), "shingle-sets")
    full = rows.filter("size > 0")
    sets = full.groupBy("set_id").agg(F.min("group_id").alias("group_id"), F.min("doc_id").alias("doc_id"),
                                      F.first("size").alias("size"))
    parities = full.groupBy("set_id").agg(F.first("parities").alias("parities"))
    prefixes = with_shared_prefixes(full.select("group_id", "set_id", "size", "prefix", "rest", "last"))
    groups = stored(prefixes.groupBy("group_id").agg(
        *[F.first(c).alias(c) for c in ("size", "prefix", "rest", "last")],
        (F.min("set_id") != F.max("set_id")).alias("several")), "shingle-groups")
    near = _uncovered(stored(neighbourhoods(groups, how), "neighbourhoods"))
    filtered = _uncovered(stored(possible_members(near, groups, how), "possible-members"))
    same_prefix = groups.filter("several").select(F.col("group_id").alias("hub"), "group_id")
    expanded = filtered.unionByName(same_prefix).distinct().join(sets, "group_id")
    similar = stored(possible_sets(expanded.select("hub", "doc_id", "set_id", "size"), parities, how), "similar-sets")
    members = stored(merged_neighbourhoods(similar), "merged-neighbourhoods")
    classes = connected_components(links(docs, members, how)).withColumnRenamed("node", "set_id")
    named = sets.join(classes, "set_id").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "set_id")).alias("least"))
    joined = classes.join(named, "component").select("set_id", F.col("least.doc_id").alias("linked_id"),
                                                     F.col("least.set_id").alias("linked_set"))
    own = sets.select("set_id", F.col("doc_id").alias("own_id"))
    return (rows.select("doc_id", "set_id", "size").join(own.join(joined, "set_id", "left"), "set_id", "left")
            .select("doc_id", "set_id", "size",
                    F.when(F.col("size") == 0, F.col("doc_id"))
                    .otherwise(F.coalesce("linked_id", "own_id")).alias("component_id"),
                    F.coalesce("linked_set", "set_id").alias("keeper")))


def one_of_each(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class, the document with the smallest ``doc_id`` stays.

    Texts without words have no copies and all stay. Of rows that repeat both
    ``doc_id`` and text one stays.
    """
    classes = stored(near_duplicates(docs, how), "near-duplicates")
    first = classes.filter("size = 0 OR (doc_id <=> component_id AND set_id = keeper)")
    again = classes.groupBy("doc_id").agg((F.count(F.lit(1)) > 1).alias("again"))
    keep = (first.select("doc_id", "set_id").distinct().join(again.select(F.col("doc_id").alias("id"), "again"),
                                                              F.col("doc_id").eqNullSafe(F.col("id")))
            .select(F.col("doc_id").alias("id"), "set_id", "again"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    once = rows.join(keep.filter("NOT again"), same_id, "left_semi")
    if classes.groupBy("doc_id").count().filter("count > 1").take(1):
        repeated = (rows.join(keep.filter("again").select("id").distinct(), same_id, "left_semi")
                    .withColumn("own", _set_of(how.words)("text")))
        alike = repeated.join(keep.filter("again").withColumnRenamed("set_id", "own_set"),
                              same_id & F.col("own").eqNullSafe(F.col("own_set")), "left_semi")
        once = once.unionByName(alike.dropDuplicates(["doc_id", "own"]).drop("own"))
    return once.select("row.*")


def _set_of(words: int) -> Callable:
    @F.pandas_udf("binary")
    def set_id(texts: pd.Series) -> pd.Series:
        shingles = [np.unique(shingle_hashes(word_hashes((t or "").encode()), words)) for t in texts]
        return pd.Series([_set_id(s) if len(s) else None for s in shingles], dtype=object)

    return set_id


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document: four-word shingles, 85 percent shared."""
    return (near_duplicates(documents(spark, data_dir), Similarity(words=4, percent=85))
            .select("doc_id", F.col("size").alias("n_shingles"), "component_id"))
