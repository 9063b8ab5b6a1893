"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts of one to ``DEPTH`` words. A context and a next
word count once they were seen together ``LEAST`` times, whatever the size of
the corpus; the context becomes a state when it predicts the next word better
than the longest shorter state does: its gain in log likelihood must pass
``GAIN``. A word is scored by the longest state that ends the text before it.
Each state gives part of its probability to the next shorter one, down to the
counts of single words.

All contexts that end in one word lie in one branch of the tree. So every place
of every text is sent once, to the group of the word before it: a next word with
the ``DEPTH`` words before it. A group holds all that its branches need: it
grows them from the places of training texts and scores all places with them.
The tree itself is never stored or sent. Branches seen more than ``often`` times
would not fit a group, so their places are dealt to several by one more word.
The next words of their stems are counted first, and all counts of a stem are
sent to the groups that hold its places.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplens.llm.words import crc32_of, documents, mix, stored, texts_of, word_hashes

DEPTH, LEAST, GAIN = 3, 2, 8.0

# What is taken from each count for shorter contexts.
DISCOUNT = 0.6

# Most words that travel to every task.
CARRIED = 1_000_000

# Places of a branch that is split, of a group on average, and of the part of a group that is handled at a time.
OFTEN, GROUPED, HANDLED = 500_000, 1_500_000, 400_000

# The end of a text, as a word; texts also begin after one. Words handled at a time.
END = np.uint64(0x1E5D)
_AT_ONCE = 1_000_000

# The key of the context without words, and the columns of packed gains and counts of next words.
_ROOT = np.uint64(0x51AB)
_GAINED = ["batch", "texts", "spans", "more"]
_SENT = "group long, context long, rows long, runs binary"

# Numbers of words outside the table start here. The last one stands for no word, and for words too rare for any state.
_OTHER, _NONE = np.uint32(1 << 31), np.uint32(0xFFFFFFFF)


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words and its end."""
    return np.append(word_hashes(text), END)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of texts laid end to end, about ``_AT_ONCE`` at a time, with the length and the key of each text."""
    texts, keys, size = [], [], 0
    for batch in batches:
        for text, key in zip(texts_of(batch), batch.column("key").to_numpy()):
            texts.append(tokens(text))
            keys.append(key)
            size += len(texts[-1])
            if size >= _AT_ONCE:
                yield np.concatenate(texts), np.array([len(x) for x in texts]), np.array(keys)
                texts, keys, size = [], [], 0
    if texts:
        yield np.concatenate(texts), np.array([len(x) for x in texts]), np.array(keys)


def _place(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``table`` holds each key, and whether it does."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Words:
    """The words seen most often, numbered from the most frequent, with their log probabilities.

    All other words count as one average word among the contexts; ``others``
    holds their own values.
    """

    def __init__(self, counts: DataFrame, whole: float):
        power = F.floor(F.log2("n"))
        usual = counts.filter(F.col("n") >= LEAST)
        sizes = usual.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).orderBy(
            F.desc("power")).collect()
        fit = int(np.count_nonzero(np.cumsum([r["words"] for r in sizes]) <= CARRIED))
        often = (F.col("n") >= LEAST) & (power >= (sizes[fit - 1]["power"] if fit else 64))
        rows = counts.filter(often).toArrow()
        key, n, places = (rows[c].to_numpy() for c in ("key", "n", "places"))
        order = np.lexsort((key, -n))
        keys = key[order].view(np.uint64)
        self.rank = np.argsort(keys).astype(np.uint32)
        self.keys = keys[self.rank]
        # Words with equal counts have neighbouring numbers and one value.
        self.n, self.places = n[order], places[order]
        self.first = np.flatnonzero(np.diff(self.n, prepend=-1))
        rest, mass = (sum(r[c] for r in sizes[fit:]) for c in ("words", "n"))
        self.first = np.append(self.first, len(self.n))
        self.base = np.log((np.append(self.n[self.first[:-1]], mass / (rest + 1)) + 0.5) / whole)
        self.others = counts.filter(~often).select("key", F.log((F.col("n") + 0.5) / whole).alias("base"))
        self.complete = not rest

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("others", "n", "places")}

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and whether the table holds it; other numbers mean nothing."""
        at, found = _place(self.keys, words)
        return (self.rank[at] if len(self.rank) else at.astype(np.uint32)), found

    def numbers(self, words: np.ndarray) -> np.ndarray:
        numbers, found = self.find(words)
        return np.where(found, numbers, _NONE if self.complete else _OTHER | (words >> np.uint64(34)).astype(np.uint32))

    def usual(self, often: int) -> Words:
        """The same numbers for words with more than ``often`` places, and none for others."""
        few, kept = copy.copy(self), self.places[self.rank] > often
        few.keys, few.rank, few.complete = self.keys[kept], self.rank[kept], True
        return few

    def chance(self, numbers: np.ndarray) -> np.ndarray:
        """The log probability of each word without a context."""
        return self.base[np.searchsorted(self.first, numbers, side="right") - 1]


def _past(numbers: np.ndarray, sizes: np.ndarray, end: np.uint32) -> list[np.ndarray]:
    """The word before each place, the one before that and so on, up to a rare one; a text begins after an end."""
    place = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    past = []
    for back in range(1, DEPTH + 1):
        words = np.full(len(numbers), _NONE)
        words[back:] = numbers[:-back]
        words[place < back] = _NONE
        words[place == back - 1] = end
        if past:
            words[past[-1] == _NONE] = _NONE
        past.append(words)
    return past


def _with(keys: np.ndarray | np.uint64, words: np.ndarray) -> np.ndarray:
    """Keys of runs with one more word at their end."""
    return mix(keys * np.uint64(0x9E3779B97F4A7C15) + words.astype(np.uint64) + np.uint64(1))


def _contexts(past: list[np.ndarray], length: int) -> np.ndarray:
    """Keys of the contexts of ``length`` words before each place."""
    keys = np.full(len(past[0]), _ROOT)
    for words in past[length - 1::-1]:
        keys = _with(keys, words)
    return keys


def grow(owner: np.ndarray, n: np.ndarray, total: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decide which contexts become states: the log of what each passes on, and the new chance of each next word.

    Next words have an ``owner`` (the place of their context in ``total``), a
    count, and their log probability ``before`` under shorter states.
    Contexts that are no states pass on everything.
    """
    seen = n >= LEAST
    counted = np.where(seen, n, 0)
    sums = np.bincount(owner, counted, len(total))
    nexts = np.bincount(owner, seen, len(total))
    most = np.maximum(total, 1)
    left = np.maximum(1 - (sums - DISCOUNT * nexts) / most, 1e-9)
    own = np.log(np.where(seen, n - DISCOUNT, 0) / most[owner] + left[owner] * np.exp(before))
    gain = np.bincount(owner, counted * (own - before), len(total)) + (total - sums) * np.log(left)
    state = gain >= GAIN
    return np.where(state, np.log(left), 0.0), np.where(state[owner], own, before)


@dataclass
class Frequent:
    """Contexts too frequent for one group, in order of their keys.

    ``shorter`` is the context without its first word, ``left`` what it passes
    on to that, and ``parts`` over how many groups its places are dealt. A
    context that is no state has an endless ``total`` and passes on everything.
    """

    contexts: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    shorter: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    total: np.ndarray = field(default_factory=lambda: np.empty(0))
    left: np.ndarray = field(default_factory=lambda: np.empty(0))
    parts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def add(self, *columns: np.ndarray) -> Frequent:
        both = [np.append(a, b) for a, b in zip(self.__dict__.values(), columns, strict=True)]
        order = np.argsort(both[0])
        return Frequent(*(x[order] for x in both))

    def own(self, at: np.ndarray, n: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log probabilities of next words seen ``n`` times after the contexts at ``at``."""
        return np.log(np.where(n >= LEAST, n - DISCOUNT, 0) / self.total[at] + self.left[at] * np.exp(before))

    def apply(self, contexts: np.ndarray, following: np.ndarray, chance: np.ndarray, runs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Update ``chance`` where the context is a frequent one, by the counts ``n`` of sorted ``runs``, and tell where."""
        at, found = _place(self.contexts, contexts)
        where = np.flatnonzero(found)
        run, counted = _place(runs, _with(contexts[where], following[where]))
        seen = np.zeros(len(where), np.int64)
        seen[counted] = n[run[counted]]
        chance[where] = self.own(at[where], seen, chance[where])
        return found

    def branches(self, past: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The shortest context before each place that is not frequent, and where the longest frequent one stands, or -1."""
        branch, longest = _contexts(past, 1), np.full(len(past[0]), -1)
        some = np.arange(len(branch))
        for length in range(1, DEPTH + 1):
            at, found = _place(self.contexts, branch[some])
            some = some[found]
            if not len(some):
                break
            longest[some] = at[found]
            words = [x[some] for x in past]
            ended = length == DEPTH or words[length] == _NONE
            # Nothing is left to learn for places whose contexts are all frequent: any branch will do.
            branch[some] = np.where(ended, mix(some.astype(np.uint64)), _contexts(words, min(length + 1, DEPTH)))
        return branch, longest

    def group(self, branch: np.ndarray, longest: np.ndarray, groups: int) -> np.ndarray:
        """The group of each place, from its ``branches``."""
        branch = branch.copy()
        split = np.flatnonzero(longest >= 0)
        at = longest[split]
        branch[split] = _with(self.contexts[at], (branch[split] >> np.uint64(32)) % self.parts[at].astype(np.uint64))
        return (branch % np.uint64(groups)).astype(np.int64)

    def receivers(self, groups: int) -> list[np.ndarray]:
        """For each context, the groups that hold places after it."""
        at = np.repeat(np.arange(len(self.parts)), self.parts)
        part = np.arange(len(at)) - np.repeat(np.cumsum(self.parts) - self.parts, self.parts)
        group = _with(self.contexts[at], part) % np.uint64(groups)
        pairs = [(at, group)]
        for _ in range(1, DEPTH):
            at, found = _place(self.contexts, self.shorter[at])
            at, group = at[found], group[found]
            pairs.append((at, group))
        at, group = np.unique(np.concatenate(pairs, axis=1).astype(np.int64), axis=1)
        return np.split(group, np.searchsorted(at, np.arange(1, len(self.parts))))


def _split(keys: np.ndarray) -> list[np.ndarray]:
    """Where each key stands, for one key after another."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]]))
    return np.split(order, cuts) if len(order) else []


def _sum_runs(columns: np.ndarray) -> np.ndarray:
    """Add up the counts of equal runs; the columns are context, next word and two counts."""
    run = columns[0] << 32 | columns[1]
    order = np.argsort(run)
    first = np.flatnonzero(np.diff(run[order], prepend=~run[order[:1]]))
    columns = columns[:, order]
    return np.concatenate([columns[:2, first], np.add.reduceat(columns[2:], first, axis=1)]) if len(first) else columns


def _count_next(texts: DataFrame, words: Words, usual: Words, wanted: Frequent, length: int, groups: int, often: int) -> DataFrame:
    """(context, run, shorter, next, n, places, before): the next words of the contexts ``wanted``, which have ``length`` words.

    Next words that were seen too rarely to count, and make no frequent context either, get no row.
    These contexts have only ``usual`` words. ``shorter`` is the run without its first word, and ``before`` the log probability of the next word alone.
    """
    shared = texts.sparkSession.sparkContext.broadcast((words, usual, wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, usual, wanted = shared.value
        end = usual.numbers(np.array([END]))[0]
        for hashes, sizes, keys in _batches(batches):
            past = _past(usual.numbers(hashes), sizes, end)
            at = np.flatnonzero(past[length - 1] != _NONE)
            context, found = _place(wanted.contexts, _contexts([x[at] for x in past], length))
            following = words.numbers(hashes[at])
            counted = np.flatnonzero(found & (following != _NONE))
            learned = np.repeat(keys & 1 == 0, sizes)[at[counted]]
            runs = _sum_runs(np.array([context[counted], following[counted], learned, np.ones(len(counted))], np.int64))
            group = (mix(_with(wanted.contexts[runs[0]], runs[1])) % np.uint64(groups)).astype(np.int64)
            rows = [(group[part[0]], len(part), _pack(list(runs[:, part].astype(np.uint32)))) for part in _split(group)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.binary()])],
                                                 ["group", "rows", "runs"])

    def add_up(rows: pa.Table) -> pa.Table:
        words, _, wanted = shared.value
        columns = np.concatenate([_unpack(r["runs"], np.uint32, r["rows"], 4) for r in rows.to_pylist()], axis=1)
        runs = _sum_runs(columns.astype(np.int64))
        context, following, n, places = runs[:, (runs[2] >= LEAST) | (runs[3] > often)]
        return pa.table({
            "context": wanted.contexts[context].view(np.int64), "run": _with(wanted.contexts[context], following).view(np.int64),
            "shorter": _with(wanted.shorter[context], following).view(np.int64), "next": following, "n": n, "places": places,
            "before": words.chance(following.astype(np.uint32))})

    return texts.mapInArrow(count, "group long, rows long, runs binary").groupBy("group").applyInArrow(
        add_up, "context long, run long, shorter long, next long, n long, places long, before double")


def _sums(rows: DataFrame, contexts: np.ndarray, *sums: Column) -> list[np.ndarray]:
    """Sums over the next words of each context."""
    found = rows.groupBy("context").agg(*(x.alias(f"sum{i}") for i, x in enumerate(sums))).toArrow()
    at = np.searchsorted(contexts, found["context"].to_numpy().view(np.uint64))
    out = np.zeros((len(sums), len(contexts)))
    for i in range(len(sums)):
        out[i, at] = found[f"sum{i}"].to_numpy()
    return list(out)


def _with_own(rows: DataFrame, level: Frequent) -> DataFrame:
    """Add ``own``, the log probability of each next word after its context."""
    shared = rows.sparkSession.sparkContext.broadcast(level)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, n, before = (batch.column(c).to_numpy() for c in ("context", "n", "before"))
            at = np.searchsorted(shared.value.contexts, context.view(np.uint64))
            yield batch.append_column("own", pa.array(shared.value.own(at, n, before)))

    return rows.mapInArrow(add, StructType([*rows.schema, StructField("own", DoubleType())]))


def _learn_frequent(texts: DataFrame, words: Words, often: int) -> tuple[Frequent, DataFrame | None]:
    """The contexts with more than ``often`` places, and (context, next, n) for all their next words seen often enough."""
    frequent, nexts, shorter = Frequent(), None, None
    top = np.flatnonzero(words.places > often).astype(np.uint32)
    contexts, total, places = _contexts([top], 1), words.n[top], words.places[top]
    ends, usual = np.full(len(top), _ROOT), words.usual(often)
    for length in range(1, DEPTH + 1):
        if not len(contexts):
            break
        total = np.maximum(total, 1)
        level = Frequent().add(contexts, ends, total, np.ones(len(total)), places // often + 1)
        rows = _count_next(texts, words, usual, level, length, int(places.sum()) // GROUPED + 1, often)
        if shorter is not None:
            # Where the shorter run is too rare to count, so is this one.
            rows = rows.drop("before").join(shorter, "shorter", "left").fillna(0.0, "before")
        rows = stored(rows, "next-words")
        seen = rows.filter(F.col("n") >= LEAST)
        sums, kinds = _sums(seen, level.contexts, F.sum("n"), F.count(F.lit(1)))
        level.left = np.maximum(1 - (sums - DISCOUNT * kinds) / level.total, 1e-9)
        gain, = _sums(_with_own(seen, level), level.contexts, F.sum(F.col("n") * (F.col("own") - F.col("before"))))
        state = gain + (level.total - sums) * np.log(level.left) >= GAIN
        level.total, level.left = np.where(state, level.total, np.inf), np.where(state, level.left, 1.0)
        frequent = frequent.add(*level.__dict__.values())
        shorter = _with_own(seen, level).select(F.col("run").alias("shorter"), F.col("own").alias("before"))
        counts = seen.select("context", "next", "n")
        nexts = counts if nexts is None else nexts.union(counts)
        longer = rows.filter(F.col("places") > often).select("run", "shorter", "n", "places").toArrow()
        contexts, ends = (longer[c].to_numpy().view(np.uint64) for c in ("run", "shorter"))
        total, places = longer["n"].to_numpy(), longer["places"].to_numpy()
    return frequent, nexts


def _send(nexts: DataFrame, shared, groups: int) -> DataFrame:
    """The counts of next words, packed by context, for every group that holds places after it."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value[1]
        receivers = frequent.receivers(groups)

        def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            context, following, n = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("context", "next", "n"))
            for part in _split(context):
                part = part[np.argsort(following[part])]
                runs = _pack([following[part].astype(np.uint32), n[part].astype(np.uint32)])
                to = receivers[np.searchsorted(frequent.contexts, context[part[:1]].view(np.uint64))[0]]
                for some in np.split(to, range(64, len(to), 64)):
                    yield pa.RecordBatch.from_arrays(
                        [some, np.full(len(some), context[part[0]]), np.full(len(some), len(part)), pa.array([runs] * len(some))],
                        ["group", "context", "rows", "runs"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= _AT_ONCE:
                yield from packed(held)
                held, size = [], 0
        if size:
            yield from packed(held)

    return nexts.mapInArrow(send, _SENT)


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns of one type, compressed byte by byte of their values."""
    values = np.concatenate(columns)
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: type, rows: int, columns: int = 1) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = pa.decompress(packed, rows * columns * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).reshape(columns, rows)


def _deal(texts: DataFrame, shared, groups: int) -> DataFrame:
    """Every place that a context may lead to, packed by group.

    ``spans`` tells which texts of a batch the places belong to. One more row of each batch holds the keys of its texts.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, frequent = shared.value
        end = words.numbers(np.array([END]))[0]
        for batch, (tokens_, sizes, keys) in enumerate(_batches(batches), TaskContext.get().partitionId() << 32):
            numbers = words.numbers(tokens_)
            past = _past(numbers, sizes, end)
            at = np.flatnonzero(past[0] != _NONE)
            past, numbers, text = [x[at] for x in past], numbers[at], np.repeat(np.arange(len(sizes)), sizes)[at]
            group = frequent.group(*frequent.branches(past), groups)
            rows = [(batch % groups, batch, 0, _pack([keys]), len(keys), None)]
            for part in _split(group):
                first = np.flatnonzero(np.diff(text[part], prepend=-1))
                # The last bit tells whether the text is held out.
                which = text[part[first]] * 2 + (keys[text[part[first]]] & 1)
                spans = [np.diff(which, prepend=0).astype(np.uint32), np.diff(first, append=len(part)).astype(np.uint32)]
                rows.append((group[part[0]], batch, len(part), _pack([numbers[part], *(x[part] for x in past)]), len(first), _pack(spans)))
            for start in range(0, len(rows), 256):
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows[start:start + 256]), types)],
                                                 ["group", "batch", "places", "words", "texts", "spans"])

    return texts.mapInArrow(deal, "group long, batch long, places long, words binary, texts long, spans binary")


def _gains(numbers: np.ndarray, past: list[np.ndarray], learned: np.ndarray, words: Words, frequent: Frequent,
           nexts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Grow whole branches from their ``learned`` places: what contexts add to the log probability of each word."""
    base = words.chance(numbers)
    chance = base.copy()
    for length in range(1, DEPTH + 1):
        context = _contexts(past, length)
        at = np.flatnonzero(~frequent.apply(context, numbers, chance, *nexts) & (past[length - 1] != _NONE))
        if not len(at):
            continue
        runs, first, run = np.unique(_with(context[at], numbers[at]), return_index=True, return_inverse=True)
        contexts, owner = np.unique(context[at[first]], return_inverse=True)
        n = np.bincount(run, learned[at], len(runs))
        total = np.bincount(owner, n, len(contexts))
        # Rare words share a number, but none of them was seen often enough after any context.
        n[numbers[at[first]] == _NONE] = 0
        chance[at] = grow(owner, n, total, chance[at[first]])[1][run]
    return chance - base


def _next_counts(sent: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted runs of frequent contexts with a next word, and how often each was seen."""
    runs, counts = [np.empty(0, np.uint64)], [np.empty(0, np.uint32)]
    for r in sent.to_pylist():
        following, n = _unpack(r["runs"], np.uint32, r["rows"], 2)
        runs.append(_with(np.array([r["context"]]).view(np.uint64), following))
        counts.append(n)
    runs = np.concatenate(runs)
    order = np.argsort(runs)
    return runs[order], np.concatenate(counts)[order]


def _score_group(rows: pa.Table, sent: pa.Table, words: Words, frequent: Frequent) -> pa.Table:
    """Grow the branches of a group and sum up, for each text, what they add to the log probabilities of its words."""
    nexts = _next_counts(sent)
    dealt = rows.filter(pc.field("places") > 0).to_pylist()
    keys = rows.filter(pc.field("places") == 0).select(["batch", "texts", "spans", "words"]).rename_columns(_GAINED)
    if not dealt:
        return keys
    numbers, *past = np.concatenate([_unpack(r["words"], np.uint32, r["places"], DEPTH + 1) for r in dealt], axis=1)
    spans = [_unpack(r["spans"], np.uint32, r["texts"], 2) for r in dealt]
    lengths = np.concatenate([x[1] for x in spans]).astype(np.int64)
    learned = np.repeat(np.concatenate([np.cumsum(x[0]) & 1 == 0 for x in spans]), lengths)
    more = np.zeros(len(numbers))
    parts = len(numbers) // HANDLED + 1
    part = mix(frequent.branches(past)[0]) % np.uint64(parts)
    for i in range(parts):
        at = np.flatnonzero(part == i)
        more[at] = _gains(numbers[at], [x[at] for x in past], learned[at], words, frequent, nexts)
    sums = np.add.reduceat(more, np.cumsum(lengths) - lengths)
    cuts = np.cumsum([r["texts"] for r in dealt])[:-1]
    return pa.concat_tables([keys, pa.table([
        pa.array([r["batch"] for r in dealt]), pa.array([r["texts"] for r in dealt]),
        pa.array([r["spans"] for r in dealt]), pa.array([_pack([x]) for x in np.split(sums, cuts)])], names=_GAINED)])


def _sum_texts(rows: pa.Table) -> pa.Table:
    """(key, more, places) for the texts of a batch: what all groups add to their log probabilities."""
    rows = rows.to_pylist()
    keys, = (_unpack(r["more"], np.int64, r["texts"])[0] for r in rows if r["spans"] is None)
    more, places = np.zeros(len(keys)), np.zeros(len(keys), np.int64)
    for r in rows:
        if r["spans"] is not None:
            which, lengths = _unpack(r["spans"], np.uint32, r["texts"], 2)
            which = np.cumsum(which, dtype=np.int64) >> 1
            more[which] += _unpack(r["more"], np.float64, r["texts"])[0]
            places[which] += lengths.astype(np.int64)
    return pa.table({"key": keys, "more": more, "places": places})


def _count_words(texts: DataFrame) -> DataFrame:
    """(key, n, places) for every word and the end of texts: how often in training texts, and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, sizes, keys in _batches(batches):
            found, which = np.unique(words, return_inverse=True)
            n = np.bincount(which, np.repeat(keys & 1 == 0, sizes), len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([found.view(np.int64), n, np.bincount(which)], ["key", "n", "places"])

    return texts.mapInArrow(count, "key long, n long, places long").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("places").alias("places"))


def score(docs: DataFrame, held_out: Column, often: int = OFTEN) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from the texts for which ``held_out`` is false or NULL.
    Scores are log10 probabilities of the whole text and its end;
    ``base_score`` is that of single words. NULL and empty texts are their
    end alone. Without training texts every word is unknown. ``often`` only
    decides how the work is split.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    # The last bit of a text's key tells whether it is held out. Equal rows share a key, and have equal scores.
    key = F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(-2)).bitwiseOR(held_out.cast("long"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"), "text")
    counts = stored(_count_words(texts), "word-counts")
    n, distinct, places = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
                                     F.coalesce(F.sum("places"), F.lit(0))).first()
    whole = n + 0.5 * (distinct + 1)
    words = Words(counts.filter("n > 0"), whole)
    frequent, nexts = _learn_frequent(texts, words, often)
    shared = docs.sparkSession.sparkContext.broadcast((words, frequent))
    groups = places // GROUPED + 1
    sent = docs.sparkSession.createDataFrame([], _SENT) if nexts is None else _send(nexts, shared, groups)

    def score_group(rows: pa.Table, sent: pa.Table) -> pa.Table:
        return _score_group(rows, sent, *shared.value)

    gained = (_deal(texts, shared, groups).groupBy("group").cogroup(sent.groupBy("group"))
              .applyInArrow(score_group, "batch long, texts long, spans binary, more binary")
              .groupBy("batch").applyInArrow(_sum_texts, "key long, more double, places long")
              .groupBy("key").agg(F.sum("more").alias("more"), F.sum("places").alias("shared")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value[0]
        end = words.numbers(np.array([END])) != _NONE
        types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64())]
        for batch in batches:
            for start in range(0, len(batch), 256):
                some, rows = batch.slice(start, 256), []
                for text in texts_of(some):
                    hashes = tokens(text)
                    numbers, found = words.find(hashes)
                    numbered = np.count_nonzero(found[:-1]) if words.complete else len(hashes) - 1
                    rows.append((len(hashes), numbered + int(end[0]), np.count_nonzero(found),
                                 words.chance(numbers[found]).sum(), hashes[~found].view(np.int64)))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("key"), *map(pa.array, zip(*rows), types)],
                                                 ["doc_id", "key", "n_tokens", "places", "known", "base", "others"])

    rows = stored(texts.mapInArrow(judge, "doc_id long, key long, n_tokens long, places long, known long, base double, "
                                          "others array<long>").withColumn("row", F.monotonically_increasing_id()), "text-scores")
    others = (rows.select("row", F.explode("others").alias("key")).join(words.others, "key")
              .groupBy("row").agg(F.count(F.lit(1)).alias("other_known"), F.sum("base").alias("other_base")))
    known, base = (F.col(c) + F.coalesce(f"other_{c}", F.lit(0)) for c in ("known", "base"))
    base = base + (F.col("n_tokens") - known) * float(np.log(0.5 / whole))
    # Rows with the same key share one sum over all their places.
    more = F.coalesce(F.col("more") * F.col("places") / F.col("shared"), F.lit(0.0))
    return rows.drop("others").join(others, "row", "left").join(gained, "key", "left").select(
        "doc_id", F.col("key").bitwiseAND(F.lit(1)).cast("boolean").alias("held_out"), "n_tokens",
        known.cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (base / float(np.log(10))).alias("base_score"), ((base + more) / float(np.log(10))).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a model of four fifths of them."""
    return score(documents(spark, data_dir), crc32_of("doc_id") % 5 == 1)
