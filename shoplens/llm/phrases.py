"""Collocations: phrases of two to four words that occur together far more often than their parts suggest.

Counting every phrase of a corpus costs a shuffle of nearly all of them, as
most occur once or twice. Toivonen's method counts only those that can be
frequent, and still misses none. A sample of the documents proposes phrases.
A pass over all documents then counts exactly the phrases whose two parts, the
phrase without its last and without its first word, are both proposed: these are the
proposals and their negative border, the smallest phrases that were not
proposed. Where one of the border turns out to be frequent, the sample was
wrong there, and another pass counts the phrases that it makes possible, until
no such phrase is left.

Phrases are handled as 64-bit keys. What is proposed travels to the tasks as a
bitmap of bounded size; a key that is in it by chance is counted needlessly, and
that is all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.bitmaps import bitmap, bits_for, held
from shoplens.llm.words import LINE_ENDS, SPACES, byte_codes, documents, mix, slices, stored, texts_of, word_spans

MIN_COUNT, LONGEST, TOP = 30, 4, 2000
# One document in SAMPLE proposes phrases.
SAMPLE = 8
# Bytes of text that are counted at a time.
_BYTES = 1 << 21

_MARKS = b".,;:!?" + LINE_ENDS
_CODES = byte_codes(SPACES + _MARKS)
_PIECE_END = re.compile(b"[" + re.escape(_MARKS) + b"]")
_IS_MARK = np.isin(np.arange(256), list(_MARKS))
_BASE = np.uint64(0x9E3779B97F4A7C15)


class _Run:
    """The words of some texts, and the key of the phrase of each length that starts at each of them."""

    def __init__(self, parts: list[tuple[str, bytes]]):
        self.text = b"\n".join(text for _, text in parts).lower()
        self.starts, self.ends, words = word_spans(self.text, _CODES)
        names, lang = np.unique([name for name, _ in parts], return_inverse=True)
        in_part = np.diff(np.searchsorted(self.starts, np.cumsum([len(text) + 1 for _, text in parts])), prepend=0)
        self.langs, self.lang = names.tolist(), np.repeat(lang, in_part)
        self.lang_keys = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names], np.uint64)
        self.piece = np.cumsum(_IS_MARK[np.frombuffer(self.text, np.uint8)], dtype=np.int32)[self.starts]
        self.keys = [mix(words * _BASE + self.lang_keys[self.lang])]
        for _ in range(1, LONGEST):
            shorter = self.keys[-1]
            self.keys.append(mix(shorter[:-1] * _BASE + shorter[1:]))

    def phrases(self, length: int, proposed: np.ndarray | None) -> np.ndarray:
        """Where phrases of ``length`` words start, within one piece, whose two parts are proposed."""
        found = self.piece[length - 1:] == self.piece[:len(self.piece) - length + 1]
        if proposed is not None:
            part = held(proposed, self.keys[length - 2])
            found = found & part[:-1] & part[1:]
        return np.flatnonzero(found)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
    parts, size = [], 0
    for some in (x for batch in batches for x in slices(batch)):
        for lang, text in zip(some.column("lang").to_pylist(), texts_of(some)):
            text = text or b""
            while text:
                # A long text is cut where no phrase goes on.
                cut = _PIECE_END.search(text, _BYTES) if len(text) > _BYTES else None
                part, text = (text[:cut.start()], text[cut.end():]) if cut else (text, b"")
                parts.append((lang, part))
                size += len(part)
                if size >= _BYTES:
                    yield _Run(parts)
                    parts, size = [], 0
    if parts:
        yield _Run(parts)


def _count(docs: DataFrame, keys_of: Callable[[_Run], list[np.ndarray]]) -> DataFrame:
    """(key, n): how often each of the keys that ``keys_of`` returns occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            for keys in keys_of(run):
                distinct, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """(key, n) of everything with ``min_count`` occurrences.

    First words, and the sums of each language's words; then phrases of two to ``LONGEST`` words.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    words = lambda run: [np.concatenate([run.keys[0], run.lang_keys[run.lang]])]
    frequent = stored(_count(docs, words).filter(F.col("n") >= min_count), "frequent-words")
    bits = bits_for(4 * frequent.count())
    known = bitmap(frequent, bits)
    shared = broadcast(known)

    def sampled(run: _Run) -> list[np.ndarray]:
        word = held(shared.value, run.keys[0])
        pairs = run.phrases(2, shared.value)
        triples = run.phrases(3, None)
        triples = triples[word[triples] & word[triples + 1] & word[triples + 2]]
        return [np.concatenate([run.keys[1][pairs], run.keys[2][triples]])]

    # Two in a sample of an eighth stand for fewer than the least count, so that few frequent phrases are overlooked.
    in_sample = max(2, min_count // (2 * SAMPLE))
    sample = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLE)) == 0)
    proposed = known | bitmap(_count(sample, sampled).filter(F.col("n") >= in_sample), bits)
    before, found = None, None
    while True:
        shared, earlier = broadcast(proposed), broadcast(before)

        def possible(run: _Run) -> list[np.ndarray]:
            keys = []
            for length in range(2, LONGEST + 1):
                at = run.phrases(length, shared.value)
                if earlier.value is not None:
                    at = np.setdiff1d(at, run.phrases(length, earlier.value), assume_unique=True)
                keys.append(run.keys[length - 1][at])
            return [np.concatenate(keys)]

        counted = stored(_count(docs, possible).filter(F.col("n") >= min_count), "frequent-phrases")
        found = counted if found is None else found.unionByName(counted)
        before, proposed = proposed, proposed | bitmap(counted, bits)
        if not _misses(counted, before):
            return frequent, found


def _misses(keys: DataFrame, proposed: np.ndarray) -> bool:
    """Whether a frequent phrase was not proposed, so that longer ones may have gone uncounted."""
    shared = keys.sparkSession.sparkContext.broadcast(proposed)

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~held(shared.value, batch.column("key").to_numpy().view(np.uint64))))

    return bool(keys.select("key").mapInArrow(missing, "key long").take(1))


_DESCRIBED = "key long, lang string, lang_key long, phrase string, lefts array<long>, rights array<long>"


def describe_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The words, the language and the keys of the parts of each phrase in ``phrases`` (key, a).

    ``lefts`` and ``rights`` are the two parts of a phrase that is cut after
    its first, second or third word. Most phrases are met in a small part of
    the documents; only the rest are looked for in all of them.
    """
    some = docs.filter(F.pmod(F.xxhash64("text", "doc_id"), F.lit(2 * SAMPLE)) == 0)
    met = stored(_described(some, phrases).join(phrases, "key"), "described-phrases")
    rest = stored(phrases.join(met, "key", "left_anti"), "phrases-to-describe")
    return met.unionByName(stored(_described(docs, rest).join(rest, "key"), "described-phrases"))


def _described(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The phrases of ``docs`` that are in ``phrases``, and a few others."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(phrases, bits_for(phrases.count())))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for run in _runs(batches):
            for length in range(2, LONGEST + 1):
                at = run.phrases(length, None)
                at = at[held(shared.value, run.keys[length - 1][at])]
                keys, first = np.unique(run.keys[length - 1][at], return_index=True)
                new = ~np.isin(keys, seen, assume_unique=True)
                keys, at = keys[new], at[first[new]]
                seen = np.concatenate([seen, keys])
                lang = run.lang[at]
                texts = [b" ".join(run.text[s:e].split()).decode() for s, e in zip(run.starts[at], run.ends[at + length - 1])]
                part = lambda sides: pa.array(list(np.stack(sides, 1).view(np.int64)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array([run.langs[i] for i in lang], pa.string()),
                     pa.array(run.lang_keys[lang].view(np.int64)), pa.array(texts, pa.string()),
                     part([run.keys[k - 1][at] for k in range(1, length)]),
                     part([run.keys[length - k - 1][at + k] for k in range(1, length)])],
                    [field.split()[0] for field in _DESCRIBED.split(", ")])

    return docs.mapInArrow(describe, _DESCRIBED).dropDuplicates(["key"])


def find_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of every language in ``docs`` (``doc_id``, ``text``, ``lang``).

    A phrase of two to four words lies within one piece of text between marks
    and line ends. Cutting it in two gives the score 2000000 * a / (l + r), for
    the occurrences a of the phrase and l and r of its parts, and the worst cut
    counts. Phrases that mostly occur within one longer phrase are left out.
    Returns (lang, rank, phrase, a, l, r, n, score), where n counts all words of
    the language. NULL texts are empty, and a NULL ``lang`` is ``und``.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words, phrases = count_phrases(docs, min_count)
    described = describe_phrases(docs, phrases.withColumnRenamed("n", "a"))
    counts = words.unionByName(phrases)

    sides = F.posexplode(F.arrays_zip("lefts", "rights")).alias("cut", "sides")
    of = lambda side: counts.select(F.col("key").alias(side), F.col("n").alias(side[0]))
    cuts = (described.select("key", "a", sides).select("key", "a", "cut", "sides.lefts", "sides.rights")
            .join(of("lefts"), "lefts").join(of("rights"), "rights"))
    score = F.expr("CAST(2000000 AS DECIMAL(10,0)) * CAST(a AS DECIMAL(19,0)) div CAST(l + r AS DECIMAL(20,0))")
    worst = cuts.groupBy("key").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))

    # The most frequent phrase that has one more word: longer ones occur no more often than that.
    longer = (described.filter(F.size("lefts") > 1)
              .select(F.explode(F.array(F.element_at("lefts", -1), F.get("rights", F.lit(0)))).alias("key"), "a")
              .groupBy("key").agg(F.max("a").alias("longer")))
    kept = (described.join(longer, "key", "left").filter(F.coalesce(100 * F.col("longer") < 80 * F.col("a"), F.lit(True)))
            .join(worst, "key").select("lang", "lang_key", "phrase", "a", "worst.l", "worst.r", "worst.score"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    among = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(*best))
    # The best of each share of a language's phrases first, so that no task sorts all of them.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = (kept.withColumn("share", share).withColumn("rank", among("lang", "share")).filter(F.col("rank") <= top)
              .withColumn("rank", among("lang")).filter(F.col("rank") <= top))
    return (ranked.join(words.select(F.col("key").alias("lang_key"), "n"), "lang_key")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of the documents' languages."""
    return find_phrases(documents(spark, data_dir))
