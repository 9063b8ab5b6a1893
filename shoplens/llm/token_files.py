"""Token ids of documents as flat binary files, with constant-time access by document id.

A store is a folder:

* ``ids/<shard>.bin``: ids of whole documents one after the other, in ascending
  order of ``doc_id``, each as 2 or 4 little-endian bytes, and nothing else;
* ``index/<part>.npz``: for the keys whose hash falls to this part, a minimal
  perfect hash, and at each key's slot a fingerprint, the shard, the first id
  and the number of ids;
* ``shards``: a table of the shards with the ids before and in each.

A key is found by one hash, one slot and one comparison with the fingerprint,
without storing keys. Files are written under a name of their own and renamed
when complete, so a repeated task leaves the same files.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from shoplens.llm.words import byte_codes, documents, mix, slices, stored, texts_of, word_spans
from shoplens.session import work_dir

# Words that a task remembers by their hashes, and as texts.
_REMEMBERED, _STEMS = 2_000_000, 200_000

_PLACES = "doc_id long, copy int, shard int, first long, n_tokens long"


def _write(path: str, data: bytes) -> None:
    store, name = fs.FileSystem.from_uri(path)
    with store.open_output_stream(part := f"{name}.{uuid.uuid4().hex}") as out:
        out.write(data)
    store.move(part, name)


_CASED = byte_codes(ignore_case=False)
# Latin letters, and letters followed by marks: a word and what ends it.
_LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+"
_LATIN, _MARKED = re.compile(_LETTERS), re.compile(rf"({_LETTERS})([!-/:-@\[-`{{-~]+)")


class _KnownWords:
    """Token ids of words, found by the words' 64-bit hashes: for many words at once, without a Python object for each.

    A word's slot is given by the first bits of its hash, or is the next free one after that.
    """

    def __init__(self, dtype: np.dtype):
        self.pool = np.zeros(1, dtype=dtype)
        self.hashes, self.first, self.n = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self._resize(16)

    def __len__(self) -> int:
        return len(self.hashes)

    def _resize(self, bits: int) -> None:
        self.shift, self.slots = np.uint64(64 - bits), np.full((1 << bits) + 1, -1, np.int32)
        self._place(np.arange(len(self.hashes)))

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift).astype(np.int64)

    def _place(self, words: np.ndarray) -> None:
        at = self._slot(self.hashes[words])
        while len(words):
            free = self.slots[at] < 0
            self.slots[at[free]] = words[free]
            left = self.slots[at] != words  # taken, or lost to another word just now
            words, at = words[left], (at[left] + 1) % len(self.slots)

    def add(self, hashes: np.ndarray, ids: list[bytes]) -> None:
        new = np.frombuffer(b"".join(ids), dtype=self.pool.dtype)
        n = np.fromiter(map(len, ids), np.int64, len(ids)) // self.pool.itemsize
        words = np.arange(len(self), len(self) + len(hashes))
        self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(n) - n])
        self.pool, self.n = np.concatenate([self.pool, new]), np.concatenate([self.n, n])
        self.hashes = np.concatenate([self.hashes, hashes])
        if 4 * len(self) > len(self.slots):
            self._resize((8 * len(self)).bit_length())
        else:
            self._place(words)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        at = self._slot(hashes)
        out = self.slots[at]
        if not len(self):
            return out
        left = np.flatnonzero((out >= 0) & (self.hashes[out] != hashes))
        at = at[left]
        while len(left):
            at = (at + 1) % len(self.slots)
            out[left] = found = self.slots[at]
            other = (found >= 0) & (self.hashes[found] != hashes[left])
            left, at = left[other], at[other]
        return out


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it can be printed, else one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
    return {b: 256 + i for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


class Encoder:
    """Token ids of texts, ended by ``end_id``.

    With ``by_word``, each distinct word is encoded once and remembered. That
    gives the same ids only for vocabularies that drop white space. Where the
    vocabulary also ignores the case of A-Z, or parts a word from the marks
    after it, words that differ in these only are encoded once. Added tokens
    are matched with their case, so texts that spell one keep theirs.
    """

    def __init__(self, vocabulary: str, end_id: int, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.width = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        self.dtype = np.dtype(f"<u{self.width}")
        self.end_id = end_id
        self.by_word = by_word
        self.forget()
        self.added = [x.content.encode().lower() for x in self.tokenizer.get_added_tokens_decoder().values()]
        letters = "abcdefghijklmnopqrstuvwxyz"
        lower, upper = self._each([letters]), self._each([letters.upper()])
        self.ignores_case = lower == upper
        marks = [",", ".", "$$$", "?!", "'", ".)"]
        self.parts_marks = self._each(["word" + m for m in marks]) == [self._each(["word"])[0] + m for m in self._each(marks)]
        # Where the model gets whole words in byte letters, those of Latin letters are sent there directly.
        tried = [letters, "\u00e0\u00e9\u00ee\u00f6\u00fc\u00df\u00f1", "\u00c9tude"]
        self.latin = self.ignores_case and list(map(self._model_ids, tried)) == self._each(tried)

    def forget(self) -> None:
        """Drop all remembered words."""
        self.known, self.stems = _KnownWords(self.dtype), {}

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.width == 2 else "I", ids).tobytes()

    def _model_ids(self, word: str) -> bytes:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return self._packed([t.id for t in self.tokenizer.model.tokenize(word)])

    def _each(self, texts: list[str]) -> list[bytes]:
        return [self._packed(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        if len(self.stems) > _STEMS:
            self.stems = {}
        parts = [p.groups() if self.parts_marks and (p := _MARKED.fullmatch(w)) else (w, "") for w in words]
        new = {x for part in parts for x in part} - self.stems.keys()
        latin = [w for w in new if self.latin and _LATIN.fullmatch(w)]
        self.stems.update(zip(latin, map(self._model_ids, latin)))
        others = list(new.difference(latin))
        self.stems.update(zip(others, self._each(others)))
        return [self.stems[stem] + self.stems[marks] for stem, marks in parts]

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the number of ids of each."""
        if not texts:
            return np.empty(0, self.dtype), np.empty(0, np.int64)
        if not self.by_word:
            ids = [np.frombuffer(x + self._packed([self.end_id]), self.dtype) for x in self._each([(t or b"").decode() for t in texts])]
            return np.concatenate(ids), np.array([len(x) for x in ids], np.int64)
        if len(self.known) > _REMEMBERED:
            self.forget()
        text = b"\n".join([t or b"" for t in texts])
        lower = text.lower()
        if self.ignores_case and not any(x in lower for x in self.added):
            text = lower
        starts, ends, hashes = word_spans(text, _CASED)
        words = self.known.find(hashes)
        unknown = np.flatnonzero(words < 0)
        if len(unknown):
            new, at = np.unique(hashes[unknown], return_index=True)
            at = unknown[at]
            spans = zip(starts[at].tolist(), ends[at].tolist())
            self.known.add(new, self._word_ids([text[s:e].decode() for s, e in spans]))
            words[unknown] = self.known.find(hashes[unknown])
        first, n = self.known.first[words], self.known.n[words]
        # A place for each text's end, after its words.
        words_before = np.searchsorted(starts, np.cumsum([len(t or b"") + 1 for t in texts]))
        first, n = np.insert(first, words_before, 0), np.insert(n, words_before, 1)
        after = np.cumsum(n)
        ids = self.known.pool[np.arange(after[-1]) + np.repeat(first - after + n, n)]
        end_at = after[words_before + np.arange(len(texts))] - 1
        ids[end_at] = self.end_id
        return ids, np.diff(end_at, prepend=-1)


class MinimalPerfectHash:
    """Maps n distinct 64-bit keys to 0..n-1.

    Each level gives every key left a random place; those alone in theirs are
    settled, the others go on to the next level. A key's number is the count
    of settled places before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = np.cumsum(np.concatenate([[0], *levels]).astype(np.int64))
        self.starts = np.cumsum([0, *(len(x) for x in levels)])

    @classmethod
    def build(cls, keys: np.ndarray) -> MinimalPerfectHash:
        levels = []
        while len(keys):
            if len(levels) == 100:
                raise ValueError("two keys have the same 64-bit hash")
            at = cls._places(keys, len(levels), max(8, 3 * len(keys) // 2))
            alone = np.bincount(at, minlength=max(8, 3 * len(keys) // 2)) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; an unknown key gets -1 or any number."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, alone in enumerate(self.levels):
            at = self._places(keys[left], level, len(alone))
            hit = alone[at]
            out[left[hit]] = self.ranks[self.starts[level] + at[hit]]
            left = left[~hit]
        return out


@dataclass(frozen=True)
class TokenStore:
    """A written folder of token files."""

    path: str
    width: int
    parts: int

    def _keyed(self, rows: DataFrame) -> DataFrame:
        """Add the hash of each (doc_id, copy), its fingerprint and its index part."""
        return (rows.withColumn("key", F.xxhash64("doc_id", "copy"))
                .withColumn("print", F.shiftrightunsigned(F.xxhash64("copy", "doc_id"), 32))
                .withColumn("part", F.pmod("key", F.lit(self.parts)).cast("int")))

    def _index_path(self, part: int) -> str:
        return f"{self.path}/index/{part:06d}.npz"

    def write_index(self, places: DataFrame) -> None:
        """Write one index file for each part of the keys."""

        def build(rows: pd.DataFrame) -> pd.DataFrame:
            keys = rows["key"].to_numpy().view(np.uint64)
            index = MinimalPerfectHash.build(keys)
            order = np.argsort(index.find(keys))
            out = io.BytesIO()
            np.savez(out, levels=np.packbits(np.concatenate(index.levels)), sizes=[len(x) for x in index.levels],
                     **{c: rows[c].to_numpy()[order] for c in ("print", "shard", "first", "n_tokens")})
            part = int(rows["part"].iloc[0])
            _write(self._index_path(part), out.getvalue())
            return pd.DataFrame({"part": [part], "n": [len(rows)]})

        self._keyed(places).groupBy("part").applyInPandas(build, "part int, n long").agg(F.sum("n")).collect()

    def find(self, keys: DataFrame) -> DataFrame:
        """(doc_id, copy, shard, first, n_tokens) for the keys (doc_id, copy) that the store holds."""

        def look_up(rows: pd.DataFrame) -> pd.DataFrame:
            store, name = fs.FileSystem.from_uri(self._index_path(int(rows["part"].iloc[0])))
            if store.get_file_info(name).type == fs.FileType.NotFound:
                return pd.DataFrame({c: [] for c in ("doc_id", "copy", "shard", "first", "n_tokens")})
            with store.open_input_stream(name) as file:
                held = dict(np.load(io.BytesIO(file.read())))
            bits = np.unpackbits(held["levels"])[:held["sizes"].sum()].astype(bool)
            index = MinimalPerfectHash(np.split(bits, np.cumsum(held["sizes"])[:-1]))
            slot = index.find(rows["key"].to_numpy().view(np.uint64))
            known = (slot >= 0) & (held["print"][slot] == rows["print"].to_numpy())
            out = rows.loc[known, ["doc_id", "copy"]]
            return out.assign(**{c: held[c][slot[known]] for c in ("shard", "first", "n_tokens")})

        return self._keyed(keys.select("doc_id", "copy")).groupBy("part").applyInPandas(look_up, _PLACES)

    def read(self, keys: DataFrame) -> DataFrame:
        """(doc_id, copy, start, n_tokens, ids) for keys; ``ids`` as 4 little-endian bytes each.

        ``start`` counts the ids of all documents before this one.
        """
        schema = f"{_PLACES}, ids binary"

        def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, file = None, None
            for batch in batches:
                out = []
                for s, first, n in zip(*(batch.column(c).to_pylist() for c in ("shard", "first", "n_tokens"))):
                    if s != shard:
                        store, name = fs.FileSystem.from_uri(f"{self.path}/ids/{s:06d}.bin")
                        shard, file = s, store.open_input_file(name)
                    file.seek(first * self.width)
                    ids = np.frombuffer(file.read(n * self.width), dtype=f"<u{self.width}")
                    out.append(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())],
                                                 [*batch.schema.names, "ids"])

        places = self.find(keys).repartition("shard").sortWithinPartitions("shard", "first")
        shards = keys.sparkSession.read.parquet(f"{self.path}/shards")
        return (places.mapInArrow(payloads, schema).join(shards.select("shard", "before"), "shard")
                .select("doc_id", "copy", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids"))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, by_word: bool = False) -> TokenStore:
    """Encode every text of ``docs`` (``doc_id``, ``text``) into a new store at ``path``.

    ``vocabulary`` is the JSON text of a tokenizer; special tokens are not
    added, and ``end_id`` ends each document. NULL and empty texts hold the
    end only. Rows with a NULL ``doc_id`` come first. Rows that share a
    ``doc_id`` are all written, and told apart by ``copy``, from 0.
    """
    spark = docs.sparkSession
    end_width = Encoder(vocabulary, end_id, by_word).width
    shared = spark.sparkContext.broadcast(vocabulary)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for folder in ("ids", "index"):
        store, name = fs.FileSystem.from_uri(f"{path}/{folder}")
        store.create_dir(name)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        store, name = fs.FileSystem.from_uri(f"{path}/ids/{shard:06d}.bin")
        first, last, started, copy = 0, None, False, 0
        with (shared_encoder(shared.value, end_id, by_word) as encoder,
              store.open_output_stream(part := f"{name}.{uuid.uuid4().hex}") as out):
            for batch in batches:
                for some in slices(batch):
                    ids, counts = encoder.encode(texts_of(some))
                    out.write(ids.tobytes())
                    copies = []
                    for doc_id in some.column("doc_id").to_pylist():
                        copy = copy + 1 if started and doc_id == last else 0
                        last, started = doc_id, True
                        copies.append(copy)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("doc_id"), pa.array(copies, pa.int32()), pa.array([shard] * len(some), pa.int32()),
                         pa.array(first + np.cumsum(counts) - counts), pa.array(counts)],
                        ["doc_id", "copy", "shard", "first", "n_tokens"])
                    first += len(ids)
        store.move(part, name)

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    places = stored(ordered.mapInArrow(encode, _PLACES), "token-places")
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    (places.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
     .withColumn("before", F.coalesce(before, F.lit(0))).write.parquet(f"{path}/shards"))
    written = TokenStore(path, end_width, parts)
    written.write_index(places)
    return written


_ENCODERS: dict[tuple, Encoder] = {}


@contextmanager
def shared_encoder(vocabulary: str, end_id: int, by_word: bool) -> Iterator[Encoder]:
    """This process's encoder for one task.

    The tokenizer stays for later tasks. The words learned go with the task,
    since the process may live on for long without encoding anything.
    """
    key = (hash(vocabulary), end_id, by_word)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(vocabulary, end_id, by_word)
    try:
        yield _ENCODERS[key]
    finally:
        _ENCODERS[key].forget()
        pa.default_memory_pool().release_unused()


def document_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, copy): the keys under which a store of these documents holds them."""
    counts = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.count(F.lit(1)).cast("int").alias("n"))
    return counts.select("doc_id", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy"))


def encoded_documents(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Write ``docs`` to a new store, and return (doc_id, start, n_tokens, ids_crc32, copy) as read back from it."""
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as text:
        store = write_token_files(docs, work_dir(docs.sparkSession, "token-files"), text.read(), end_id=2, by_word=True)
    return store.read(document_keys(docs)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's ids lie in the token files, and a checksum of the ids found there."""
    return encoded_documents(documents(spark, data_dir))
