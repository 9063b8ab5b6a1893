"""Words, word shingles and the text tables, shared by the operators of this package.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``; only A-Z
are lower-cased. Words are handled as 64-bit hashes in numpy arrays, so a
task never builds a Python object for each word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import work_dir

WHITE = r"[\x20\x09-\x0D]+"
"""White space between words, as a pattern for Spark's regular expressions."""

# Odd multiplier of the polynomial hash, and the longest stretch of text hashed at once.
_BASE = 0x9E3779B97F4A7C15
_STRETCH = 1 << 20
# Bytes of text that are taken out of a batch at a time.
_SLICE = 1 << 21
_GAP = re.compile(rb"[\x20\x09-\x0D]")
LINE_ENDS = b"\n\x0b\x0c\r"
SPACES = b" \t" + LINE_ENDS


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Tables:
    """Powers of the base and of its inverse, as long as the longest stretch seen."""

    size = 0
    up: np.ndarray
    down: np.ndarray

    @classmethod
    def grow(cls, n: int) -> None:
        if n > cls.size:
            cls.size = max(n, 1 << 16)
            cls.up, cls.down = _powers(_BASE, cls.size), _powers(pow(_BASE, -1, 1 << 64), cls.size)


def byte_codes(gaps: bytes = SPACES, ignore_case: bool = True) -> np.ndarray:
    """What each byte adds to a word's hash; 0 for the bytes between words, which must include the white space."""
    codes = np.arange(1, 257, dtype=np.uint64)
    if ignore_case:
        codes[65:91] += np.uint64(32)
    codes[list(gaps)] = 0
    return codes


_CODES = byte_codes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stretches(text: bytes) -> Iterator[tuple[int, bytes]]:
    """The text in pieces of about ``_STRETCH`` bytes, cut at white space, with the place of each."""
    start = 0
    while len(text) - start > _STRETCH and (gap := _GAP.search(text, start + _STRETCH)):
        yield start, text[start:gap.start()]
        start = gap.end()
    yield start, text[start:] if start else text


def _hash_stretch(text: bytes, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = codes[np.frombuffer(text, dtype=np.uint8)]
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = codes != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    _Tables.grow(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _Tables.up[:len(codes)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * _Tables.down[starts])


def word_spans(text: bytes, codes: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word in text order; equal words have equal hashes."""
    found = [(at + s, at + e, h) for at, x in _stretches(text) for s, e, h in [_hash_stretch(x, codes)]]
    return found[0] if len(found) == 1 else tuple(np.concatenate(x) for x in zip(*found))


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word, in text order; equal words have equal hashes."""
    return word_spans(text)[2] if text else np.empty(0, dtype=np.uint64)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash for every run of ``k`` words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    width = min(k, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[bytes | None]:
    """A text column as UTF-8 bytes."""
    return batch.column(name).cast(pa.large_binary()).to_pylist()


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``_SLICE`` bytes of text; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE, prepend=0))
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared work folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc32_of(column: str) -> Column:
    """The unsigned CRC-32 of a column's text form, which assigns documents to folds."""
    return F.crc32(F.col(column).cast("string"))
