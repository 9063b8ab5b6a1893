"""Tell good text from bad by how well it compresses with examples of either.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text is compressed with both: the one that knows its kind of language
makes it smaller. The difference of the two sizes, over their sum, and the
sizes over the text's length are calibrated to a probability by a logistic
regression on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.samples import labelled_sample
from shoplens.llm.words import crc32_of, documents, texts_of

# The labelled sample: texts, and characters of each. Bytes of a dictionary.
SAMPLE, CHARACTERS, DICTIONARY = 8_000, 6_000, 1 << 15

# Texts are compressed in pieces, so that the dictionary matters throughout a long one.
PIECE = 2048


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE] for i in range(0, len(text), PIECE)] or [b""]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; raw text where there is too little to train on."""
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY:] or b"\0" * 8


class CompressionClassifier:
    """Two dictionaries and the weights that turn compressed sizes into a probability."""

    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries = (good, bad)
        self.weights = self.mean = self.scale = None
        self._open()

    def _open(self) -> None:
        self._compressors = []
        for data in self.dictionaries:
            own = zstandard.ZstdCompressionDict(data)
            own.precompute_compress(level=3)
            self._compressors.append(zstandard.ZstdCompressor(
                dict_data=own, write_content_size=False, write_checksum=False, write_dict_id=False))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def measures(self, text: bytes | None) -> list[float]:
        pieces = _pieces(text or b"")
        frame = 5 * len(pieces)  # what zstandard adds to any piece
        good, bad = (max(1, sum(len(c.compress(p)) for p in pieces) - frame) for c in self._compressors)
        n = max(1, len(text or b""))
        difference, size, length = (bad - good) / (bad + good), min(good, bad) / n, float(np.log(n))
        return [difference, size, length, difference ** 2, size ** 2, difference * size, difference * length,
                size * length, n ** -0.5]

    def calibrate(self, texts: list[bytes], labels: np.ndarray, ridge: float = 0.3) -> None:
        """Fit the weights by Newton's method."""
        rows = np.array([self.measures(t) for t in texts], dtype=float).reshape(len(texts), -1)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
        rows = np.column_stack([(rows - self.mean) / self.scale, np.ones(len(rows))])
        weights = np.zeros(rows.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-rows @ weights))
            slope = rows.T @ (p - labels) + ridge * weights
            weights -= np.linalg.solve((rows.T * (p * (1 - p))) @ rows + ridge * np.eye(len(weights)), slope)
        self.weights = weights

    def score(self, text: bytes | None) -> float:
        row = (np.array(self.measures(text)) - self.mean) / self.scale
        return float(1 / (1 + np.exp(-np.clip(row @ self.weights[:-1] + self.weights[-1], -500, 500))))


def train(sample: list[tuple[str, int]]) -> CompressionClassifier | None:
    """Learn from (text, 0 or 1) pairs; None unless both labels occur at least twice."""
    parts = {(label, half): [t.encode() for t, y in sample if y == label][half::2] for label in (0, 1) for half in (0, 1)}
    if not all(parts.values()):
        return None
    model = CompressionClassifier(_dictionary(parts[1, 0]), _dictionary(parts[0, 0]))
    texts = parts[1, 1] + parts[0, 1]
    model.calibrate(texts, np.repeat([1.0, 0.0], [len(parts[1, 1]), len(parts[0, 1])]))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, least: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``; only ids for which ``held_out``
    (a column of ``doc_id``) is false are learned from. ``predicted`` is 1
    from a score of ``least``. NULL and empty texts are scored as texts of
    no length. Without labels of both kinds every score is 0.5.
    """
    known = labels.filter(~held_out & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    model = train(labelled_sample(docs, known.distinct(), SAMPLE, CHARACTERS))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t) if shared.value else 0.5 for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"),
                                              pa.array(scores, pa.float64())], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return (rows.mapInArrow(judge, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= least).cast("int")))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return score_quality(documents(spark, data_dir), labels, crc32_of("doc_id") % 5 == 0)
