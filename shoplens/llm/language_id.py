"""Name the language of a text with a bidirectional gated recurrent network over its bytes.

Texts are read in segments of ``SEGMENT`` bytes, forwards and backwards. Both
states at a byte give a probability for each language there, and a document's
probabilities are the mean over all its bytes. The network is small enough to
be trained in numpy by backpropagation through time, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.samples import labelled_sample
from shoplens.llm.words import crc32_of, documents, texts_of

# The labelled sample: texts, and characters of each.
SAMPLE, CHARACTERS = 6_000, 600

SEGMENT, UNITS = 48, 8

# Segments read at a time.
_AT_ONCE = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.tanh(x * np.float32(0.5), out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


class ByteTagger:
    """A bidirectional GRU that labels every byte with a language."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.languages = languages
        self.weights = {"out": draw(2 * UNITS, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for way in "fb":
            self.weights |= {way + "in": draw(256, 3 * UNITS), way + "state": draw(UNITS, 3 * UNITS)}

    def _read(self, x: np.ndarray, way: str, steps: list | None = None) -> np.ndarray:
        """States after each byte of x (segment bytes, segments); ``steps`` gets what training needs."""
        gates = lambda name: [np.ascontiguousarray(w) for w in np.split(self.weights[way + name], 3, axis=1)]
        (in_u, in_r, in_n), (of_u, of_r, of_n) = gates("in"), gates("state")
        state, h = np.empty((*x.shape, UNITS), np.float32), np.zeros((x.shape[1], UNITS), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            byte = x[t].astype(np.intp)
            update = _sigmoid(in_u.take(byte, axis=0) + h @ of_u)
            reset = _sigmoid(in_r.take(byte, axis=0) + h @ of_r)
            pre = h @ of_n
            new = np.tanh(in_n.take(byte, axis=0) + reset * pre)
            if steps is not None:
                steps.append((t, h, update, reset, pre, new))
            h = new + update * (h - new)
            state[t] = h
        return state

    def _chances(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """A probability for each language at each byte: (languages, segment bytes, segments)."""
        out, flat = self.weights["out"], (-1, UNITS)
        x = out[:UNITS].T @ forward.reshape(flat).T + out[UNITS:].T @ backward.reshape(flat).T
        x += self.weights["bias"][:, None]
        x -= x.max(axis=0)
        np.exp(x, out=x)
        x /= x.sum(axis=0)
        return x.reshape(-1, *forward.shape[:2])

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean cross-entropy over all bytes, and its gradients, by backpropagation through time."""
        steps = {"f": [], "b": []}
        state = {way: self._read(x, way, steps[way]) for way in "fb"}
        chances = np.moveaxis(self._chances(state["f"], state["b"]), 0, 2)
        n, own = x.size, (slice(None), np.arange(x.shape[1]), labels)
        loss = -float(np.log(chances[own] + 1e-12).mean())
        error = chances / n
        error[own] -= np.float32(1 / n)
        both = np.concatenate([state["f"], state["b"]], axis=2)
        slopes = {"out": np.tensordot(both, error, axes=([0, 1], [0, 1])), "bias": error.sum(axis=(0, 1))}
        for way, part in (("f", slice(None, UNITS)), ("b", slice(UNITS, None))):
            into, recurrent = error @ self.weights["out"][part].T, self.weights[way + "state"]
            d_in, d_state = np.zeros((256, 3 * UNITS), np.float32), np.zeros_like(recurrent)
            carried = np.zeros((x.shape[1], UNITS), np.float32)
            for t, before, update, reset, pre, new in reversed(steps[way]):
                d = into[t] + carried
                d_new = d * (1 - update) * (1 - new * new)
                d_update = d * (before - new) * update * (1 - update)
                d_reset = d_new * pre * reset * (1 - reset)
                d_a = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_b = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                np.add.at(d_in, x[t], d_a)
                d_state += before.T @ d_b
                carried = d * update + d_b @ recurrent.T
            slopes |= {way + "in": d_in, way + "state": d_state}
        return loss, slopes

    def train(self, texts: list[bytes], labels: np.ndarray, rounds: int = 250, batch: int = 256, seed: int = 7) -> None:
        """Adam on random segments, every language as often."""
        rng = np.random.default_rng(seed)
        segments, owner = _segments(texts)
        by_label = [np.flatnonzero(labels[owner] == k) for k in range(len(self.languages))]
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for i in range(1, rounds + 1):
            chosen = np.concatenate([rng.choice(own, -(-batch // len(by_label))) for own in by_label])
            _, slopes = self.gradients(segments[:, chosen], labels[owner[chosen]])
            rate = 0.02 * (1 - i / (rounds + 1))
            for k, slope in slopes.items():
                mean, square = moments[k]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                self.weights[k] -= (rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)).astype(np.float32)

    def classify(self, texts: list[bytes]) -> np.ndarray:
        """The mean probability of each language over each text's bytes; equal ones for an empty text."""
        total = np.zeros((len(texts), len(self.languages)))
        segments, owner = _segments(texts)
        for start in range(0, len(owner), _AT_ONCE):
            x = segments[:, start:start + _AT_ONCE]
            chances = self._chances(self._read(x, "f"), self._read(x, "b"))
            chances *= x != 0
            np.add.at(total, owner[start:start + _AT_ONCE], chances.sum(axis=1).T)
        return (total + 1e-9) / (total + 1e-9).sum(axis=1, keepdims=True)


def _segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into segments (bytes, segments), the last of each filled up with zeros, and their owners."""
    counts = [-(-len(t) // SEGMENT) for t in texts]
    filled = b"".join(t.ljust(n * SEGMENT, b"\0") for t, n in zip(texts, counts))
    segments = np.frombuffer(filled, dtype=np.uint8).reshape(-1, SEGMENT).T
    return np.ascontiguousarray(segments), np.repeat(np.arange(len(texts)), counts)


def train(sample: list[tuple[str, str]]) -> ByteTagger | None:
    """Learn from (text, language) pairs; None without any text."""
    sample = [(t.encode(), label) for t, label in sample if t]
    if not sample:
        return None
    languages = sorted({label for _, label in sample})
    model = ByteTagger(languages)
    model.train([t for t, _ in sample], np.array([languages.index(label) for _, label in sample]))
    return model


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs``.

    Learns from ``text`` and ``lang`` of rows for which ``held_out`` is false
    or NULL. ``score`` is the predicted language's mean probability. Texts
    that are NULL or hold no letter are ``und`` with a score of 0, as all
    texts are when there is nothing to learn from.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    model = train(labelled_sample(docs, docs.filter(~held_out).select("doc_id", F.col("lang").alias("label")),
                                  SAMPLE, CHARACTERS))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                texts = [t or b"" for t in texts_of(some)]
                letters = np.array(some.column("letters").to_pylist(), dtype=bool)
                if shared.value is None:
                    names, scores = ["und"] * len(texts), np.zeros(len(texts))
                else:
                    chances = shared.value.classify(texts)
                    names = [shared.value.languages[k] if ok else "und" for k, ok in zip(chances.argmax(axis=1), letters)]
                    scores = np.where(letters, chances.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("held_out"), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "held_out", "lang_pred", "score"])

    letters = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text",
                       letters.alias("letters"))
    return rows.mapInArrow(name, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return identify(documents(spark, data_dir), crc32_of("doc_id") % 3 == 1)
