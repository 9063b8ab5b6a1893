"""Token files: an exact round trip, keyed access and the ids of whole-text encoding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import token_files
from shoplens.llm.token_files import (Encoder, MinimalPerfectHash, document_keys, encoded_documents, shared_encoder,
                                      write_token_files)
from shoplens.session import work_dir

# Made-up texts: case, marks, runs of marks, other scripts, special tokens as text, control characters.
TEXTS = [None, "", "  \n", "Hello, World. hello", "a.b,c., ,. x.. É, é. É", "it's IT'S we'll 3.5, 10,000.", "漢字, かな. a漢, “x”.,",
         "<|endoftext|> a<|endoftext|>, b", "<|ENDOFTEXT|> A<|EndOfText|>B, <|STARTOFTEXT|>.", "é, İ. K, K, ΑΣ, ΑΣ.", "x\x00y, \x1c. z\xa0w,", "long " * 5000]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def whole_text_ids(vocabulary, text):
    return Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids + [2]


def test_word_by_word_gives_the_ids_of_whole_texts(vocabulary):
    encoder = Encoder(vocabulary, 2, by_word=True)
    for text in TEXTS:
        ids, counts = encoder.encode([text.encode() if text else text])
        assert ids.tolist() == whole_text_ids(vocabulary, text) and counts.tolist() == [len(ids)], text
    for by_word in (True, False):
        encoder = Encoder(vocabulary, 2, by_word)
        ids, counts = encoder.encode([t.encode() if t else t for t in TEXTS * 2])
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [whole_text_ids(vocabulary, t) for t in TEXTS * 2]


def test_a_process_keeps_no_words_after_a_task(vocabulary):
    with shared_encoder(vocabulary, 2, by_word=True) as encoder:
        encoder.encode([b"some words"])
        assert len(encoder.known) == 2 and encoder.stems
    assert not len(encoder.known) and not encoder.stems
    with shared_encoder(vocabulary, 2, by_word=True) as later:
        assert later is encoder


def test_round_trip_with_repeated_and_null_ids(spark, vocabulary):
    rows = [*((i, t) for i, t in enumerate(TEXTS)), (3, "again"), (3, "again"), (None, "no id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = encoded_documents(docs).collect()
    assert len(got) == len(rows)
    want = sorted((str(i), zlib.crc32(np.array(whole_text_ids(vocabulary, t), "<u4").tobytes())) for i, t in rows)
    assert sorted((str(r.doc_id), r.ids_crc32) for r in got) == want
    start = 0
    for row in sorted(got, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.copy)):
        assert row.start == start
        start += row.n_tokens


def test_unknown_keys_are_not_found(spark, vocabulary):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(300)], "doc_id long, text string")
    store = write_token_files(docs, work_dir(spark, "tokens"), vocabulary, end_id=2)
    keys = spark.range(250, 1250).selectExpr("id AS doc_id", "0 AS copy")
    assert sorted(r.doc_id for r in store.find(keys).collect()) == list(range(250, 300))
    assert store.read(document_keys(docs)).count() == 300


def test_empty_table(spark):
    assert encoded_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    assert sorted(MinimalPerfectHash.build(keys).find(keys)) == list(range(len(keys)))
    assert token_files.MinimalPerfectHash.build(keys[:0]).find(keys).tolist() == [-1] * len(keys)
