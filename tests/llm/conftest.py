"""Rows for the tests of this folder."""

from __future__ import annotations

import pytest

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table from texts, or from (doc_id, text, lang, source) rows."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1]) if r[1] is not None else None) for r in rows], DOCUMENT_COLUMNS)

    return make
