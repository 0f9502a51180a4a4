"""Small tables that the tests of the corpus operators share."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def make_documents(spark):
    """Build a document table from (doc_id, text, source) rows."""

    def make(rows):
        rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
