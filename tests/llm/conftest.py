"""Documents with odd rows, made up for the tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very short, very long, beyond ASCII, repeated."""
    long = " ".join(f"word{i % 977} and{i % 13}" for i in range(30_000))
    return [None, "", " \n\t ", "One.", "Été à Noël, naïve café!", long, "same text here again", "same text here again", "𝒳😀 日本語 ok", "1234 5678"]


@pytest.fixture()
def make_docs(spark):
    def make(texts, langs=None, first_id=1):
        rows = [(first_id + i, t, langs[i] if langs else None, "s", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture()
def odd_docs(spark, odd_texts):
    """The odd texts, with a null doc_id, a repeated row, and columns named like those that operators add."""
    rows = [(i, t, None, None, 7, "own", "own", 5) for i, t in enumerate(odd_texts)]
    rows += [(None, "no id", "en", "s", None, "own", None, 1), rows[3]]
    return spark.createDataFrame(rows, SCHEMA + ", found string, spans string, length long")


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
