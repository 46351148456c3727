"""Small documents, made up for the tests, with the odd rows every operator must take."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string, score string"
LONG = " ".join(f"word{i % 977} thing{i * 7 % 1013}" for i in range(30_000))
ODD_TEXTS = [None, "", " \n\t ", "one", "Two  words\n\nand <|endoftext|> more ", "same text here", "same text here", "café 漢字 \U0001f44d　x", LONG]


@pytest.fixture
def odd_docs(spark):
    """Null and repeated ids, null, blank, repeated and very long texts, and columns named like results."""
    rows = [(i if i != 3 else None, text, None if i % 2 else "en", None, None, "x", "y") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
