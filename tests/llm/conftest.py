from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Texts made up for the tests: empty, blank, very long, repeated, and with signs of several scripts.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "Two words",
    "the quick brown fox jumps over the lazy dog",
    "the quick brown fox jumps over the lazy dog",
    "naïve café – 北京 12½ 😀 it's we'll",
    "x" * 5000,
    "one two three " * 4000,
    "!!! ??? ...",
    "\x00\x1c  odd spaces",
]


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table with columns whose names the operators use themselves."""

    def make(texts, langs=None, first=0):
        langs = langs or [None] * len(texts)
        rows = [(first + i, t, x, None if i % 3 == 0 else "src", None) for i, (t, x) in enumerate(zip(texts, langs))]
        docs = spark.createDataFrame(rows, DOCUMENTS)
        clashing = ("id", "row", "label", "score", "fingerprint", "token_ids", "statistics", "words", "n_tokens")
        return docs.selectExpr("*", *[f"'own' as {c}" for c in clashing])

    return make


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(ODD_TEXTS)


@pytest.fixture(scope="session")
def no_documents(documents, spark):
    return documents(["x"]).where("doc_id < 0")
