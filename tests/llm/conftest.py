"""Small tables for the text operators; every text here is made up for the tests."""

import os

import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "One short line.", "x" * 50_000, "word " * 20_000, "é" * 30 + "\n" + "É" * 30,
             "twice the same text", "twice the same text", "tabs\tand\r\nreturns   and 字 and \U0001f600"]


@pytest.fixture(scope="session")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a table of documents from texts, with columns whose names the operators also use."""

    def make(texts, ids=None, source="s"):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, text, "en", source, len(text or ""), "a", "b", 1.5) for i, text in zip(ids, texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars int, row string, id string, length double")

    return make


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Nulls, empty, long and repeated texts, a repeated row and one without an id."""
    return documents([*ODD_TEXTS, "no id", ODD_TEXTS[4]], [*range(len(ODD_TEXTS)), None, 4])
