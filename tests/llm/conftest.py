"""Small document tables for the text operators."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from {doc_id: text} or (doc_id, text) pairs, plus a column that clashes with results."""

    def make(texts):
        pairs = list(texts.items()) if isinstance(texts, dict) else list(texts)
        rows = [(i, t, None, None, None if t is None else len(t), "x") for i, t in pairs]
        return spark.createDataFrame(
            rows, DOCS + ", component_id string").withColumnRenamed("n_chars", "length")

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


#: Made up for the tests: texts that trip splitting, decoding and counting.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A b", "don't  STOP 'll 42nd", "naïve café Ünï İstanbul ΣΑΣ",
    "tab\tand hard space line\x1cgap\x00nul", "汉字没有空格的一段文字", "é ́x", "🙂🙃 emoji",
    "<|endoftext|> <|startoftext|>", "x" * 5000, "word " * 3000, "  two  spaces \n end ", "ß ẞ ﬁ ½ Ⅷ ²",
]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    return ODD_TEXTS
