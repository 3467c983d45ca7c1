"""Helpers of the tests on document operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tripflow.llm.tokens import default_tokenizer_path

    return default_tokenizer_path()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: NULLs, empty texts, repeats, a NULL id, and columns named like results."""
    passage = " ".join(f"shared{k % 17} word{k % 13}" for k in range(70))
    rows = [
        (1, None, "a"), (2, "", "a"), (3, "One two  three.\nOne", None), (4, passage, "b"), (5, "x " + passage + " y", "b"), (6, passage, "b"),
        (None, "no id here", "a"), (8, "é漢字 ß " * 30, "c"), (9, "be " * 400, "c"), (10, "word", "c"), (10, "word", "c"), (11, "<|endoftext|>  a   b ", "a"),
    ]
    return spark.createDataFrame([(i, t, s, "en", 0, 0) for i, t, s in rows], "doc_id long, text string, source string, lang string, cut int, mix int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
