import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and repeated rows, ties, a very long text and a clashing column."""
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words, "en", "a"), (2, words.upper(), "en", "a"), (3, words + " more", "en", "b"), (4, None, None, None),
            (5, "", "en", "b"), (6, " \t\n", "de", "b"), (7, "one two", "de", None), (8, "ONE two", "de", None),
            (8, "ONE two", "de", None), (None, "no id here", "en", "a"), (9, "x" * 300_000, "en", "c"),
            (10, "long text " * 20_000, "en", "c"), (11, "é ß 你好 word", None, "a")]
    return spark.createDataFrame([(*r, "clash") for r in rows],
                                 "doc_id long, text string, lang string, source string, id string")
