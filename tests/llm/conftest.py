"""Small made-up documents for the corpus operators."""

import os

import pytest

ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "The cat sat on the mat. The cat sat on the mat.", "a  b   c \n\n  d\t\te ",
    "naïve café — 北京 🙂 don't we'll 123,456", "<|endoftext|> inside <|endoftext|>", "x" * 3000, "ab " * 4000,
    "Line one here\nLine one here\n \nLine two # * $", "İstanbul ǅ\u0085next word\x1cend",
]


@pytest.fixture(scope="session")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, repeated rows and keys, and columns whose names operators also use."""
    rows = [(i, text, "en", None, i, "x") for i, text in enumerate(ODD_TEXTS)]
    rows += [(5, ODD_TEXTS[5], "en", None, 5, "x"), (5, "another text under the same id", None, None, None, None),
             (None, "no id here", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int, ids string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")
