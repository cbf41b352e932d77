from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Texts made up for the tests: nulls, blanks, repeats, odd separators and one long text.
TEXTS = [
    None, "", " \t\n", "One", "one two", "The cat sat on the mat.\nThe cat sat on the mat.\n\nA  dog ran | away #1",
    "The cat sat on the mat.\nThe cat sat on the mat.\n\nA  dog ran | away #1", "a b c a b c a b c", "x\x00y \x1c z <|endoftext|>",
    "Straße ñandú été 12% \r\n & more", " ".join(f"w{i % 700}" for i in range(6000)),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents with an extra column and repeated rows; the source of some is null."""
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part string")
