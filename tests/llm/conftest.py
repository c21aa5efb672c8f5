import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def sentence(rng: random.Random, words: int) -> str:
    """Made-up words from syllables, so that equal sentences don't arise by chance."""
    syllables = "ka lo mi ter san ve ru pol den ist or an the".split()
    made = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def text(seed: int, sentences: int = 8) -> str:
    rng = random.Random(seed)
    return "\n".join(sentence(rng, rng.randint(6, 14)) for _ in range(sentences))


SCHEMA = "doc_id bigint, text string, source string, score string, length int, frequent string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls in every column, empty, blank and very long texts, repeated rows, columns named like results."""
    rows = [
        (None, None, None, None, None, None),
        (None, text(1), "a", "x", 1, "f"),
        (None, text(1), "a", "x", 1, "f"),
        (1, None, "a", "x", 1, "f"),
        (2, "", "a", "x", 1, "f"),
        (3, " \n\t ", None, "x", 1, "f"),
        (4, "word " * 60_000, "a", "x", 1, "f"),
        (5, text(5), "b", "x", 1, "f"),
        (5, text(5), "b", "x", 1, "f"),
        (5, text(6), "b", "x", 1, "f"),
        (7, "a\x00b    \U0001f600 İ İ <|endoftext|> ▁x  y ", "b", "x", 1, "f"),
        (8, text(5), "b", "x", 1, "f"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
