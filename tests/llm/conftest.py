"""Small made-up documents with the odd rows that real collections hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    """Made-up prose: lines of ten words."""
    rng = random.Random(seed)
    drawn = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)]
    return "\n".join(" ".join(drawn[i : i + 10]) for i in range(0, words, 10))


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and very long texts, equal texts, a repeated row and null fields."""
    long = prose(1, 30_000)
    return [
        (1, None, None, None, None),
        (2, "", "en", "s", 0),
        (3, " \n\t ", "en", "s", 4),
        (4, "one", "en", "s", 3),
        (5, long, "en", "s", len(long)),
        (6, "a" * 200_000, "en", "s", 200_000),
        (7, "1." * 20_000 + "@" * 500, None, "s", None),
        (8, prose(2, 60), "en", "s", None),
        (9, prose(2, 60), "en", "s", None),
        (9, prose(2, 60), "en", "s", None),
        (None, prose(3, 60), "en", None, None),
        (10, "\U0001f600 token = 'abcdef0123456789abcdef0123' é", "en", "s", None),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
