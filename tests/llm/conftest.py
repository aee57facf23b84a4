"""Small documents for the corpus operators. All texts are made up for these tests."""

from __future__ import annotations

import pytest

WORDS = "river stone lamp garden winter copper field morning letter bridge orange silent paper window forest cloud".split()


def prose(seed: int, n: int = 60) -> str:
    """Invented prose of `n` words that differs for every seed."""
    state, words = seed * 7919 + 17, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % 2**31
        words.append(WORDS[state >> 16 & 15] + "aeiou"[(state >> 8) % 5])
    return " ".join(words)


ODD_ROWS = [
    (0, prose(0), "x"),
    (0, prose(0), "x"),  # the same row twice
    (1, None, "x"),
    (2, "", None),
    (3, " \t\n ", "x"),
    (None, prose(4), "x"),
    (5, "one", "x"),
    (6, " ".join(prose(i, 1000) for i in range(60)), "x"),
    (7, "naïve Ünïcödé 東京 \U0001f600 \x00 end", "x"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with NULLs, empty and long texts and repeats; the other columns' names are ones that operators use inside."""
    rows = [(*r, i) for i, r in enumerate(ODD_ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, measures string, fingerprint int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
