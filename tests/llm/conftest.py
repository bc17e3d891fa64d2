"""Rows and helpers for the tests of the language-model operators."""

from __future__ import annotations

import random

import pytest

#: Invented words; texts made of them are made up for the tests.
SYLLABLES = "ka lo mi ren tu sa vel dor pi nax".split()


@pytest.fixture(scope="session")
def prose():
    """Makes up a text of `n` words from a seed."""

    def write(seed: int, n: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n))

    return write


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table with a further column whose name clashes with the operators' own."""

    def table(rows: list[tuple]):
        return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, score string")

    return table
