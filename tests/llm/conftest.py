"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

#: Arrow functions run in other Python processes, which must find the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, band long, n long, spans string"


def prose(rng: np.random.Generator, n: int, words: int = 300) -> str:
    """Invented words."""
    return " ".join(f"w{x}" for x in rng.integers(words, size=n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = np.random.default_rng(1)
    base = [prose(rng, int(n)) for n in rng.integers(20, 150, 30)]
    texts = [None, "", " \n\t ", "one", "one", "Two Words", "two words", "x" * 30_000, "a b " * 4000, "héé ö " * 40, *base, *base[:8]]
    for t in base[:12]:
        w = t.split()
        w[len(w) // 2] = "changed"
        texts += [" ".join(w), "Before. " + t.upper(), t[: len(t) * 9 // 10]]
    return [(i * 3, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, i, 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
