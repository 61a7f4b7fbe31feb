"""Made-up documents with the cases that corpora hold sooner or later."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, removed string, score string, size string, target string, source_size string, taken string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 7))) for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and blank texts, copies, near copies, shared passages, repeated rows and a long text."""
    shared, base = words(1, 70), words(2, 200)
    near = base.split(" ")
    near[50] = "changed"
    return [
        (5, base), (3, " ".join(near)), (9, base), (11, base.upper()),
        (2, words(3, 30) + "\n" + shared + "\n" + words(4, 30)), (7, words(5, 40) + " " + shared), (8, shared),
        (1, None), (4, ""), (6, " \t\n "), (10, "one"), (12, "one"), (13, "one two three"),
        (14, words(6, 20_000)), (15, "a" * 30_000), (16, "é😀 ß x " * 30), (16, "another text under the same id"),
        (5, base), (None, base), (None, "no id here"), (17, "\n".join(words(s, 9) for s in range(20, 40))),
        (18, words(7, 9) + "\n" + "\n".join(words(s, 9) for s in range(20, 40))), (19, (words(8, 5) + " ") * 60),
    ]


@pytest.fixture(scope="session")
def odd(spark):
    rows = [(i, t, "en" if i and i % 2 else None, [None, "a", "b", "c"][k % 4], len(t or ""), *["clash"] * 6) for k, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
