"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, N_Words string"


def prose(seed: int, words: int, per_line: int = 12) -> str:
    """Invented prose, equal for equal seeds."""
    draw = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    made = ["".join(draw.choice(letters) for _ in range(draw.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + per_line]) for i in range(0, words, per_line))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, near copies, repeated rows, nulls, empty and very long texts, a clashing column."""
    base, other = prose(1, 300), prose(2, 200)
    changed = base.replace(base.split()[150], "replaced", 1)
    rows = [
        (1, base, "b", "x"),
        (2, changed, "c", None),
        (3, other, "a", "x"),
        (4, base, None, "x"),
        (4, base, None, "x"),
        (5, "", "a", "x"),
        (6, None, "a", "x"),
        (None, other, "c", "x"),
        (7, " \t\n ", "c", "x"),
        (8, "one two three", "c", "x"),
        (9, "One TWO three", "c", "x"),
        (10, prose(3, 30000), "c", "x"),
        (11, "ü" * 5000 + "\n" + base, "a", "x"),
        (12, "again and again " * 200, "a", "x"),
        (13, "\n".join([prose(4, 12)] * 3 + [prose(5, 80)]), "a", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
