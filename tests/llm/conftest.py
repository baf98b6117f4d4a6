"""Small made-up corpora for the operators, with nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import random

import pytest

WORDS = "time person year way day thing man world life hand part child eye woman place work week case point number".split()
SCHEMA = "doc_id long, text string, score string, host string, rank string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "ed", ","]) for _ in range(n))


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int | None, str | None]]:
    """Random texts among which lines, passages and whole texts repeat."""
    rng = random.Random(5)
    passages = [sentence(rng, n) for n in (60, 75, 130)]
    lines = [sentence(rng, 6) for _ in range(8)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(120):
        parts = [sentence(rng, rng.randint(1, 90)) for _ in range(rng.randint(1, 4))]
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts) + 1), rng.choice(passages))
        if i % 4 == 0:
            at = rng.randrange(4)
            parts[1:1] = lines[at : at + 4]
        rows.append((i, "\n".join(parts)))
    rows += [(200, rows[7][1]), (201, rows[7][1].replace("time", "Time")), (202, "word " * 300), (203, "word " * 170), (204, "é" * 50_000)]
    rows += [(205, sentence(rng, 30_000)), (206, ""), (207, None), (208, " \n\t "), (209, "one"), (210, "día 日本 \U0001f600 naïve")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with further columns whose names the operators also use."""
    return spark.createDataFrame([(*row, "a", None, "b") for row in corpus], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """A row without id and a row that comes twice."""
    return spark.createDataFrame([(None, "no id", "a", "b", "c"), (1, "twice here", "a", "b", "c"), (1, "twice here", "a", "b", "c")], SCHEMA)
