"""Small documents that the tests make up, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string"


def sentence(rng: random.Random, n: int) -> str:
    """``n`` made-up words of random letters."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(n))


def made_up_documents(seed: int = 3) -> list[tuple]:
    """Plain texts with copies, near copies, shared passages, odd white space, nulls and one very long text."""
    rng = random.Random(seed)
    passage = sentence(rng, 70)
    rows = []
    for i in range(60):
        text = sentence(rng, rng.randint(1, 160))
        if i % 5 == 0:
            text = f"{text} {passage} {sentence(rng, 9)}"
        rows.append((3 * i + 100, text, "en" if i % 2 else "de", f"s{i % 3}"))
    for i in range(10):
        rows.append((i, rows[4 * i][1], "en", None))
        changed = rows[4 * i + 1][1].split()
        changed[len(changed) // 2] = "changed"
        rows.append((20 + i, "  ".join(changed).upper(), None, "s1"))
    long = sentence(rng, 20_000)
    rows += [(50, None, None, None), (51, "", "en", "s0"), (52, " \n\t ", "en", "s0"), (53, "word", "en", "s0"),
             (54, "Two Words", "en", "s0"), (55, "two  words", "en", "s0"), (56, long, "en", "s9"), (57, long + " end", "en", "s9"),
             (58, "ab" * 400, "en", "s9"), (59, "naïve café   日本語 🙂 <|endoftext|> it's  12½\r\n x ", "fr", "é"),
             (60, "\x00\x1c control", "en", "\U0001f642"), (None, "no number", "en", "s0")]
    return rows


@pytest.fixture(scope="session")
def documents(spark):
    """The made-up documents, with extra columns whose names operators also use."""
    return spark.createDataFrame(made_up_documents(), SCHEMA).selectExpr(
        "*", "1 AS size", "'x' AS digest", "2 AS id", "array(1) AS spans", "3 AS words", "4 AS shard").repartition(3).persist()


@pytest.fixture(scope="session")
def texts():
    """Text (null as empty) of every made-up document that has a number."""
    return {r[0]: r[1] or "" for r in made_up_documents() if r[0] is not None}


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture()
def rng():
    return random.Random(5)
