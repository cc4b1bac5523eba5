"""Small made-up tables with the rows that operators must not trip over."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, doc bigint, key string, shard int, secrets string, page int, n bigint"


def made_up_documents() -> list[tuple[int, str | None]]:
    """(doc_id, text): prose, exact and near copies, shared lines, invented credentials, empty and long texts."""
    rng = random.Random(5)
    syllables = ["the", "an", "er", "on", "ré", "ou", "ly", "st", "ble", "ing"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", "", ".", ","]) for _ in range(n))
    shared = "  This Line stands in many documents.\t"
    texts: list[str | None] = [None, "", " ", "\n\n", "a", "é", "12345 678", "!!", "x" * 5000, "ab " * 4000]
    for k in range(60):
        lines = [prose(rng.randint(1, 60)) for _ in range(rng.randint(1, 6))]
        if k % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), shared.upper() if k % 2 else shared)
        if k % 10 == 1:
            lines += ["short", "short", lines[0], lines[0]]
        if k % 7 == 0:  # invented credentials
            lines.append(f'password = "{word()}{k}xyz" AKIA{"Q7" * 9} {"0a1b2c3d" * 4} token: ab')
        texts.append("\n".join(lines))
    long = prose(3000)
    texts += [texts[20], texts[20], texts[21] + " more", long, long + " end", "start " + long]
    rng.shuffle(texts)
    return [(7 * k - 50, text) for k, text in enumerate(texts)]


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    return made_up_documents()


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows as a table with further columns whose names the operators use themselves; one row is there twice."""
    full = lambda doc, text: (doc, text, None, None, len(text or ""), "r", 1, "k", 2, "s", 3, 4)
    return spark.createDataFrame([full(*r) for r in rows] + [full(*rows[30])], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    import os

    return os.environ["TOKENIZER_DIR"]
