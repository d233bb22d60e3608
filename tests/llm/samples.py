"""Small document tables for the tests, made up to hold odd rows, copies and shared passages."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts(seed: int = 1, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Invented prose with nulls, empty and blank texts, exact and near copies, and shared passages."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda k: " ".join(rng.choice(vocabulary) for _ in range(k))
    passages = [prose(rng.randint(30, 90)) for _ in range(4)]
    rows: list[tuple[int | None, str | None]] = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "one"), (1004, "a" * 700), (None, passages[0])]
    for i in range(n):
        text = prose(rng.randint(1, 400))
        if rng.random() < 0.4:
            text = f"{text} {rng.choice(passages)}\n{prose(rng.randint(0, 60))}"
        if rows[6:] and rng.random() < 0.3:
            text = rng.choice(rows[6:])[1]
            if rng.random() < 0.6:
                words = text.split(" ")
                words[rng.randrange(len(words))] = "changed"
                text = " ".join(words)
        rows.append((rng.randrange(10_000_000), text))
    return rows


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3)
