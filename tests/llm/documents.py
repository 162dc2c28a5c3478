"""Small document tables for the tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that operators use for themselves, as a table might also have them.
CLASHING = "key, size, draw, copy, doc, last, epochs, fingerprint, root, members, pair, gain, found, x, peers, score, kept"
WORDS = "the river runs past old stone houses while children watch small boats drift under a wide grey bridge toward open water".split()


def sentence(rng: random.Random, words: int = 40) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "s", "ly", "."]) for _ in range(words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text, lang, source), with columns that clash with the operators' own names."""
    table = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], COLUMNS)
    return table.selectExpr("*", *(f"'own' as {name.strip()}" for name in CLASHING.split(",")))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and blank texts, repeated rows, ties and one very long text."""
    text = sentence(random.Random(5))
    return [
        (1, text, "en", "a"),
        (1, text, "en", "a"),
        (2, text, None, None),
        (3, None, "en", "a"),
        (4, "", "en", "b"),
        (5, " \n\t ", "de", "b"),
        (6, "!!! ??? 123", "de", None),
        (None, text + " once more", "en", "a"),
        (7, sentence(random.Random(6), 60_000), "en", "c"),
        (8, "\0 Zero   \U0001f600 ok", "fr", "c"),
    ]
