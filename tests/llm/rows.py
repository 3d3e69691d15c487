"""Small tables for the corpus tests.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple], extra: str = "") -> DataFrame:
    """Rows of (doc_id, text[, lang, source]); ``extra`` adds columns of ones with these names."""
    full = [(*row, *("en", "a")[len(row) - 2:], len(row[1] or "")) for row in rows]
    docs = spark.createDataFrame(full, DOCS)
    for name in extra.split():
        docs = docs.selectExpr("*", f"1 AS {name}")
    return docs


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(words)]


def odd_texts() -> list[tuple]:
    """Nulls, an empty text, white space, a repeated row, a missing id, and a very long text."""
    long = " ".join(prose(9, 30_000))
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (None, "one"), (None, None), (5, long),
            (6, "Ünï cödé 漢字 🙂"), (7, long)]
