"""Small synthetic corpora for the tests."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from tests.comparing import create_df

LONG_TEXT = " ".join(f"w{i % 977}x{i % 89}" for i in range(60_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 + 3 = 15",
    "a",
    "\0﻿\U0001f600",
    "ΟΔΟΣ İstanbul ǅ ﬁ é ́x y z",
    "字" * 3000,
    "it's <|endoftext|> 'll",
    LONG_TEXT,
]
# Covers a null ID, a duplicate row, and an ID with conflicting texts.
EDGE_CASE_ROWS = [
    (None, "no id"),
    (-5, "twice"),
    (-5, "twice"),
    (-4, "apple"),
    (-4, "pear"),
    (-4, None),
]
EDGE_CASE_ROWS_DEDUPLICATED = {-5: "twice", -4: "pear"}


def words(
    rng: random.Random, n: int, letters: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def generate_prose(
    rng: random.Random, n: int, letters: str = string.ascii_lowercase
) -> str:
    random_words = words(rng, n, letters)
    return " ".join(word + "." * (rng.random() < 0.1) for word in random_words)


def create_documents_df(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, with extra columns to test for name collisions."""
    documents_df = create_df(spark, rows, "doc_id long, text string")
    return documents_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in extra_columns)
    ).coalesce(2)
