"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "word",
    "bits",
    "suspect",
    "count",
    "score",
    "cuts",
    "doc",
    "node",
    "root",
    "kept",
    "rank",
    "number",
    "shard",
    "place",
    "toxic",
    "position",
    "message",
    "spans",
    "a.b",
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(make_df(spark, rows, schema).repartition(3))


def with_extra_values(rows: Iterable[tuple]) -> list[tuple]:
    """Extend each row with the values of the extra columns that ``corpus`` adds."""
    return [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows]


def words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, word_count: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(words(rng, word_count, alphabet))


def find_words(pattern: str, text: str | None) -> list[str]:
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))
