"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row_id",
    "row_hash",
    "doc",
    "keep",
    "spans",
    "size",
    "score",
    "key",
    "count",
    "a.b",
]

_SYLLABLES = "ba be bo da de do fa fe ka ke la le li ma me mi na ne no ra re ri sa se ta te".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random pronounceable pseudowords."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate one line of space-separated pseudowords."""
    return " ".join(words(rng, n_words))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    rdd = spark.sparkContext.parallelize(rows, 2)
    return spark.createDataFrame(rdd, schema).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows using ``table``."""
    return table(spark, rows, "doc_id bigint, text string")


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def retained_docs(result_df: DataFrame) -> Counter:
    """Return the ``(doc_id, text)`` multiset, asserting that all other columns are unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = result_df.collect()
    assert all(set(row[2:]) == {"extra"} for row in rows)
    return Counter(row[:2] for row in rows)
