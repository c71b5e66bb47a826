"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators.rows import create_local_df

TEXTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc row score spans blob tokens window fingerprint stays count source length offset position _key
    _salt a.b
""".split()

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "One"),
    (905, "ÉCOLE Straße 😀 \x00 \x1c 漢字"),
    (906, "a row that comes twice over"),
    (906, "a row that comes twice over"),
    (None, "a row that has lost its id"),
    (-(2**63), " ".join(f"w{n * n % 5003}" for n in range(60_000))),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, adding columns that collide with the operators' internal names."""
    df = create_local_df(spark, list(rows), schema).coalesce(3)
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate random alphabetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("bdfjkpqvwz"[int(digit)] + "o" for digit in str(word_id))
        for word_id in word_ids
    )
