"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "digest",
    "size",
    "rank",
    "key",
    "kept",
    "spans",
    "identity",
    "good",
    "class_id",
    "ids",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a row without an id"),
    (9004, "a row that comes twice"),
    (9004, "a row that comes twice"),
    (9004, "another text under the same id"),
    (9005, "Ünï côde ΟΔΟΣ é ́x 漢字🙂\x0bit's\x1c<|endoftext|> 12\x00"),
]


def create_documents(
    spark: SparkSession, records, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal column names."""
    return (
        create_dataframe(spark, records, schema)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def generate_random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vé",
        "dor",
        "pi",
        "nu",
        "ex",
        "bra",
    )
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_random_words(rng, n_words))
