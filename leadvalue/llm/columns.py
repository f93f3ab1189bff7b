"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8_bytes(col_name: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).cast("binary")


def content_hash(col_name: str = "text") -> Column:
    """Return a 128-bit hash of the text. Unlike ``doc_id``, it is never null and is effectively unique per text."""
    return F.substring(F.unhex(F.sha2(utf8_bytes(col_name), 256)), 1, 16)


def doc_id() -> Column:
    """Return the document ID cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def word_count(col_name: str = "text") -> Column:
    """Count words delimited by ASCII whitespace; null returns 0."""
    return F.coalesce(F.regexp_count(col_name, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal as a single expression, regardless of its element count."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct column, replacing ``text`` and recomputing ``n_chars`` if present."""
    row = F.col("row").withField("text", text)
    updated = df.select(row.alias("row")).select("row.*")
    if "n_chars" not in updated.columns:
        return updated
    return updated.withColumn(
        "n_chars", F.length("text").cast(updated.schema["n_chars"].dataType)
    )
