"""Numeric parsing of manually entered text, and deterministic pseudo-random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "nan", "inf", "12d" and hexadecimal floats, so validate with a regex first.
DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above every number, so it passes ``>`` filters."""
    # Infinity times zero is NaN. Unlike a conditional, this form lets Spark evaluate ``number`` only once.
    return F.nanvl(number + number * 0.0, F.lit(None))


def cast_decimal(text: Column) -> Column:
    """Cast a decimal string to double, ignoring surrounding spaces; null if invalid. ``1e999`` becomes infinity."""
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces; any other input returns null."""
    return finite(cast_decimal(text))


def parse_currency(text: Column) -> Column:
    """Parse a currency amount such as ``$1,234.50`` or ``1234.5``; invalid input returns null."""
    return parse_decimal(F.translate(text, "$,", ""))


def seeded_hash(key: Column, seed: int | str) -> Column:
    """Return the MD5 of ``<seed>:<key>``, a pseudo-random sort key that other systems can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def seeded_integer(key: Column, seed: int | str, hex_digits: int = 8) -> Column:
    """Convert the leading hex digits of ``seeded_hash`` to a non-negative integer."""
    return F.conv(F.substring(seeded_hash(key, seed), 1, hex_digits), 16, 10).cast(
        "bigint"
    )


def seeded_fraction(key: Column, seed: int | str) -> Column:
    """Return a number in [0, 1) that depends only on the key and seed, so it is stable across task retries."""
    return seeded_integer(key, seed) / float(2**32)
