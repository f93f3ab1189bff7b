"""Column expressions that normalize names, phone numbers, ZIP codes and county names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadvalue.functions.numbers import finite

MISSING_ZIP = "None"
MISSING_TEXT = "N/A"
PHONE_LENGTH = 10
# Metadata key for columns converted by ``zip_from_number``. Preserved in Parquet and in models trained on the column.
SPELLED_AS_NUMBER = "spelled_as_number"


def first_name(full_name: Column) -> Column:
    """Return the text before the first space, or the full name if there is no space."""
    return F.substring_index(full_name, " ", 1)


def last_name(full_name: Column) -> Column:
    """Return the text after the last space, or the full name if there is no space."""
    return F.substring_index(full_name, " ", -1)


def clean_phone(phone: Column) -> Column:
    """Truncate a phone number to ten characters to drop any extension; shorter numbers return null."""
    return F.when(F.length(phone) >= PHONE_LENGTH, F.substring(phone, 1, PHONE_LENGTH))


def area_code(phone: Column) -> Column:
    """Return the first three characters of a full-length phone number."""
    return F.substring(clean_phone(phone), 1, 3)


def zip5(zip_code: Column) -> Column:
    """Truncate ZIP+4 to five characters. Shorter codes are not padded."""
    return F.substring(zip_code, 1, 5)


def application_zip(zip_code: Column) -> Column:
    """Return an application's five-character ZIP, filling nulls with the string ``None``."""
    return F.coalesce(zip5(zip_code), F.lit(MISSING_ZIP))


def policy_zip(zip_code: Column) -> Column:
    """Like ``application_zip``, but map the input string ``None`` to ``N/A`` to distinguish it from a null."""
    return F.when(zip5(zip_code) == MISSING_ZIP, MISSING_TEXT).otherwise(
        application_zip(zip_code)
    )


def zip_from_number(number: Column) -> Column:
    """Format the integer part of a numeric ZIP as a string: 2134.0 becomes ``2134``."""
    overflow_fallback = F.when(
        finite(number).isNotNull(), F.format_string("%.0f", number)
    )
    return F.coalesce(number.try_cast("bigint").cast("string"), overflow_fallback)


def county_name(name: Column) -> Column:
    """Strip the county suffix (``Cook County`` becomes ``Cook``); parish and borough names are unchanged."""
    return F.replace(name, F.lit(" County"), F.lit(""))
