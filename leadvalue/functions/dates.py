"""Expressions for date keys, timestamps, enrollment periods and ages, all independent of the session time zone."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadvalue.functions.numbers import finite

DAYS_PER_YEAR = 365.2425
UNKNOWN_AGE = -99

# Inclusive start and end (month, day) of each Medicare enrollment period. No period covers December 8 to 31.
ENROLLMENT_PERIODS = {
    "oep": ((10, 15), (12, 7)),
    "ma_oep": ((1, 1), (3, 31)),
    "sep": ((4, 1), (10, 14)),
}

# Age band labels, keyed by inclusive lower bound.
AGE_BANDS = {0: "Less than 65", 65: "65 to 75", 75: "75 to 85", 85: "More than 85"}
UNDEFINED_AGE_BAND = "Undefined"

_DATE_PARTS = {
    "weekday": F.weekday,
    "day": F.dayofmonth,
    "month": F.month,
    "year": F.year,
}
_ISO_TIME_PATTERN = (
    r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *\z"
)


def parse_date_key(key: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` number as a date; short keys and invalid dates return null."""
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key.cast("int") % 100
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(key.between(1000_00_00, 9999_99_99), midnight.cast("date"))


def parse_timestamp(
    text: Column, *, formats: Sequence[str] = (), strict: bool = False
) -> Column:
    """Parse an ISO date or timestamp without a time zone, falling back to the given ``formats``.

    Unparseable values return null, or fail the job if ``strict`` is set. Null input always returns null.
    """
    iso = F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    parsed = F.coalesce(
        iso, *(_parse_formatted(F.trim(text), pattern) for pattern in formats)
    )
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("Unreadable timestamp: "), text))
    return F.when(text.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def date_parts(date: Column, prefix: str, parts: Sequence[str]) -> dict[str, Column]:
    """Extract any of ``weekday`` (Monday is 0), ``day``, ``month`` and ``year``, keyed by prefixed column name."""
    return {prefix + part: _DATE_PARTS[part](date) for part in parts}


def enrollment_flags(date: Column) -> dict[str, Column]:
    """Return a 0/1 indicator column per enrollment period; all are 0 if the date is null."""
    month_day = F.month(date) * 100 + F.dayofmonth(date)
    return {
        period: F.when(
            month_day.between(start[0] * 100 + start[1], end[0] * 100 + end[1]), 1
        ).otherwise(0)
        for period, (start, end) in ENROLLMENT_PERIODS.items()
    }


def age_in_years(birth_date: Column, as_of: datetime.date) -> Column:
    """Compute age in whole years at ``as_of``. Uses the mean year length, so it can lag calendar age on a birthday."""
    years = (
        F.datediff(F.lit(as_of.isoformat()).cast("date"), birth_date) / DAYS_PER_YEAR
    )
    return F.coalesce(years.cast("int"), F.lit(UNKNOWN_AGE))


def age_band(age: Column) -> Column:
    """Map an age to its band label; negative and missing ages map to ``Undefined``."""
    finite_age = finite(age.cast("double"))
    bands_desc = (
        F.when(finite_age >= min_age, label)
        for min_age, label in reversed(AGE_BANDS.items())
    )
    return F.coalesce(*bands_desc, F.lit(UNDEFINED_AGE_BAND))


def _parse_formatted(text: Column, pattern: str) -> Column:
    is_parseable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.to_timestamp_ntz(F.when(is_parseable, text), F.lit(pattern))
