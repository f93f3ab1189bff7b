"""Column expressions for the lifetime commission of a policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEDICARE_AGE = 65
MONTHS_PER_YEAR = 12


def customer_type(age: Column) -> Column:
    """Return ``new`` below the Medicare eligibility age; otherwise assume a plan replacement (``repl``)."""
    return F.when(age < MEDICARE_AGE, "new").otherwise("repl")


def first_year_rate(
    customer_type_col: Column, new_rate: Column, replacement_rate: Column
) -> Column:
    """Return the replacement rate if the customer type contains ``repl`` but not ``new``, else the new rate."""
    normalized = F.lower(customer_type_col)
    return F.when(
        normalized.contains("repl") & ~normalized.contains("new"), replacement_rate
    ).otherwise(new_rate)


def commission_value(months: Column, first_year: Column, renewal: Column) -> Column:
    """Compute the commission earned over ``months``, prorating the first-year rate and then the renewal rate.

    Both rates are annual. The renewal rate may be null for a policy that ends within a year.
    """
    within_first_year = months * (first_year / MONTHS_PER_YEAR)
    with_renewals = first_year + (months - MONTHS_PER_YEAR) * (
        renewal / MONTHS_PER_YEAR
    )
    return F.when(months <= MONTHS_PER_YEAR, within_first_year).otherwise(with_renewals)
