"""Boundary-value tests for column expressions."""

from __future__ import annotations

import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from leadvalue.functions import commission, dates, numbers, text
from tests.helpers import create_dataframe, collect_first_column

AS_OF_DATE = date(2022, 7, 25)


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input in ``cases`` (a scalar or tuple) to its expected output."""

    def assert_cases(build_expr, input_types, cases):
        schema = ", ".join(
            f"input_{index} {dtype}" for index, dtype in enumerate(input_types.split())
        )
        input_df = create_dataframe(
            spark, [key if isinstance(key, tuple) else (key,) for key in cases], schema
        )
        outputs = collect_first_column(
            input_df.select(build_expr(*map(F.col, input_df.columns)))
        )
        assert dict(zip(cases, outputs)) == cases

    return assert_cases


def test_names_split_on_ascii_spaces_without_trimming(check):
    cases = {
        "Ann B Lee": ["Ann", "Lee"],
        "Ann": ["Ann", "Ann"],
        "Ann Lee ": ["Ann", ""],
        " Ann Lee": ["", "Lee"],
        "Ann\N{NO-BREAK SPACE}Lee": ["Ann\N{NO-BREAK SPACE}Lee"] * 2,
        "": ["", ""],
        None: [None, None],
    }
    check(
        lambda name: F.array(text.first_name(name), text.last_name(name)),
        "string",
        cases,
    )


def test_phone_numbers_are_truncated_to_ten_characters(check):
    # The phone numbers are synthetic.
    cases = {
        "2025550123x9": ["2025550123", "202"],
        "12025550123": ["1202555012", "120"],
        "202-555-0123": ["202-555-01", "202"],
        "202555012": [None, None],
        None: [None, None],
    }
    check(
        lambda phone: F.array(text.clean_phone(phone), text.area_code(phone)),
        "string",
        cases,
    )


def test_zip_codes_are_truncated_before_placeholders_are_applied(check):
    cases = {
        "02134-0001": ["02134", "02134"],
        "213": ["213", "213"],
        "": ["", ""],
        "None": ["None", "N/A"],
        "None ": ["None ", "None "],
        None: ["None", "None"],
    }
    check(
        lambda zip_code: F.array(
            text.application_zip(zip_code), text.policy_zip(zip_code)
        ),
        "string",
        cases,
    )


def test_zip_from_number_keeps_integer_part(check):
    cases = {
        2134.0: "2134",
        2134.9: "2134",
        -0.5: "0",
        1e20: f"{10**20}",
        math.nan: None,
        math.inf: None,
        None: None,
    }
    check(text.zip_from_number, "double", cases)


def test_county_name_strips_county_suffixes_case_sensitively(check):
    cases = {
        "Cook County": "Cook",
        "A County County": "A",
        "Cook county": "Cook county",
        "County": "County",
    }
    check(text.county_name, "string", cases | {None: None})


def test_parse_decimal_accepts_only_finite_decimals(check):
    valid = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3.0, "1E3": 1000.0, "007": 7.0}
    invalid = [
        "",
        " ",
        "-",
        ".",
        "nan",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "1,000",
        "1 2",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    check(numbers.parse_decimal, "string", valid | dict.fromkeys(invalid))


def test_parse_currency_ignores_dollar_signs_and_commas(check):
    cases = {
        "$1,234.50": 1234.5,
        " $ 5 ": 5.0,
        "-$3": -3.0,
        "1,2,3": 123.0,
        "($3)": None,
        "$": None,
        "N/A": None,
    }
    check(numbers.parse_currency, "string", cases)


def test_finite_preserves_extreme_values(check):
    cases = {
        1.7e308: 1.7e308,
        5e-324: 5e-324,
        0.0: 0.0,
        math.inf: None,
        -math.inf: None,
        math.nan: None,
        None: None,
    }
    check(numbers.finite, "double", cases)


def test_seeded_fractions_can_be_reproduced_outside_spark(check):
    keys = [0, -1, 17, 2**63 - 1]
    cases = {
        key: int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    }
    check(lambda key: numbers.seeded_fraction(key, 42), "bigint", cases)


def test_parse_date_key_requires_valid_eight_digit_date(check):
    valid = {
        20221017: date(2022, 10, 17),
        20200229: date(2020, 2, 29),
        99991231: date(9999, 12, 31),
    }
    invalid = [
        20210229,
        20221301,
        20221000,
        20220001,
        2022111,
        120221017,
        -20221017,
        -1,
        0,
        2**31 - 1,
        -(2**31),
        None,
    ]
    check(dates.parse_date_key, "int", valid | dict.fromkeys(invalid))


def test_weeks_start_on_monday(check):
    def extract_date_parts(day):
        return F.array(
            *dates.date_parts(day, "", ["weekday", "day", "month", "year"]).values()
        )

    check(
        extract_date_parts,
        "date",
        {
            date(2022, 10, 17): [0, 17, 10, 2022],
            date(2023, 1, 1): [6, 1, 1, 2023],
            None: [None] * 4,
        },
    )


def test_enrollment_period_bounds_are_inclusive(check):
    def label_periods(day):
        return F.concat_ws(
            "+",
            *(
                F.when(flag == 1, name)
                for name, flag in dates.enrollment_flags(day).items()
            ),
        )

    periods = {
        "ma_oep": [(1, 1), (3, 31)],
        "sep": [(4, 1), (10, 14)],
        "oep": [(10, 15), (12, 7)],
        "": [(12, 8), (12, 31)],
    }
    check(
        label_periods,
        "date",
        {date(2022, *day): name for name, bounds in periods.items() for day in bounds}
        | {None: ""},
    )


def test_age_uses_average_year_length(check):
    cases = {
        date(1957, 7, 25): 65,
        date(1957, 7, 26): 64,
        date(1956, 7, 25): 65,
        date(2022, 12, 1): 0,
        date(2024, 1, 1): -1,
        None: -99,
    }
    check(lambda birth_date: dates.age_in_years(birth_date, AS_OF_DATE), "date", cases)


def test_age_band_lower_bounds_are_inclusive(check):
    ages_by_band = {
        "Less than 65": [0.0, 64.0],
        "65 to 75": [65.0, 74.0],
        "75 to 85": [75.0, 84.0],
        "More than 85": [85.0, 130.0],
        "Undefined": [-1.0, math.nan, None],
    }
    check(
        dates.age_band,
        "double",
        {age: band for band, ages in ages_by_band.items() for age in ages},
    )


def test_timestamps_are_parsed_without_time_zone(check):
    valid = {
        "2022-01-02": datetime(2022, 1, 2),
        " 2022-01-02T03:04:05.5 ": datetime(2022, 1, 2, 3, 4, 5, 500_000),
        "2022-01-02 03:04:05.123456": datetime(2022, 1, 2, 3, 4, 5, 123_456),
        # This time falls in the DST gap of the session time zone.
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
    }
    invalid = ["", "now", "2022", "2022-1-2", "2022-02-30", "01/02/2022", None]
    invalid_times = [
        "24:00:00",
        "03:04:60",
        "03:04",
        "03:04:05Z",
        "03:04:05.",
        "03:04:05.1234567",
    ]
    check(
        dates.parse_timestamp,
        "string",
        valid
        | dict.fromkeys(invalid + [f"2022-01-02 {time}" for time in invalid_times]),
    )


def test_parse_timestamp_accepts_additional_formats(check):
    cases = {
        "01/02/2022": datetime(2022, 1, 2),
        "2022-01-03": datetime(2022, 1, 3),
        "13/02/2022": None,
    }
    check(
        lambda column: dates.parse_timestamp(column, formats=["MM/dd/yyyy"]),
        "string",
        cases,
    )


def test_strict_timestamp_parsing_rejects_malformed_input_but_allows_null(check):
    def parse_strict(column):
        return dates.parse_timestamp(column, strict=True)

    check(parse_strict, "string", {"2022-01-02": datetime(2022, 1, 2), None: None})
    with pytest.raises(SparkRuntimeException, match="Unreadable timestamp: soon"):
        check(parse_strict, "string", {"soon": None})


def test_customer_type_is_new_only_when_age_is_under_65(check):
    check(
        commission.customer_type,
        "int",
        {64: "new", -99: "new", 65: "repl", None: "repl"},
    )


def test_first_year_rate_defaults_to_new_unless_explicit_replacement(check):
    cases = {
        "repl": 1,
        "Replacement": 1,
        "New": 2,
        "new or repl": 2,
        "other": 2,
        None: 2,
    }
    check(
        lambda customer_type: commission.first_year_rate(
            customer_type, F.lit(2), F.lit(1)
        ),
        "string",
        cases,
    )


def test_commission_switches_to_renewal_rate_after_first_year(check):
    cases = {
        (6.0, 720.0, 240.0): 360.0,
        (12.0, 720.0, None): 720.0,
        (18.0, 360.0, 240.0): 480.0,
        (-1.0, 720.0, 240.0): -60.0,
        (18.0, 360.0, None): None,
        (None, 720.0, 240.0): None,
    }
    check(commission.commission_value, "double double double", cases)
