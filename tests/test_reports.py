"""Tests for data quality checks and reports against hand-computed results. All personal data is fictional."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql.types import StructType

from leadvalue.plans.features.applications import (
    dropped_applications,
    unusable_application_fields,
)
from leadvalue.plans.features.geography import county_features
from leadvalue.plans.labels.reports import label_reconciliation, label_versus_commission
from leadvalue.plans.sales.reports import rate_coverage
from leadvalue.sources import Sources
from tests.helpers import rows_of, create_dataframe

APPLICANT = {
    "sk_product": 1,
    "sk_carrier": 3,
    "sk_owner_gender": 4,
    "sk_state": 5,
    "sk_submitted_date": 20220110,
    "sk_date_of_birth": 19500101,
    "owner_name": "Ann Lee",
    "owner_phone": "2125550100",
    "zip_code": "02134",
    "parent_application_id": 1,
}


def rows_to_dicts(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


TABLES = {
    "applications": [
        APPLICANT | {"application_id": 1},
        APPLICANT
        | {
            "application_id": 2,
            "owner_name": "Bo",
            "owner_phone": "0000000000",
            "sk_date_of_birth": -1,
        },
        APPLICANT
        | {
            "application_id": 3,
            "zip_code": None,
            "sk_submitted_date": 20220231,
            "parent_application_id": 3,
        },
        APPLICANT | {"application_id": 4},
        APPLICANT | {"application_id": 5, "sk_product": 2},
        APPLICANT | {"application_id": 6, "sk_product": -1, "sk_state": 4},
    ],
    "dim_codes": rows_to_dicts(
        "sk dimension code descr",
        (1, "product", "1048", "Advantage"),
        (2, "product", "9", "Dental"),
        (3, "carrier", None, "Acme"),
        (4, "gender", None, "F"),
        (5, "state", None, "MA"),
        (6, "zcta_county", "02134", "001"),
        (7, "zcta_county", "02134", "003"),
        (8, "zcta_county", "02134", "002"),
        (9, "county", "002", "Elm County"),
        (10, "county", "003", "Oak County"),
    ),
    "zip_crosswalk": rows_to_dicts(
        "zip_code zcta po_name state",
        ("1", "02134", None, "MA"),
        ("2", "02134", "Elmton", "NH"),
        ("3", "9", "Far", "TX"),
    ),
    "policy_versions": [],
    "call_records": rows_to_dicts("call_id application_id lead_id", (1, 1, 70)),
    "ltv_labels": rows_to_dicts(
        "row_no application_id model_predicted_duration ltv_calculated",
        (1, 1, 6.0, "$150.00"),
        (2, 1, 6.0, "150"),
        (3, 2, 24.0, "300"),
        (4, 2, None, "400"),
        (5, 3, 6.0, "junk"),
        (6, 5, 6.0, "10"),
    ),
    "commission_rates": rows_to_dicts(
        "schedule carrier state year1_commission_new year1_replacement_commission year2_commission",
        ("by_state", "Acme", "National", 480.0, 240.0, 120.0),
        ("by_state", "Acme", "TX", 500.0, None, 100.0),
    ),
    "synthetic_sales": rows_to_dicts(
        "sale_id carrier_hc state age duration_in_months",
        (1, "Acme", "ma", 70, 6.0),
        (2, "Acme", "MA", 70, None),
        (3, "Acme", "TX", 70, 6.0),
        (4, "Other", "TX", 70, None),
    ),
}

EXPECTED = {
    county_features: [("02134", "Elmton", "MA", "002", "Elm")],
    dropped_applications: [
        (5, False, True, False, False, False),
        (6, True, False, False, False, True),
    ],
    label_reconciliation: [
        (1, 1, 150.0, 150.0, "ok"),
        (2, 2, 300.0, 400.0, "conflict"),
        (3, 1, None, None, "no_amount"),
        (4, 0, None, None, "unlabelled"),
        (5, 1, 10.0, 10.0, "orphan"),
    ],
    # Six months at the replacement rate is 120. A null age uses the new-enrollee rate, so two years total 480 + 120.
    label_versus_commission: [("Acme", 2, 225.0, 360.0, 165.0)],
    rate_coverage: [
        ("Acme", "MA", "national", 2, 1, 0, 1, 0),
        ("Acme", "TX", "state", 1, 0, 0, 0, 1),
        ("Other", "TX", "none", 1, 0, 1, 0, 0),
    ],
    unusable_application_fields: [
        (None, 1, 0, 0, 1, 0, 1),
        (datetime.date(2022, 1, 1), 3, 1, 1, 0, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        schema = Sources.declared()[name].toDDL() + (
            ", ltv_calculated string" if name == "ltv_labels" else ""
        )
        records = [
            [row.get(column) for column in StructType.fromDDL(schema).names]
            for row in rows
        ]
        create_dataframe(spark, records, schema).coalesce(1).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_returns_expected_rows(spark, data_dir, job):
    assert rows_of(job(spark, data_dir)) == EXPECTED[job]
