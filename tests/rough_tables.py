"""Generate much dirtier, more skewed copies of the sample tables. The corrupt values are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from leadvalue.sources import Sources

DIRTY_CELL_FRACTION = 0.04

DIRTY_VALUES_BY_TYPE = {
    "string": [
        None,
        "",
        " ",
        "None",
        "N/A",
        "none",
        "ÉÑ ö",
        'a"b\\,\nc',
        "National",
        "1e3",
        "-0",
        "02134.7",
        "😀",
    ],
    "double": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 12.0, -7.5],
    "int32": [None, 0, -1, 64, 65, 20200229, 20210229, 99991231, 2**31 - 1, -(2**31)],
    "int64": [None, 0, -1, 2**63 - 1],
    "bool": [None],
    "timestamp[us]": [None, datetime(2021, 11, 15), datetime(2021, 3, 14, 2, 30)],
}
DIRTY_VALUES_BY_COLUMN = {
    "scores": [
        '[5,["credit","v1"," 7e2 "]]',
        '[["a","b",1],["c","d",2]] trailing',
        '[["a","b",1]]]',
        '[["a","b",1]],2',
        "[['a','b',1]]",
        '[["a","b",true],["c","d",[2]]]',
        '[["a","b","12d"],["c","d",1e999]]',
        '["[1,2,3]"]',
        "null",
    ],
    "ltv_calculated": ["$", " $1,0,0 ", "-$5", "1e999", "12d", "-0.0", "0"],
    "event_date": [
        "2022-02-30",
        "2022-01-02T24:00:00",
        " 2022-03-13 02:30:00.25 ",
        "2022-01-02 03:04:05+01:00",
    ],
}
# Columns that are always populated. The first is the table's ID: rows with the same ID are duplicates.
PROTECTED_COLUMNS = {
    "applications": ["application_id"],
    "policy_versions": ["sk_policy", "policy_id"],
    "call_records": ["call_id"],
    "leads": ["leadid"],
    "lead_audits": ["audit_id", "received_at"],
    "bureau_events": ["bureau_id"],
    "ltv_labels": ["row_no"],
    "synthetic_sales": ["sale_id"],
    "dim_codes": ["sk", "dimension"],
    "zip_crosswalk": ["zip_code"],
    "zcta_stats": [None],
    "commission_rates": [None, "schedule"],
}
# Assigned to about a third of each table's rows to simulate key skew.
HOT_KEY_VALUES = {
    "applications": {
        "owner_name": "No Name",
        "owner_phone": "0000000000",
        "parent_application_id": 0,
        "policy_id": 0,
    },
    "policy_versions": {"policy_id": 0},
    "call_records": {"application_id": 0},
    "leads": {"tcpa_universal_id": ""},
    "lead_audits": {"tcpa_universal_id": ""},
    "bureau_events": {
        "first_name": "NO",
        "last_name": "name",
        "phone_number": "0000000000",
    },
    "synthetic_sales": {"zcta": 2134.0, "submitted_date": 20220601},
}


def write_dirty_tables(clean_dir: Path, dirty_dir: Path, seed: int = 0) -> None:
    """Write a shuffled copy of each table with some corrupt cells and its hot key, if any, on a third of the rows."""
    for name in Sources.declared():
        table = pq.read_table(clean_dir / f"{name}.parquet")
        records = table.to_pylist()
        dirty_values = {
            field.name: DIRTY_VALUES_BY_COLUMN.get(field.name)
            or DIRTY_VALUES_BY_TYPE[str(field.type)]
            for field in table.schema
            if field.name not in PROTECTED_COLUMNS[name]
        }
        for row_index, record in enumerate(records):
            rng = random.Random(
                f"{seed} {name} {record.get(PROTECTED_COLUMNS[name][0], row_index)}"
            )
            if rng.random() < 1 / 3:
                record.update(HOT_KEY_VALUES.get(name, {}))
            for column, values in dirty_values.items():
                if rng.random() < DIRTY_CELL_FRACTION:
                    record[column] = rng.choice(values)
        random.Random(seed).shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), dirty_dir / f"{name}.parquet"
        )
