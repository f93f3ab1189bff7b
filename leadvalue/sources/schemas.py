"""Schemas defining the required columns of each input table. Extra columns are allowed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from leadvalue.functions.numbers import finite
from leadvalue.operators.columns import (
    column,
    lowercase_columns,
    nullify_non_finite,
    require_columns,
)

LABEL = "ltv"

# The measures that the lead audit service returns for a consent token.
AUDIT_MEASURES = (
    "response_audit_authentic",
    "response_audit_consumer_five_minutes",
    "response_audit_consumer_hour",
    "response_audit_consumer_twelve_hours",
    "response_audit_consumer_twelve_consumer_day",
    "response_audit_consumer_week",
    "response_audit_data_integrity",
    "response_audit_device_five_minutes",
    "response_audit_device_hour",
    "response_audit_device_twelve_hours",
    "response_audit_device_day",
    "response_audit_device_week",
    "response_audit_consumer_dupe_check",
    "response_audit_entity_value",
    "response_audit_ip_five_minutes",
    "response_audit_ip_hour",
    "response_audit_ip_twelve_hours",
    "response_audit_ip_day",
    "response_audit_ip_week",
    "response_audit_lead_age",
    "response_audit_age",
    "response_audit_lead_duration",
    "response_audit_duration",
    "response_audit_lead_dupe_check",
    "response_audit_lead_dupe",
    "response_audit_lead_five_minutes",
    "response_audit_lead_hour",
    "response_audit_lead_twelve_hours",
    "response_audit_lead_day",
    "response_audit_lead_week",
)

# Census statistics per ZIP Code Tabulation Area (ZCTA).
CENSUS_MEASURES = (
    "usc_median_home_value",
    "usc_pct_20_24",
    "usc_pct_25_34",
    "usc_pct_35_44",
    "usc_pct_45_54",
    "usc_pct_55_59",
    "usc_pct_60_64",
    "usc_pct_65_74",
    "usc_pct_65_over",
    "usc_pct_american_indian_alaska_native",
    "usc_pct_asian",
    "usc_pct_black",
    "usc_pct_hispanic_latino",
    "usc_pct_native_hawaiian_pacific_islander",
    "usc_pct_white",
    "usc_sex_ratio",
)

# The numeric demographics that the consumer bureau returns for a person.
BUREAU_MEASURES = (
    "demo_age_years",
    "demo_income_dollars",
    "demo_children_yes",
    "demo_children_no",
    "demo_affiliation_conservative",
    "demo_affiliation_liberal",
    "demo_education_years",
    "demo_homeowner_yes",
    "demo_homeowner_no",
    "demo_homevalue_dollars",
    "demo_resident_years",
)

_ID = LongType()
_INT = IntegerType()
_NUMBER = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_FLAG = BooleanType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


APPLICATIONS = _schema(
    application_id=_ID,
    parent_application_id=_ID,
    policy_id=_ID,
    owner_id=_ID,
    owner_name=_TEXT,
    owner_email=_TEXT,
    owner_phone=_TEXT,
    application_name=_TEXT,
    zip_code=_TEXT,
    sk_submitted_date=_INT,
    sk_date_of_birth=_INT,
    sk_referral_flag=_INT,
    sk_product=_ID,
    sk_carrier=_ID,
    sk_owner_gender=_ID,
    sk_state=_ID,
)
POLICY_VERSIONS = _schema(
    sk_policy=_ID, policy_id=_ID, zip_code=_TEXT, sk_policy_status=_ID
)
CALL_RECORDS = _schema(call_id=_ID, application_id=_ID, lead_id=_ID, call_time=_TIME)
LEADS = _schema(
    leadid=_ID,
    tcpa_universal_id=_TEXT,
    product=_TEXT,
    lead_source=_TEXT,
    lead_type=_TEXT,
)
LEAD_AUDITS = _schema(
    audit_id=_ID,
    tcpa_universal_id=_TEXT,
    event_date=_TEXT,
    received_at=_TIME,
    is_first_party=_FLAG,
    error_text=_TEXT,
    **dict.fromkeys(AUDIT_MEASURES, _INT),
)
BUREAU_EVENTS = _schema(
    bureau_id=_ID,
    created_at=_TIME,
    first_name=_TEXT,
    last_name=_TEXT,
    phone_number=_TEXT,
    zip=_TEXT,
    city=_TEXT,
    state=_TEXT,
    scores=_TEXT,
    **dict.fromkeys(BUREAU_MEASURES, _NUMBER),
    demo_occupation_first=_TEXT,
)
# The label file also has one column with "ltv" in its name. Its exact name and type vary by delivery.
LTV_LABELS = _schema(
    row_no=_ID,
    application_id=_ID,
    policy_id=_ID,
    medicare_number=_TEXT,
    model_predicted_duration=_NUMBER,
)
USUAL_LABEL_FILE = StructType([*LTV_LABELS, StructField("ltv_calculated", _TEXT)])
SYNTHETIC_SALES = _schema(
    sale_id=_ID,
    submitted_date=_INT,
    effective_date=_INT,
    effective_year=_INT,
    effective_month=_INT,
    age=_INT,
    gender=_TEXT,
    state=_TEXT,
    zcta=_NUMBER,
    latitude=_NUMBER,
    longitude=_NUMBER,
    carrier_hc=_TEXT,
    contract_hc=_TEXT,
    plan_hc=_TEXT,
    type_hc=_TEXT,
    duration_in_months=_NUMBER,
    **dict.fromkeys(CENSUS_MEASURES, _TEXT),
    ltv=_NUMBER,
)
DIM_CODES = _schema(sk=_ID, dimension=_TEXT, code=_TEXT, descr=_TEXT)
ZCTA_STATS = _schema(
    zcta=_TEXT,
    db_creation_date_time=_TIME,
    latitude=_NUMBER,
    longitude=_NUMBER,
    cms_mapd_mrkt_leader=_TEXT,
    **dict.fromkeys(CENSUS_MEASURES, _NUMBER),
)
ZIP_CROSSWALK = _schema(zip_code=_TEXT, zcta=_TEXT, po_name=_TEXT, state=_TEXT)
COMMISSION_RATES = _schema(
    carrier=_TEXT,
    schedule=_TEXT,
    state=_TEXT,
    year1_commission_new=_NUMBER,
    year1_replacement_commission=_NUMBER,
    year2_commission=_NUMBER,
)


def conform(
    df: DataFrame, schema: StructType, table_name: str = "The table"
) -> DataFrame:
    """Validate a raw input table and normalize it to match ``schema``.

    Column names are lowercased, declared columns are cast to their types, and non-finite numbers become null.
    A missing column raises an error, whereas passing the schema to Spark's reader would fill it with nulls.
    """
    df = lowercase_columns(df)
    require_columns(df, schema.names, table_name)
    casts = {
        field.name: _cast_column(df.schema[field.name], field.dataType)
        for field in schema
        if df.schema[field.name].dataType != field.dataType
    }
    return nullify_non_finite(df.withColumns(casts) if casts else df)


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    """Cast a column. Arrays and variants (e.g. scores) become JSON; non-finite floats (e.g. NaN IDs) become null."""
    value = column(source_field.name)
    if isinstance(source_field.dataType, (ArrayType, VariantType)):
        value = F.to_json(value)
    elif isinstance(source_field.dataType, (FloatType, DoubleType)):
        value = finite(value)
    return value.cast(target_type)
