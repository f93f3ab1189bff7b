"""Data profiling for each pipeline stage, from raw applications to model input."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.operators import profile
from leadvalue.operators.columns import (
    categorical_columns,
    find_columns_containing,
    select_columns,
    string_array_sql,
)
from leadvalue.operators.splits import SPLIT, TEST, TRAIN, filter_split
from leadvalue.plans.families import POST_SALE, get_column_family
from leadvalue.plans.features.applications import build_extract, derive_features
from leadvalue.plans.features.audits import build_audit_features
from leadvalue.plans.features.bureau import build_bureau_features
from leadvalue.plans.features.geography import (
    build_county_features,
    build_zcta_features,
)
from leadvalue.plans.features.table import Feeds
from leadvalue.plans.inputs.real import (
    ROW_NO,
    build_model_input,
    training_table_to_model_input,
)
from leadvalue.plans.inputs.tables import feature_names
from leadvalue.plans.labels.label_file import clean_labels
from leadvalue.plans.labels.training import attach_labels, build_training_table
from leadvalue.session import run_concurrently
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources
from leadvalue.sources.schemas import LABEL
from leadvalue.storage import store_lookup


def category_value_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count and rank the values of each categorical feature in the model input."""
    model_input_df = build_model_input(
        Sources.from_folder(spark, data_dir, settings), settings
    )
    features_df = select_columns(
        model_input_df, feature_names(model_input_df, [ROW_NO])
    )
    return profile.value_counts(
        features_df, categorical_columns(features_df, settings.force_categorical)
    )


def column_roles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each training table column's role (numeric, categorical, leak or label), family and null count."""
    training_df = build_training_table(
        Sources.from_folder(spark, data_dir, settings), settings
    )
    roles = (
        dict.fromkeys(training_df.columns, "numeric")
        | dict.fromkeys(
            categorical_columns(training_df, settings.force_categorical), "categorical"
        )
        | dict.fromkeys(find_columns_containing(training_df, POST_SALE), "leak")
        | {LABEL: "label"}
    )
    return profile.null_counts(training_df).select(
        profile.COLUMN_NAME,
        _map_column_name(roles).alias("column_role"),
        _map_column_name(
            {name: get_column_family(name) for name in training_df.columns}
        ).alias("family"),
        "n_null",
    )


def stage_shapes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and columns after each pipeline stage to show where rows are dropped."""
    sources = Sources.from_folder(spark, data_dir, settings)
    reused_dfs = [build_extract(sources, settings), clean_labels(sources.ltv_labels)]
    extract_df, labels_df = run_concurrently(
        spark, [functools.partial(store_lookup, df) for df in reused_dfs]
    )
    applications_df = derive_features(extract_df, settings.as_of)
    feeds = Feeds(
        audit=build_audit_features(sources, applications_df),
        zcta=build_zcta_features(sources),
        county=build_county_features(sources),
        bureau=build_bureau_features(sources, applications_df),
    )
    features_df = feeds.enrich(applications_df)
    training_df = attach_labels(features_df, labels_df, settings)
    model_input_df = training_table_to_model_input(training_df, settings)
    stages = {
        "applications": sources.applications,
        "application_extract": extract_df,
        "application_features": applications_df,
        **{f"{feed}_features": df for feed, df in vars(feeds).items()},
        "feature_table": features_df,
        "label_table": labels_df,
        "training_table": training_df,
        **{
            split: filter_split(model_input_df, split).drop(ROW_NO, SPLIT)
            for split in (TRAIN, TEST)
        },
    }
    return profile.table_shapes(stages, "stage")


def _map_column_name(mapping: dict[str, str]) -> Column:
    return F.expr(
        f"map_from_arrays({string_array_sql(mapping)}, {string_array_sql(mapping.values())})[{profile.COLUMN_NAME}]"
    )
