"""Model input from the real applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.operators.columns import (
    categorical_columns,
    find_columns_containing,
    fill_nulls,
    mask_columns,
    numeric_columns,
    quote,
    select_columns,
)
from leadvalue.operators.profile import non_constant_columns
from leadvalue.operators.scaling import MIN_MAX, STANDARDIZE, Scaler
from leadvalue.operators.splits import SPLIT, TRAIN, filter_split
from leadvalue.plans.families import AUDIT, BUREAU, compact_view, get_column_family
from leadvalue.plans.inputs.tables import feature_names, save_splits, to_model_input
from leadvalue.plans.labels.label_file import LABEL_ROW
from leadvalue.plans.labels.training import build_training_table
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.sources.schemas import LABEL
from leadvalue.storage import cut_lineage, store_lookup

ROW_NO = "row_no"

# The feature families masked in each variant.
MASKS = {"no_audit": (AUDIT,), "no_bureau": (BUREAU,), "neither": (AUDIT, BUREAU)}


def training_table_to_model_input(
    df: DataFrame, settings: Settings, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return model input keyed by ``row_no``; ``keep_cols`` lists normally excluded columns to use as features."""
    excluded_cols = [
        name for name in settings.unwanted_application_columns if name not in keep_cols
    ]
    return to_model_input(
        df.withColumnRenamed(LABEL_ROW, ROW_NO), ROW_NO, excluded_cols, settings
    )


def build_model_input(
    sources: Sources, settings: Settings, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_no``, ``split``, the features and the label for every labelled row, as a single query plan."""
    return training_table_to_model_input(
        build_training_table(sources, settings), settings, keep_cols
    )


def fill_and_scale(df: DataFrame, scaling_method: str, settings: Settings) -> DataFrame:
    """Fill nulls with 0 or ``N/A``, and scale numeric features using training set statistics.

    Numeric features come first, then categorical features, then the label; features of other types are dropped.
    """
    features = select_columns(df, feature_names(df, [ROW_NO]))
    # Base application columns come first; the sort is stable, so each feed's columns stay together.
    numeric_cols = sorted(
        numeric_columns(features, settings.force_categorical),
        key=lambda c: get_column_family(c) != "base",
    )
    categorical_cols = categorical_columns(features, settings.force_categorical)
    filled_df = fill_nulls(
        select_columns(df, [ROW_NO, SPLIT, *numeric_cols, *categorical_cols, LABEL]),
        numeric_cols,
        categorical_cols,
    )
    fit_df = filled_df if settings.scale_on_all_rows else filter_split(filled_df, TRAIN)
    return Scaler.fit(fit_df, numeric_cols, scaling_method).transform(filled_df)


def model_input(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save train and test CSV files, excluding IDs, PII and post-sale columns.

    Null filling and scaling are applied only if ``settings.scaling`` is set.
    """
    df = store_lookup(
        build_model_input(Sources.from_folder(spark, data_dir, settings), settings),
        SPLIT,
    )
    output_name = "model_input"
    if settings.scaling:
        df = fill_and_scale(df, settings.scaling, settings)
        output_name = f"{output_name}_{settings.scaling}"
    save_splits(
        Workspace.for_job(spark, output_name, settings).save_csv, output_name, df
    )
    return compact_view(df)


def model_input_standardized(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save model input with nulls filled and numeric features standardized using training set statistics."""
    return model_input(spark, data_dir, settings.replace(scaling=STANDARDIZE))


def model_input_min_max(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save model input with nulls filled and numeric features min-max scaled using training set statistics."""
    return model_input(spark, data_dir, settings.replace(scaling=MIN_MAX))


def masked_model_input(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replicate each row with audit features, bureau features or both masked, to simulate unmatched leads."""
    df = build_model_input(Sources.from_folder(spark, data_dir, settings), settings)
    df = df.select(F.explode(F.lit(list(MASKS))).alias("variant"), "*")
    for family in (AUDIT, BUREAU):
        variants = [
            variant for variant, families in MASKS.items() if family in families
        ]
        df = mask_columns(
            df,
            find_columns_containing(df, family),
            where=F.col("variant").isin(variants),
        )
    return compact_view(df)


def numeric_feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assemble non-constant numeric features into one array per row, for models that expect a dense matrix.

    Nulls are filled with 0. Features are sorted by name and listed under ``names`` in the array column's metadata.
    """
    df = build_model_input(Sources.from_folder(spark, data_dir, settings), settings)
    numeric_cols = numeric_columns(
        select_columns(df, feature_names(df, [ROW_NO])), settings.force_categorical
    )
    df = cut_lineage(select_columns(df, [ROW_NO, SPLIT, *numeric_cols, LABEL]))
    columns = sorted(non_constant_columns(select_columns(df, numeric_cols)))
    vector = F.expr(f"CAST(array({', '.join(map(quote, columns))}) AS ARRAY<DOUBLE>)")
    return fill_nulls(df, columns).select(
        ROW_NO, SPLIT, vector.alias("features", metadata={"names": columns}), LABEL
    )
