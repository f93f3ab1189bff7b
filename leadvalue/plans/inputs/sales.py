"""Model input from the synthetic sales: train/test splits and categorical encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.dates import parse_date_key
from leadvalue.functions.numbers import seeded_integer
from leadvalue.operators.columns import (
    fill_nulls,
    parse_decimal_columns,
    select_columns,
)
from leadvalue.operators.encoding import NUM_FOLDS, Levels, TargetEncoding
from leadvalue.operators.sizing import ensure_parallelism
from leadvalue.operators.splits import (
    SPLIT,
    TRAIN,
    exact_random_split,
    hash_split,
    filter_split,
    split_in_order,
)
from leadvalue.plans.inputs.tables import save_splits, to_model_input
from leadvalue.plans.sales.preparation import (
    INTERACTION_COLUMNS,
    expand_submitted_date,
    repartition_sales,
)
from leadvalue.plans.sales.pricing import build_flat_priced_sales
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.sources.schemas import CENSUS_MEASURES, LABEL

SALE_ID = "sale_id"
# Customer features that are available before a carrier and a plan are chosen.
SALES_FEATURES = (
    "age",
    "gender",
    "state",
    "zcta",
    *CENSUS_MEASURES,
    *INTERACTION_COLUMNS,
)
ONE_HOT_COLUMNS = (
    "gender",
    "state",
    "type_hc",
    "carrier_hc",
    "contract_hc",
    "effective_month",
)
CODED_COLUMNS = ("state", "carrier_hc", "contract_hc", "type_hc")


def build_split_sales(sources: Sources, settings: Settings) -> DataFrame:
    """Assign each raw sale to the train or test split, keeping the supplier's label."""
    split = hash_split(F.col(SALE_ID), settings.test_share, settings.seed)
    return sources.synthetic_sales.withColumn(SPLIT, split)


def build_sales_features(sources: Sources, settings: Settings) -> DataFrame:
    """Return every sale with its split, ``SALES_FEATURES`` and the supplier's label, which may be null."""
    sales = parse_decimal_columns(
        expand_submitted_date(build_split_sales(sources, settings)), CENSUS_MEASURES
    )
    return select_columns(sales, [SALE_ID, SPLIT, *SALES_FEATURES, LABEL])


def sales_model_input(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the flat-priced sales as train and test CSV files, excluding columns that leak the label."""
    sources = repartition_sales(Sources.from_folder(spark, data_dir, settings))
    priced_sales = select_columns(
        build_flat_priced_sales(sources), sources.synthetic_sales.columns
    )
    df = to_model_input(
        priced_sales, SALE_ID, settings.unwanted_sales_columns, settings
    )
    save_splits(
        Workspace.for_job(spark, "sales_model_input", settings).save_csv, "sales", df
    )
    return df


def random_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create a reproducible random train/test split of the sales, with exact split sizes."""
    sales = Sources.from_folder(spark, data_dir, settings).synthetic_sales.select(
        SALE_ID
    )
    return sales.withColumn(
        SPLIT,
        exact_random_split(sales, F.col(SALE_ID), settings.test_share, settings.seed),
    )


def ordered_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out the latest sales for out-of-time validation. Undated sales are treated as the oldest."""
    sales = Sources.from_folder(spark, data_dir, settings).synthetic_sales
    sale_dates = sales.select(
        SALE_ID, parse_date_key(F.col("submitted_date")).alias("submitted")
    )
    return split_in_order(sale_dates, ["submitted", SALE_ID], settings.test_share).drop(
        "submitted"
    )


def one_hot_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """One-hot encode the categorical sales columns in sparse form, listing only the active indicators."""
    sales = Sources.from_folder(spark, data_dir, settings).synthetic_sales.select(
        SALE_ID, *ONE_HOT_COLUMNS
    )
    return (
        Levels.fit(sales, ONE_HOT_COLUMNS)
        .add_indicators(ensure_parallelism(sales, SALE_ID))
        .drop(*ONE_HOT_COLUMNS)
    )


def category_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Integer-encode the categorical sales columns using training set levels, with one code for unseen values."""
    sales = build_split_sales(Sources.from_folder(spark, data_dir, settings), settings)
    filled_df = fill_nulls(
        sales.select(SALE_ID, SPLIT, *CODED_COLUMNS), categorical=CODED_COLUMNS
    )
    levels = Levels.fit(filter_split(filled_df, TRAIN), CODED_COLUMNS)
    return levels.add_codes(ensure_parallelism(filled_df, SALE_ID)).drop(*CODED_COLUMNS)


def zip_target_encoding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply smoothed out-of-fold target encoding to the ZCTA of each labelled sale."""
    sales = build_split_sales(
        Sources.from_folder(spark, data_dir, settings), settings
    ).filter(F.isnotnull(LABEL))
    fold = F.when(
        F.col(SPLIT) == TRAIN, seeded_integer(F.col(SALE_ID), settings.seed) % NUM_FOLDS
    )
    sales = sales.select(SALE_ID, SPLIT, fold.cast("int").alias("fold"), "zcta", LABEL)
    encoder = TargetEncoding.fit(filter_split(sales, TRAIN), ["zcta"], LABEL, "fold")
    n_seen = encoder.n_seen("zcta", "fold")
    encoded = encoder.encoded("zcta", "fold")
    return encoder.look_up(sales).selectExpr(
        SALE_ID, SPLIT, "fold", f"{n_seen} AS n_seen", f"{encoded} AS encoded"
    )
