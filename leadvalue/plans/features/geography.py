"""Geographic features per ZIP Code Tabulation Area (ZCTA): census statistics, city, state and county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.text import county_name
from leadvalue.operators.collapse import first_non_null
from leadvalue.operators.columns import prefix_columns
from leadvalue.operators.joins import look_up
from leadvalue.plans.families import CENSUS
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace


def build_zcta_features(sources: Sources) -> DataFrame:
    """Return the earliest loaded non-null value of each census column per ZCTA, including extra source columns."""
    deduplicated = first_non_null(
        sources.zcta_stats, ["zcta"], ["db_creation_date_time"], break_ties=True
    )
    return prefix_columns(deduplicated, CENSUS)


def build_county_features(sources: Sources) -> DataFrame:
    """Return one location per ZCTA that has both a ZIP and a known county, using its lowest ZIP and FIPS code.

    Cities depend only on the ZIP and counties only on the ZCTA-to-county mapping, so each side is deduplicated
    before the join to avoid a Cartesian product of a ZCTA's ZIPs and counties.
    """
    cities = sources.zip_crosswalk.selectExpr(
        "zcta", "zip_code", "po_name AS city", "state"
    )
    county_names = sources.dimension("county").select(
        "code", "sk", county_name(F.col("descr")).alias("county")
    )
    zcta_to_fips = sources.dimension("zcta_county").selectExpr(
        "code AS zcta", "descr AS fips", "descr AS fips_order"
    )
    county_names = first_non_null(county_names, ["code"], ["sk"])
    counties = look_up(
        zcta_to_fips, county_names, {"fips": "code"}, how="inner", usually_small=True
    )
    cities = first_non_null(cities, ["zcta"], ["zip_code"])
    counties = first_non_null(counties, ["zcta"], ["fips_order"])
    return look_up(
        cities, counties, ["zcta"], how="inner", usually_small=True, one_to_one=True
    )


def zcta_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the census loads to one row of demographics per ZCTA, and save the result."""
    features = build_zcta_features(Sources.from_folder(spark, data_dir, settings))
    return Workspace.for_job(spark, "zcta_features", settings).save(
        "zcta_features", features
    )


def county_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve one city, state and county for each ZCTA."""
    return build_county_features(Sources.from_folder(spark, data_dir, settings))
