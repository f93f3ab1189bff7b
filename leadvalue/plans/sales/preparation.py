"""Sales data cleaning: date parsing and carrier name normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.dates import date_parts, parse_date_key
from leadvalue.operators.collapse import first_non_null
from leadvalue.operators.joins import look_up
from leadvalue.operators.sizing import ensure_parallelism
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace

_DATE_PARTS = ("weekday", "day", "month", "year")
INTERACTION_COLUMNS = tuple(f"interaction_{part}" for part in _DATE_PARTS)


def repartition_sales(sources: Sources) -> Sources:
    """Return sources with an unsplittable sales file repartitioned across all cores, for expensive per-row work."""
    return sources.replace(
        synthetic_sales=ensure_parallelism(sources.synthetic_sales, "sale_id")
    )


def expand_submitted_date(sales_df: DataFrame) -> DataFrame:
    """Parse the ``submitted_date`` key as a date and add its date part columns."""
    parsed_df = sales_df.withColumn(
        "submitted_date", parse_date_key(F.col("submitted_date"))
    )
    return parsed_df.withColumns(
        date_parts(F.col("submitted_date"), "interaction_", _DATE_PARTS)
    )


def normalize_carriers(sales_df: DataFrame, sources: Sources) -> DataFrame:
    """Replace known aliases in ``carrier_hc`` with canonical names. Aliases are not resolved transitively."""
    aliases_df = sources.dimension("carrier_alias").selectExpr(
        "code", "sk", "descr AS _usual_name"
    )
    joined_df = look_up(
        sales_df,
        first_non_null(aliases_df, ["code"], ["sk"]),
        {"carrier_hc": "code"},
        usually_small=True,
    )
    return joined_df.withColumn(
        "carrier_hc", F.coalesce("_usual_name", "carrier_hc")
    ).drop("_usual_name")


def build_prepared_sales(sources: Sources) -> DataFrame:
    """Return all sales rows and columns, with date parts added and carrier names normalized."""
    return normalize_carriers(expand_submitted_date(sources.synthetic_sales), sources)


def prepared_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean dates and carrier names, save the sales as CSV and return ``sale_id`` with the cleaned columns."""
    sources = Sources.from_folder(spark, data_dir, settings)
    workspace = Workspace.for_job(spark, "prepared_sales", settings)
    workspace.save_csv(
        "prepared_sales", build_prepared_sales(repartition_sales(sources))
    )
    return build_prepared_sales(sources).select(
        "sale_id", "submitted_date", *INTERACTION_COLUMNS, "carrier_hc"
    )


def carrier_names_seen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each distinct raw carrier name with its normalized name, to help identify missing aliases."""
    sources = Sources.from_folder(spark, data_dir, settings)
    name_counts_df = (
        sources.synthetic_sales.groupBy("carrier_hc")
        .count()
        .withColumn("raw_name", F.col("carrier_hc"))
    )
    return normalize_carriers(name_counts_df, sources).selectExpr(
        "raw_name",
        "carrier_hc AS carrier",
        "NOT (raw_name <=> carrier_hc) AS is_alias",
        "count AS n_sales",
    )
