"""Label sales with their commission value, using the manually maintained state or flat rate schedule."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.commission import (
    commission_value,
    customer_type,
    first_year_rate,
)
from leadvalue.operators.joins import look_up
from leadvalue.plans.sales.preparation import build_prepared_sales, repartition_sales
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.sources.schemas import LABEL

logger = logging.getLogger(__name__)

NATIONAL = "National"
_NEW, _REPLACEMENT, _RENEWAL = _RATES = (
    "year1_commission_new",
    "year1_replacement_commission",
    "year2_commission",
)


def build_rate_card(rates_df: DataFrame) -> DataFrame:
    """Average the ``by_state`` schedule's rates to one row per carrier and state."""
    state_rates_df = rates_df.filter("schedule = 'by_state'").dropna(
        subset=["carrier", "state"]
    )
    mean_rates_df = state_rates_df.groupBy("carrier", "state").agg(
        *(F.avg(rate).alias(rate) for rate in _RATES)
    )
    return mean_rates_df.dropna(how="all", subset=list(_RATES))


def build_flat_rates(rates_df: DataFrame) -> DataFrame:
    """Return one row per carrier in the flat schedule, with its source row count in ``rate_rows``.

    Carriers with multiple rows get null rates because the correct row cannot be determined.
    """
    is_unique = F.count("*") == 1
    return (
        rates_df.filter("schedule = 'flat' AND carrier IS NOT NULL")
        .groupBy("carrier")
        .agg(
            F.count("*").alias("rate_rows"),
            *(F.when(is_unique, F.max(rate)).alias(rate) for rate in (_NEW, _RENEWAL)),
        )
    )


def price_by_state(sales_df: DataFrame, rate_card_df: DataFrame) -> DataFrame:
    """Compute ``ltv`` from the carrier's state rates, falling back to its national rates.

    The fallback applies to whole rows: a null rate in a state row is not filled from the national
    row. Also adds ``customer_type`` and ``rate_source`` (``state``, ``national`` or ``none``).
    """
    rates_df = rate_card_df.select(
        "carrier", "state", F.struct(*_RATES).alias("_local")
    )
    national_rates_df = rates_df.filter(F.col("state") == NATIONAL).selectExpr(
        "carrier", "_local AS _national"
    )
    df = sales_df.withColumns(
        {"customer_type": customer_type(F.col("age")), "_state": F.upper("state")}
    )
    df = look_up(
        df, rates_df, {"carrier_hc": "carrier", "_state": "state"}, usually_small=True
    )
    df = look_up(df, national_rates_df, {"carrier_hc": "carrier"}, usually_small=True)

    rates = F.coalesce("_local", "_national")
    year1_rate = first_year_rate(
        F.col("customer_type"), rates[_NEW], rates[_REPLACEMENT]
    )
    rate_source = (
        F.when(F.isnotnull("_local"), "state")
        .when(F.isnotnull("_national"), "national")
        .otherwise("none")
    )
    ltv = commission_value(F.col("duration_in_months"), year1_rate, rates[_RENEWAL])
    return df.withColumns({"rate_source": rate_source, LABEL: ltv}).drop(
        "_state", "_local", "_national"
    )


def price_flat(sales_df: DataFrame, flat_rates_df: DataFrame) -> DataFrame:
    """Compute ``ltv`` from the carrier's flat first-year and renewal rates, and add its ``rate_rows`` count."""
    joined_df = look_up(
        sales_df, flat_rates_df, {"carrier_hc": "carrier"}, usually_small=True
    )
    ltv = commission_value(F.col("duration_in_months"), F.col(_NEW), F.col(_RENEWAL))
    return joined_df.withColumns(
        {"rate_rows": F.coalesce("rate_rows", F.lit(0)), LABEL: ltv}
    ).drop(_NEW, _RENEWAL)


def build_state_priced_sales(sources: Sources) -> DataFrame:
    """Return the prepared sales priced by state and customer type."""
    return price_by_state(
        build_prepared_sales(sources), build_rate_card(sources.commission_rates)
    )


def build_flat_priced_sales(sources: Sources) -> DataFrame:
    """Return the prepared sales priced with the flat rate schedule."""
    return price_flat(
        build_prepared_sales(sources), build_flat_rates(sources.commission_rates)
    )


def rate_card(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the manually maintained commission rates to one row per carrier and state."""
    return build_rate_card(
        Sources.from_folder(spark, data_dir, settings).commission_rates
    )


def sales_ltv_by_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sale's LTV from its carrier's state or national rates."""
    priced_df = build_state_priced_sales(Sources.from_folder(spark, data_dir, settings))
    return priced_df.selectExpr(
        "sale_id", "carrier_hc AS carrier", "customer_type", "rate_source", LABEL
    )


def sales_ltv_flat(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sale's LTV from its carrier's flat rates and save the labelled sales as CSV.

    Duplicate carriers in the flat schedule are reported, and their sales are left unpriced.
    """
    sources = Sources.from_folder(spark, data_dir, settings)
    workspace = Workspace.for_job(spark, "sales_ltv_flat", settings)
    duplicates_df = (
        build_flat_rates(sources.commission_rates)
        .filter("rate_rows > 1")
        .select("carrier", "rate_rows")
    )
    duplicate = workspace.save("repeated_flat_carriers", duplicates_df).first()
    if duplicate:
        logger.warning(
            "Repeated carriers such as %s stay unpriced; see repeated_flat_carriers.",
            duplicate.carrier,
        )
    workspace.save_csv(
        "labelled_sales", build_flat_priced_sales(repartition_sales(sources))
    )
    return build_flat_priced_sales(sources).selectExpr(
        "sale_id", "carrier_hc AS carrier", "rate_rows", LABEL
    )
