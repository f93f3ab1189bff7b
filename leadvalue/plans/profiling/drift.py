"""Feature drift detection between incoming applications and the training set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.dates import parse_date_key
from leadvalue.operators.columns import numeric_columns, quote, coalesce_columns
from leadvalue.operators.joins import look_up
from leadvalue.operators.ordering import add_exclusive_cumsum
from leadvalue.operators.profile import name_at
from leadvalue.operators.splits import TRAIN, filter_split
from leadvalue.plans.features.table import open_feature_table
from leadvalue.plans.inputs.real import ROW_NO, training_table_to_model_input
from leadvalue.plans.inputs.tables import feature_names
from leadvalue.plans.labels.label_file import clean_labels
from leadvalue.plans.labels.training import attach_labels
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources
from leadvalue.storage import store_lookup

NUMERIC_BINS = 10
# A category gets its own bin if it appears in at least 1/N of the baseline rows.
COMMON_CATEGORY_DENOMINATOR = 100
# Lower bound on bin fractions, to keep the logarithm finite for empty bins.
MIN_BIN_FRACTION = 0.0001


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each feature's monthly population stability index against the training set; over 0.25 is major drift."""
    sources = Sources.from_folder(spark, data_dir, settings)
    features = open_feature_table(sources, settings)
    features = store_lookup(features) if settings.rebuild_features else features
    labelled_df = attach_labels(
        features, clean_labels(sources.ltv_labels), settings
    ).dropna(subset="application_id")
    baseline_df = filter_split(
        training_table_to_model_input(labelled_df, settings), TRAIN
    )

    month = F.date_format(parse_date_key(F.col("sk_submitted_date")), "yyyy-MM").alias(
        "submitted_month"
    )
    months = sources.applications.select("application_id", month).distinct()
    current_df = look_up(
        coalesce_columns(features, settings.unite_tokens),
        months,
        ["application_id"],
        one_to_one=True,
    )
    return stability_index(
        current_df, baseline_df, feature_names(baseline_df, [ROW_NO]), "submitted_month"
    )


def stability_index(
    df: DataFrame, baseline_df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Compute each group's PSI against the baseline, binning by exact deciles or frequent categories.

    Nulls get a separate bin. The result is empty if the baseline is empty.
    """
    value_counts = store_lookup(
        _cells(baseline_df, columns).groupBy("position", "number", "text").count()
    )
    n_baseline = value_counts.filter("position = 0").agg(F.sum("count")).first()[0] or 0
    common_df = value_counts.filter(
        F.col("count") * COMMON_CATEGORY_DENOMINATOR >= n_baseline
    ).select("position", "text")
    bins = (
        _deciles(value_counts)
        .unionByName(common_df, allowMissingColumns=True)
        .groupBy("position")
    )
    bins = store_lookup(
        bins.agg(
            F.collect_list("number").alias("cuts"),
            F.collect_list("text").alias("texts"),
        )
    )

    def count_by_bin(
        long_df: DataFrame, key_cols: list[str], output_col: str
    ) -> DataFrame:
        bin_sql = """CASE WHEN number IS NOT NULL THEN size(filter(coalesce(cuts, array()), cut -> cut < number))
                          WHEN text IS NOT NULL THEN coalesce(array_position(texts, text), 0) ELSE -1 END AS bin"""
        binned = look_up(long_df, bins, ["position"], usually_small=True).groupBy(
            *key_cols, F.expr(bin_sql)
        )
        bin_counts = F.map_from_entries(F.collect_list(F.struct("bin", "count")))
        return (
            binned.agg(F.sum("count").alias("count"))
            .groupBy(*key_cols)
            .agg(bin_counts.alias(output_col))
        )

    observed_df = count_by_bin(
        _cells(df, columns, group_col).withColumn("count", F.lit(1)),
        [group_col, "position"],
        "observed",
    )
    joined_df = look_up(
        observed_df,
        count_by_bin(value_counts, ["position"], "expected"),
        ["position"],
        how="inner",
    )
    p = f"greatest(seen / n_rows, {MIN_BIN_FRACTION}D)"
    q = f"greatest(usual / {max(n_baseline, 1)}, {MIN_BIN_FRACTION}D)"
    psi_terms = f"map_zip_with(observed, expected, (bin, seen, usual) -> ({p} - {q}) * ln({p} / {q}))"
    return joined_df.withColumn(
        "n_rows", F.expr("aggregate(map_values(observed), 0L, (a, b) -> a + b)")
    ).select(
        group_col,
        name_at(F.col("position"), columns).alias("feature"),
        "n_rows",
        F.expr("coalesce(observed[-1], 0) AS n_null"),
        F.expr(
            f"aggregate(sort_array(map_values({psi_terms})), 0D, (a, b) -> a + b) AS psi"
        ),
    )


def _cells(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    numeric_cols = set(numeric_columns(df))
    struct_exprs = (
        f"struct({position}, double({quote(name) if name in numeric_cols else 'NULL'}),"
        f" string({'NULL' if name in numeric_cols else quote(name)}))"
        for position, name in enumerate(columns)
    )
    return df.selectExpr(
        *id_cols,
        f"inline(array({', '.join(struct_exprs)})) AS (position, number, text)",
    )


def _deciles(value_counts: DataFrame) -> DataFrame:
    """Return one row per decile boundary of each numeric feature, computed from its value counts."""
    cumsum_df = add_exclusive_cumsum(
        value_counts.dropna(subset="number"),
        ["position", "number"],
        F.col("count"),
        "before",
    )
    rank_ranges = cumsum_df.groupBy("position").agg(
        F.min("before").alias("start"), F.sum("count").alias("total")
    )
    rank = f"start + (k * total + {NUMERIC_BINS - 1}) DIV {NUMERIC_BINS}"
    matching_deciles = f"filter(sequence(1, {NUMERIC_BINS - 1}), k -> {rank} > before AND {rank} <= before + count)"
    joined_df = look_up(
        cumsum_df,
        store_lookup(rank_ranges),
        ["position"],
        how="inner",
        usually_small=True,
    )
    return joined_df.selectExpr(
        "position", "number", f"explode({matching_deciles})"
    ).select("position", "number")
