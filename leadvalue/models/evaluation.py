"""Model-agnostic evaluation metrics for a DataFrame of labels and predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadvalue.models.model import PREDICTION, VARIANCE
from leadvalue.operators.columns import column
from leadvalue.operators.joins import look_up
from leadvalue.operators.ordering import add_ntile, exact_median
from leadvalue.operators.splits import SPLIT
from leadvalue.sources.schemas import LABEL

# Accuracy of percentile_approx in error_quantiles; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def error_metrics(
    scored: DataFrame,
    group_cols: Sequence[str] = (SPLIT,),
    label: str = LABEL,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute MAE, RMSE, R2, mean outputs and any ``extra_aggs`` per group, in one pass.

    ``r2`` is null if all labels are equal, and ``mean_stdev`` is null if there is no ``variance`` column.
    """
    actual = column(label)
    mse = F.avg((actual - F.col(PREDICTION)) ** 2)
    label_variance = F.when(F.min(actual) == F.max(actual), 0.0).otherwise(
        F.var_pop(actual)
    )
    stdev = (
        F.sqrt(VARIANCE) if VARIANCE in scored.columns else F.lit(None).cast("double")
    )
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        label_variance.alias("label_variance"),
        F.avg(_absolute_error(label)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, label_variance)).alias("r2"),
        F.avg(PREDICTION).alias("mean_prediction"),
        F.avg(stdev).alias("mean_stdev"),
        *extra_aggs,
    )


def with_median_error(
    metrics: DataFrame, scored: DataFrame, label: str = LABEL
) -> DataFrame:
    """Append the exact ``median_abs_error`` for each split. Unlike the other metrics, this sorts the errors."""
    medians = exact_median(scored, [SPLIT], _absolute_error(label), "median_abs_error")
    return look_up(metrics, medians, [SPLIT])


def adjusted_r2(r2: Column, n_train: int, n_features: int) -> Column:
    """Return R2 adjusted for the number of features, or null unless training rows outnumber parameters."""
    degrees_of_freedom = n_train - n_features - 1
    return (
        1 - (1 - r2) * (n_train - 1) / degrees_of_freedom
        if degrees_of_freedom > 0
        else F.lit(None).cast("double")
    )


def error_quantiles(
    scored: DataFrame, percentiles: Sequence[int], label: str = LABEL
) -> DataFrame:
    """Estimate absolute error percentiles for each split from a mergeable sketch, without sorting."""
    quantiles = F.percentile_approx(
        _absolute_error(label), [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        scored.groupBy(SPLIT)
        .agg(
            F.count("*").alias("n_rows"),
            F.lit(list(percentiles)).alias("pct"),
            quantiles.alias("abs_error"),
        )
        .select(SPLIT, "n_rows", F.inline(F.arrays_zip("pct", "abs_error")))
        .select(SPLIT, "pct", "n_rows", "abs_error")
    )


def lift_table(
    scored: DataFrame, keys: Sequence[str], parts: int = 10, label: str = LABEL
) -> DataFrame:
    """Split rows into equal-sized buckets by descending prediction, and report each bucket's mean label and lift.

    ``value_share`` is the cumulative share of the total label value, and ``lift`` is its ratio to the
    share expected from a random sample of the same size.
    """
    bucket_stats = (
        add_ntile(scored, [F.desc(PREDICTION), *keys], parts, "part_no")
        .groupBy("part_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(PREDICTION).alias("mean_prediction"),
            F.avg(label).alias("mean_label"),
        )
    )
    # With only one row per bucket, the cumulative sums can be computed over a single array.
    sorted_buckets = bucket_stats.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("parts")
    )
    value_share = _share_so_far("part.n_rows * part.mean_label")
    row_share = _share_so_far("part.n_rows")
    exploded_df = sorted_buckets.select(F.inline("parts"), "parts")
    return exploded_df.withColumns(
        {"value_share": value_share, "lift": value_share / row_share}
    ).drop("parts")


def calibration_table(
    scored: DataFrame, keys: Sequence[str], parts: int = 5, label: str = LABEL
) -> DataFrame:
    """Split rows into equal-sized buckets by ascending variance, and compare predicted and observed errors.

    With calibrated variances and normally distributed errors, the two RMSEs agree and ``within_two_stdev`` is 0.95.
    """
    error = _absolute_error(label)
    return (
        add_ntile(scored, [VARIANCE, *keys], parts, "part_no")
        .groupBy("part_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.sqrt(F.avg(VARIANCE)).alias("predicted_rmse"),
            F.sqrt(F.avg(error**2)).alias("observed_rmse"),
            F.avg((error <= 2 * F.sqrt(VARIANCE)).cast("int")).alias(
                "within_two_stdev"
            ),
        )
    )


def _share_so_far(value_expr: str) -> Column:
    cumulative_sum = f"aggregate(parts, 0D, (total, part) -> total + IF(part.part_no <= part_no, {value_expr}, 0))"
    return F.expr(
        f"try_divide({cumulative_sum}, aggregate(parts, 0D, (total, part) -> total + {value_expr}))"
    )


def _absolute_error(label: str) -> Column:
    return F.abs(column(label) - F.col(PREDICTION))
