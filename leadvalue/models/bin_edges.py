"""Compute feature bin edges from exact value counts over the full dataset."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.models.boosting import Binning
from leadvalue.models.splits import BINS
from leadvalue.models.vectors import SparseEntries, to_matrix, is_sparse
from leadvalue.session import add_package_to_worker_path
from leadvalue.storage import cut_lineage


def fit_binning(
    df: DataFrame, vector_col: str, n_features: int, categorical_features: Sequence[int]
) -> Binning:
    """Place bin edges midway between distinct values, or just above quantiles if there are more values than bins."""
    add_package_to_worker_path(df.sparkSession)
    counts = df.select(vector_col).mapInArrow(
        _count_values, "feature long, value double, n long"
    )
    counts = counts.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    # The sorted values are range-partitioned, so no task has to hold all values of a feature.
    sorted_counts = cut_lineage(
        counts.orderBy("feature", "value").withColumn("slice", F.spark_partition_id())
    )
    partition_stats = (
        sorted_counts.groupBy("feature", "slice")
        .agg(F.sum("n"), F.count("*"))
        .collect()
    )

    (n_rows, n_values), rows_before = np.zeros((2, n_features), np.int64), {}
    for feature, partition_id, row_count, value_count in sorted(partition_stats):
        rows_before[feature, partition_id] = int(n_rows[feature])
        n_rows[feature] += row_count
        n_values[feature] += value_count
    ranks = (n_rows[0] - 1) * np.arange(1, BINS) // BINS
    select_fn = functools.partial(
        _select_quantile_candidates, rows_before, n_values <= BINS, ranks
    )
    candidates = (
        sorted_counts.mapInArrow(
            select_fn, "feature long, value double, rows_up_to long"
        )
        .toArrow()
        .to_pandas()
    )

    edges = np.full((n_features, BINS - 1), np.inf)
    for feature, group in candidates.sort_values("value").groupby("feature"):
        values = group["value"].to_numpy()
        splits = values[:-1] / 2 + values[1:] / 2
        if n_values[feature] > BINS:
            splits = np.unique(
                splits.take(
                    np.searchsorted(group["rows_up_to"], ranks, side="right"),
                    mode="clip",
                )
            )
        edges[feature, : len(splits)] = splits
    edges[list(categorical_features)] = np.arange(BINS - 1) + 0.5
    return Binning(edges, np.array(categorical_features, np.intp))


def _count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if is_sparse(batch[0]):
            yield from _count_cells(SparseEntries.of(batch[0]))
            continue
        sorted_values = np.sort(to_matrix(batch[0]).T)
        is_first = np.ones(sorted_values.shape, bool)
        is_first[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
        starts = np.flatnonzero(is_first)
        counts = np.diff(starts, append=sorted_values.size)
        yield pa.record_batch(
            {
                "feature": starts // len(batch),
                "value": sorted_values[is_first],
                "n": counts,
            }
        )


def _count_cells(entries: SparseEntries) -> Iterator[pa.RecordBatch]:
    table = pa.table(
        {"feature": entries.features.astype(np.int64), "value": entries.values}
    )
    counts = table.group_by(["feature", "value"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    yield from counts.select(["feature", "value", "count_all"]).rename_columns(
        ["feature", "value", "n"]
    ).to_batches()
    n_zeros = entries.shape[0] - np.bincount(
        entries.features, minlength=entries.shape[1]
    )
    features = np.flatnonzero(n_zeros)
    yield pa.record_batch(
        {"feature": features, "value": np.zeros(len(features)), "n": n_zeros[features]}
    )


def _select_quantile_candidates(
    rows_before: Mapping[tuple[int, int], int],
    has_few: np.ndarray,
    ranks: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter sorted counts to the values at ``ranks``, their neighbours, and the values at partition boundaries."""
    candidates: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for key, group in batch.to_pandas().groupby(["feature", "slice"]):
            values, cum_counts = candidates.get(
                key, (np.zeros(0), np.zeros(0, np.int64))
            )
            offset = cum_counts[-1] if len(cum_counts) else rows_before[key]
            values = np.append(values, group["value"])
            cum_counts = np.append(cum_counts, offset + group["n"].to_numpy().cumsum())
            if not has_few[key[0]]:
                idx = np.searchsorted(cum_counts, ranks, side="right")
                keep_idx = np.unique(
                    np.clip(
                        [0, *idx, *(idx + 1), len(values) - 2, len(values) - 1],
                        0,
                        len(values) - 1,
                    )
                )
                values = values[keep_idx]
                cum_counts = cum_counts[keep_idx]
            candidates[key] = values, cum_counts
    for (feature, _), (values, cum_counts) in candidates.items():
        yield pa.record_batch(
            {
                "feature": np.full(len(values), feature),
                "value": values,
                "rows_up_to": cum_counts,
            }
        )
