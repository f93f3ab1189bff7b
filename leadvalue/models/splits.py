"""Histogram-based split finding for a single tree; ``growing`` distributes this work across tasks."""

from __future__ import annotations

import dataclasses
import functools
import itertools
import math
from collections.abc import Callable, Sequence

import numpy as np

from leadvalue.models.forest import Forest
from leadvalue.models.recipe import Recipe

# Maps row indices to the ``histogram`` of those rows.
Count = Callable[[np.ndarray], np.ndarray]

BINS = 32
# Multiples of this step sum exactly, so splits do not depend on the order in which blocks are aggregated.
GRADIENT_STEP = 2.0**-24

_MIN_GAIN = 1e-12
_CELLS_PER_BATCH = 2**14
_ROWS_PER_BATCH = 2**13
_TRANSPOSE_BATCH_ROWS = 2**10
# At this row count and above, it is faster to build joint histograms of feature pairs and marginalize them.
_MIN_ROWS_FOR_PAIRING = 2500
_BINS_PER_BATCH = 2**15
_PACKED_SPLIT = np.dtype(
    [("node", "<i4"), ("feature", "<i4"), ("bins", "u1", BINS // 8), ("left", "<i4")]
)


@dataclasses.dataclass
class GrowingTree:
    """A decision tree under construction. ``coded`` holds the indices of the categorical features.

    Attributes:
        splits: Batches of node ids, each with their split features, left-bin masks, and left child ids.
    """

    coded: np.ndarray
    recipe: Recipe
    splits: list[tuple[np.ndarray, ...]] = dataclasses.field(default_factory=list)
    n_nodes: int = 1
    depth: int = 0

    def may_split(self, depth: int, n_rows: int | np.ndarray) -> bool | np.ndarray:
        """Return whether the depth, leaf count and leaf size limits allow splitting nodes of this depth and size."""
        return (depth < self.recipe.depth and self._spare_leaves() != 0) & (
            n_rows >= 2 * self.recipe.min_leaf_rows
        )

    def add_splits(
        self, nodes: np.ndarray, depth: int, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Apply the ``find_best_splits`` candidates with enough gain; return each node's left child, 0 if unsplit."""
        gain, feature, goes_left, child_sizes = candidates
        (eligible,) = np.nonzero(
            gain / child_sizes.sum(axis=1) > max(self.recipe.min_gain, _MIN_GAIN)
        )
        selected = eligible[np.argsort(-gain[eligible], kind="stable")][
            : self._spare_leaves()
        ]
        left = np.zeros(len(gain), np.intp)
        if len(selected):
            left[selected] = self.n_nodes + 2 * np.arange(len(selected))
            self.splits.append(
                (
                    nodes[selected],
                    feature[selected],
                    goes_left[selected],
                    left[selected],
                )
            )
            self.n_nodes, self.depth = self.n_nodes + 2 * len(selected), max(
                self.depth, depth + 1
            )
        return left

    def packed(self) -> bytes:
        """Serialize the splits to the compact binary format read by ``graft``."""
        records = np.zeros(self.n_nodes // 2, _PACKED_SPLIT)
        if self.splits:
            records["node"], records["feature"], bins, records["left"] = map(
                np.concatenate, zip(*self.splits)
            )
            records["bins"] = np.packbits(bins, axis=1)
        return records.tobytes()

    def graft(self, node: int, depth: int, subtree: bytes) -> None:
        """Replace a leaf with a subtree that was serialized by ``packed`` and extends to the given depth."""
        records = np.frombuffer(subtree, _PACKED_SPLIT)
        node_ids = np.append(node, self.n_nodes + np.arange(2 * len(records)))
        bins = np.unpackbits(records["bins"], axis=1).view(bool)
        self.splits.append(
            (
                node_ids[records["node"]],
                records["feature"],
                bins,
                node_ids[records["left"]],
            )
        )
        self.n_nodes, self.depth = self.n_nodes + 2 * len(records), max(
            self.depth, depth
        )

    def as_forest(self) -> Forest:
        """Convert the current tree to a ``Forest``. Thresholds are bin indices, and leaf values are not yet set."""
        feature = np.zeros(self.n_nodes, np.intp)
        goes_left = np.zeros((self.n_nodes, BINS), bool)
        children = np.repeat(np.arange(self.n_nodes, dtype=np.int32), 2).reshape(-1, 2)
        for nodes, features, bins, left in self.splits:
            feature[nodes], goes_left[nodes], children[nodes] = (
                features,
                bins,
                left[:, None] + [0, 1],
            )
        is_categorical = np.isin(feature, self.coded) & goes_left.any(axis=1)
        level_set = np.where(is_categorical, np.cumsum(is_categorical) - 1, -1).astype(
            np.int32
        )
        threshold = np.maximum(goes_left.sum(axis=1) - 1, 0).astype(np.uint8)
        tree_metadata = np.array([0]), np.array([self.depth])
        feature = feature.astype(np.min_scalar_type(feature.max()))
        unset = np.zeros(self.n_nodes, np.uint8)
        return Forest(
            *tree_metadata,
            feature,
            threshold,
            level_set,
            goes_left[is_categorical],
            children,
            unset,
            unset,
        )

    def _spare_leaves(self) -> int | None:
        return (
            self.recipe.max_leaves and self.recipe.max_leaves - (self.n_nodes + 1) // 2
        )


def choose_splits(
    bins: np.ndarray,
    gradients: np.ndarray,
    sampled_rows: np.ndarray,
    categorical: np.ndarray,
    recipe: Recipe,
    root: np.ndarray | None = None,
    columns: np.ndarray | None = None,
) -> GrowingTree:
    """Grow a tree from ``sampled_rows``, choosing the splits that most reduce the variance of ``gradients``.

    Uses histogram subtraction: only the smaller child is scanned, and its sibling's histogram is the parent's minus it.

    Args:
        root: The precomputed histogram of ``sampled_rows``, if available.
        columns: The result of ``to_column_major(bins)``, worth computing when several trees share the same bins.
    """
    tree = GrowingTree(categorical, recipe)
    columns = bins.T if columns is None else columns
    if not tree.may_split(0, len(sampled_rows)):
        return tree
    # Growing small batches depth-first keeps few histograms in memory. A leaf limit requires level-wise growth.
    batch_size = recipe.max_leaves or max(_BINS_PER_BATCH // (bins.shape[1] * BINS), 1)
    pending = [
        (
            0,
            [
                (
                    0,
                    sampled_rows,
                    histogram(bins, gradients, sampled_rows) if root is None else root,
                )
            ],
        )
    ]
    while pending:
        depth, batch = pending.pop()
        nodes, node_rows, histograms = zip(*batch)
        _, feature, goes_left, _ = candidates = find_best_splits(
            histograms, categorical, recipe.min_leaf_rows
        )
        left, children = tree.add_splits(np.array(nodes), depth, candidates), []
        for i in np.flatnonzero(left):
            rows = node_rows[i]
            is_left = goes_left[i].take(columns[feature[i]][rows])
            siblings = (left[i], rows.compress(is_left)), (
                left[i] + 1,
                rows.compress(~is_left),
            )
            smaller, larger = sorted(siblings, key=lambda child: len(child[1]))
            if tree.may_split(depth + 1, len(larger[1])):
                smaller_hist = histogram(bins, gradients, smaller[1])
                children.append((*larger, histograms[i] - smaller_hist))
                if tree.may_split(depth + 1, len(smaller[1])):
                    children.append((*smaller, smaller_hist))
        pending += [
            (depth + 1, children[start : start + batch_size])
            for start in range(0, len(children), batch_size)
        ]
    return tree


def to_column_major(bins: np.ndarray) -> np.ndarray:
    """Return a transposed copy with one row per feature, which improves cache locality when splitting a node."""
    columns = np.empty(bins.shape[::-1], bins.dtype)
    for start in range(0, len(bins), _TRANSPOSE_BATCH_ROWS):
        columns[:, start : start + _TRANSPOSE_BATCH_ROWS] = bins[
            start : start + _TRANSPOSE_BATCH_ROWS
        ].T
    return columns


def histogram(bins: np.ndarray, gradients: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute the row count and gradient sum per feature and bin for the given ``rows``."""
    hist = np.zeros((2, bins.shape[1], BINS))
    pending = [
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    ]
    while pending:
        batch = pending.pop()
        terms = gradients.take(batch)
        # Each row adds an offset larger than the sum of absolute gradients, so one float packs a bin's count and sum.
        offset = 2.0 ** math.frexp(2 * np.abs(terms).sum() + 1)[1]
        if len(batch) > 1 and (len(batch) + 1) * offset > GRADIENT_STEP * 2**53:
            pending += np.array_split(batch, 2)
            continue
        sum_by_bin = (
            _sums_by_pair if len(batch) >= _MIN_ROWS_FOR_PAIRING else _sums_by_cell
        )
        packed_sums = sum_by_bin(bins.take(batch, axis=0), terms + offset)
        counts = np.rint(packed_sums / offset)
        hist[0] += counts
        hist[1] += packed_sums - counts * offset
    return hist


def _sums_by_cell(bins: np.ndarray, terms: np.ndarray) -> np.ndarray:
    width = bins.shape[1]
    offsets = np.arange(0, width * BINS, BINS, np.min_scalar_type(width * BINS))
    step = max(_CELLS_PER_BATCH // width, 1)
    chunks = (slice(start, start + step) for start in range(0, len(bins), step))
    sums = (
        np.bincount(
            (bins[chunk] + offsets).ravel(), terms[chunk].repeat(width), width * BINS
        )
        for chunk in chunks
    )
    return functools.reduce(np.add, sums).reshape(width, BINS)


def _sums_by_pair(bins: np.ndarray, terms: np.ndarray) -> np.ndarray:
    width, ones = bins.shape[1], np.ones(BINS)
    pairs = np.ascontiguousarray(
        np.hstack([bins, bins[:, :1]]) if width % 2 else bins, np.uint8
    ).view("<u2")
    codes = pairs - (pairs >> 8) * (256 - BINS)
    joint_hist = np.empty((codes.shape[1], BINS * BINS))
    for i, pair_codes in enumerate(codes.T):
        joint_hist[i] = np.bincount(pair_codes, terms, BINS * BINS)
    joint_hist = joint_hist.reshape(-1, BINS, BINS)
    return np.hstack([ones @ joint_hist, joint_hist @ ones]).reshape(-1, BINS)[:width]


def find_best_splits(
    histograms: Sequence[np.ndarray], categorical: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each node's best split: its squared error reduction, feature, left-bin mask and child row counts."""
    nodes = np.arange(len(histograms))
    counts, centered_sums = stats = np.empty(
        (2, BINS, len(nodes), histograms[0].shape[1])
    )
    for node, hist in enumerate(histograms):
        stats[:, :, node] = hist.swapaxes(1, 2)
    total = counts[:, :, :1].sum(axis=0)
    centered_sums -= counts * (centered_sums[:, :, :1].sum(axis=0) / total)
    # The optimal subset of levels is always contiguous when the levels are sorted by their mean (Fisher 1958).
    level_order = np.argsort(
        centered_sums[:, :, categorical] / (counts[:, :, categorical] + 1),
        axis=0,
        kind="stable",
    )
    stats[..., categorical] = stats[:, level_order, nodes[:, None], categorical]
    # Take cumulative sums, so each bin holds the left child's totals for a split after that bin.
    for previous, current in (
        *itertools.pairwise(counts),
        *itertools.pairwise(centered_sums),
    ):
        current += previous

    size_product = total - counts
    gains = np.square(centered_sums, out=centered_sums)
    size_product *= counts
    gains *= size_product >= min_leaf_rows * (total - min_leaf_rows)
    gains /= np.maximum(size_product, 1, out=size_product)
    feature = gains.max(axis=0).argmax(axis=1)
    split_bin = gains[:, nodes, feature].argmax(axis=0)
    goes_left = np.arange(BINS) <= split_bin[:, None]
    node, categorical_index = np.nonzero(feature[:, None] == categorical)
    goes_left[node[:, None], level_order[:, node, categorical_index].T] = goes_left[
        node
    ]
    best = split_bin, nodes, feature
    return (
        gains[best] * total.ravel(),
        feature,
        goes_left,
        np.column_stack([counts[best], total.ravel() - counts[best]]),
    )
