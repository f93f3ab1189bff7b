"""Build histograms for nodes with overlapping rows, without recounting a row for every node that contains it.

Within a small batch of nodes, rows are grouped by *membership pattern*: the set of nodes that contain them. Each
pattern is counted once, and a node's histogram is the sum over its patterns. Gradient sums are exact, so the result is
identical to building each node's histogram separately.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from leadvalue.models.splits import Count

# One bit per node, so a membership pattern fits in a byte.
_NODES_PER_BATCH = 8
# Allocating and merging a histogram costs about as much as counting this many rows.
_ROWS_PER_PATTERN = 250
_MIN_OVERLAP = 1.5


def bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    """Return the row indices that are set in a packed bitmap."""
    return np.flatnonzero(np.unpackbits(bitmap).view(bool))


def build_histograms(
    histogram_fn: Count, bitmaps: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each node's histogram from its packed row bitmap. Overlapping nodes should be adjacent."""
    bitmaps = iter(bitmaps)
    while batch := list(itertools.islice(bitmaps, _NODES_PER_BATCH)):
        yield from _build_histogram_batch(histogram_fn, batch)


def _build_histogram_batch(
    histogram_fn: Count, bitmaps: Sequence[np.ndarray]
) -> list[np.ndarray]:
    rows, masks = bitmap_to_indices(functools.reduce(operator.or_, bitmaps)), list(
        map(np.unpackbits, bitmaps)
    )
    if sum(map(np.count_nonzero, masks)) <= _MIN_OVERLAP * len(rows):
        return [histogram_fn(np.flatnonzero(mask.view(bool))) for mask in masks]
    patterns = sum(mask * np.uint8(1 << bit) for bit, mask in enumerate(masks)).take(
        rows
    )
    sizes = np.bincount(patterns)
    if np.count_nonzero(sizes) * _ROWS_PER_PATTERN > len(rows):
        mid = len(bitmaps) // 2
        return _build_histogram_batch(
            histogram_fn, bitmaps[:mid]
        ) + _build_histogram_batch(histogram_fn, bitmaps[mid:])

    rows, ends = rows.take(patterns.argsort(kind="stable")), sizes.cumsum()
    histograms = [histogram_fn(rows[:0]) for _ in bitmaps]
    for pattern in np.flatnonzero(sizes).tolist():
        pattern_histogram = histogram_fn(
            rows[ends[pattern] - sizes[pattern] : ends[pattern]]
        )
        for bit, node_histogram in enumerate(histograms):
            if pattern >> bit & 1:
                node_histogram += pattern_histogram
    return histograms
