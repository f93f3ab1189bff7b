"""Shapley values for a single tree, using lookup tables of the integral described in ``shapley``.

A leaf's contribution to a row's values depends only on the row's *pattern*: a bitmask with one bit per feature on the
leaf's path, set if the row meets all conditions on that feature (Yang 2021). The integral is therefore evaluated once
per pattern instead of once per row. Tables of adjacent leaves are merged up to a size limit, so a single lookup covers
an entire subtree.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np

from leadvalue.models.forest import Forest

# A leaf's table doubles in size with every feature on its path.
DEEPEST_TABLED = 13
# Small enough for one feature's table to fit in the CPU cache and be indexed with 16 bits.
_MAX_TABLE_ENTRIES = 2**15
_MIN_FRACTION = 1e-300


class _Branch(NamedTuple):
    """A subtree's lookup ``table``, indexed by feature, split decisions within the subtree, and ancestor pattern.

    ``choices`` holds each row's encoded split decisions.
    """

    features: list[int]
    table: np.ndarray
    choices: np.ndarray | int


def add_precomputed_attributions(
    tree: Forest,
    branch_fractions: np.ndarray,
    columns: np.ndarray,
    attributions: np.ndarray,
) -> None:
    """Add a tree's Shapley values to ``attributions`` in place. Like ``columns``, it has one row per feature."""
    features = tree.feature.tolist()
    children = tree.children.tolist()
    child_fractions = branch_fractions.tolist()
    buffer = np.empty(columns.shape[1])

    def add_contributions(branch: _Branch, patterns: np.ndarray) -> None:
        indices = (branch.choices * branch.table.shape[2] + patterns).astype(np.intp)
        for feature, table in zip(branch.features, branch.table):
            feature_attributions = attributions[feature]
            feature_attributions += table.take(indices, out=buffer, mode="wrap")

    def visit(
        node: int, fractions: dict[int, float], patterns: np.ndarray
    ) -> _Branch | None:
        """Return the subtree's lookup table. If it would be too large, add its contributions and return None."""
        if children[node][0] == node:
            return _Branch(
                list(fractions),
                _build_leaf_table(tree.value[node], list(fractions.values())),
                0,
            )
        feature = features[node]
        goes_left = tree.goes_left(node, columns[features[node]]).astype(np.uint16)
        bit = np.uint16(1 << [*fractions, feature].index(feature))
        met = patterns if feature in fractions else patterns | bit
        left_bit = goes_left * bit
        patterns_by_side = met & (left_bit | ~bit), met & ~left_bit
        branches = [
            visit(
                child,
                fractions | {feature: fractions.get(feature, 1.0) * fraction},
                side_patterns,
            )
            for child, fraction, side_patterns in zip(
                children[node], child_fractions[node], patterns_by_side
            )
        ]
        left, right = branches
        if (
            left
            and right
            and 2 * left.table.shape[1] * right.table.shape[1] << len(fractions)
            <= _MAX_TABLE_ENTRIES
        ):
            return _merge_branches(
                left, right, goes_left, _child_patterns(len(fractions), int(bit))
            )
        for branch, side_patterns in zip(branches, patterns_by_side):
            if branch:
                add_contributions(branch, side_patterns)
        return None

    root_patterns = np.zeros(columns.shape[1], np.uint16)
    if root_branch := visit(0, {}, root_patterns):
        add_contributions(root_branch, root_patterns)


def _build_leaf_table(value: float, fractions: list[float]) -> np.ndarray:
    t, weights, is_met, indicators = _quadrature(len(fractions))
    fraction = np.maximum(fractions, _MIN_FRACTION)
    unmet_factors = (1 - t) * fraction
    met_factors = unmet_factors + t
    products = np.exp(
        np.log(np.concatenate([met_factors, unmet_factors], axis=1)) @ indicators
    )
    weights = weights * value
    unmet_weights = weights / (t - 1)
    table = (weights * (1 - fraction) / met_factors - unmet_weights).T @ products
    table *= is_met
    table += unmet_weights.T @ products
    return table[:, None]


def _merge_branches(
    left: _Branch, right: _Branch, goes_left: np.ndarray, patterns: np.ndarray
) -> _Branch:
    """Merge two child lookup tables into their parent's. Both children must list their path features first."""
    features = list(dict.fromkeys(left.features + right.features))
    n_shared = left.table.shape[2].bit_length() - 1
    lhs = left.table.take(patterns, axis=2)[:, :, None]
    rhs = right.table.take(patterns[::-1], axis=2)[:, None]
    table = np.empty((len(features), lhs.shape[1], *rhs.shape[2:]))
    np.add(lhs[:n_shared], rhs[:n_shared], out=table[:n_shared])
    table[n_shared : len(lhs)], table[len(lhs) :] = lhs[n_shared:], 0
    for feature, feature_table in zip(right.features[n_shared:], rhs[n_shared:]):
        table[features.index(feature)] += feature_table
    decisions = (left.choices * rhs.shape[2] + right.choices) * 2 + goes_left
    return _Branch(
        features, table.reshape(len(features), -1, patterns.shape[1]), decisions
    )


@functools.cache
def _child_patterns(n_features: int, bit: int) -> np.ndarray:
    """Map each parent pattern to a child's pattern: first for rows routed to its sibling, then for its own rows."""
    patterns = np.arange(2**n_features)
    return np.stack(
        [patterns & ~bit, patterns | bit if bit == len(patterns) else patterns]
    )


@functools.cache
def _quadrature(n_features: int) -> tuple[np.ndarray, ...]:
    """Return the Gauss-Legendre points and weights on [0, 1], and two indicator matrices.

    The first marks the features whose conditions each pattern meets. The second stacks it on top of its complement.
    """
    points, weights = np.polynomial.legendre.leggauss((n_features + 1) // 2)
    is_met = (np.arange(2**n_features) >> np.arange(n_features)[:, None] & 1).astype(
        float
    )
    return (
        (points[:, None] + 1) / 2,
        weights[:, None] / 2,
        is_met,
        np.vstack([is_met, 1 - is_met]),
    )
