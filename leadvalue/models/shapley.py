"""Shapley values of a forest for a batch of rows. This runs inside tasks; see ``ensemble``.

The values are the exact path-dependent ones of Lundberg, Erion and Lee (2018): a split on an absent feature averages
its branches by their row counts. Let ``met[j]`` be 1 if a row meets all conditions on feature ``j`` on the way to a
leaf, and ``share[j]`` the fraction of rows that do. The leaf's weight under a set of present features is then a
product of one factor per feature, and for such a game the Shapley value is an integral (Owen 1972)::

    (met[i] - share[i]) * integral over t in [0, 1] of the product over j != i of (t * met[j] + (1 - t) * share[j])

The integrand is a polynomial, so Gauss-Legendre quadrature with half as many points as levels is exact. As in Linear
TreeShap (Yu et al. 2022), the product is carried down a tree and its sum over the leaves back up, so each split is
visited once. There a row is in one of three states: it has already failed the split's feature, or goes left, or right.

Only very deep trees are walked like this for each row. ``shapley_tables`` gets the same values for the others faster.
"""

from __future__ import annotations

import itertools
import math

import numpy as np

from leadvalue.models.forest import Forest
from leadvalue.models.shapley_tables import DEEPEST_TABLED, add_precomputed_attributions

# Few enough rows for the arrays of a split to stay in the processor's cache.
_ROWS_PER_BATCH = 2500


class Explainer:
    """The Shapley values of a forest. What they need to know of its paths is worked out for one tree at a time."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.base_value = math.fsum(map(_expected_value, forest.trees()))

    def attributions(
        self, matrix: np.ndarray, first: int = 0, step: int = 1
    ) -> np.ndarray:
        """A value for every cell, from every ``step``-th tree after the ``first`` ones.

        Over all trees, a row's values add up to its prediction less ``base_value``.
        """
        columns = np.ascontiguousarray(matrix.T)
        found = np.zeros(matrix.T.shape)
        for tree in itertools.islice(self.forest.trees(), first, None, step):
            # The methods round differently, so the choice goes by the tree alone and not by the size of the batch.
            if tree.depths[0] > DEEPEST_TABLED:
                _DeepTree(tree).add(columns, found)
            elif tree.depths[0]:
                add_precomputed_attributions(tree, _branch_shares(tree), columns, found)
        return found.T


def _branch_shares(tree: Forest) -> np.ndarray:
    """The share of each split's rows that go to either child."""
    reaching = tree.rows_reaching()[tree.children]
    total = reaching.sum(axis=1, keepdims=True)
    return np.divide(reaching, total, out=np.full(reaching.shape, 0.5), where=total > 0)


def _expected_value(tree: Forest) -> float:
    shares = _branch_shares(tree)
    weight = np.ones(len(tree.value))
    for nodes in tree.levels():
        weight[tree.children[nodes]] = weight[nodes, None] * shares[nodes]
    return float((weight * tree.value)[tree.is_leaf].sum())


class _DeepTree:
    """A tree whose product is carried down and up for each row."""

    def __init__(self, tree: Forest) -> None:
        self._tree = tree
        self._branch_shares = _branch_shares(tree)
        # For each split: the share of rows that meet the conditions further up on the same feature.
        self._share_so_far, own_share = np.ones((2, len(tree.value)))
        parent = np.arange(len(own_share))
        for depth, nodes in enumerate(tree.levels()):
            below = nodes
            for _ in range(depth):
                is_same = tree.feature[parent[below]] == tree.feature[nodes]
                self._share_so_far[nodes] *= np.where(is_same, own_share[below], 1)
                below = parent[below]
            children = tree.children[nodes]
            parent[children], own_share[children] = (
                nodes[:, None],
                self._branch_shares[nodes],
            )

    def add(self, columns: np.ndarray, attributions: np.ndarray) -> None:
        tables = self._tables(
            *np.polynomial.legendre.leggauss((self._tree.depths[0] + 1) // 2)
        )
        for first in range(0, columns.shape[1], _ROWS_PER_BATCH):
            rows = slice(first, first + _ROWS_PER_BATCH)
            self._walk(columns[:, rows], attributions[:, rows], *tables)

    def _tables(
        self, points: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """By split, branch and point, and state: the change in the product, and the feature's part of the sum below."""
        t = (points + 1) / 2
        so_far = self._share_so_far[:, None, None]
        branch = self._branch_shares[..., None]
        before = so_far + t * (1 - so_far)
        after = so_far * branch + t * (1 - so_far * branch)
        factors, parts = np.zeros((2, len(branch), 2, len(t), 3))
        factors[..., 0] = branch
        factors[..., 1:] = (so_far * branch * (1 - t) / before)[..., None]
        parts[..., 1:] = (-1 / (1 - t) - (1 - so_far) / before)[..., None]
        for side in (0, 1):
            factors[:, side, :, 1 + side] = (after / before)[:, side]
            parts[:, side, :, 1 + side] = (
                (1 - so_far * branch) / after - (1 - so_far) / before
            )[:, side]
        children = self._tree.children
        factors *= np.where(
            self._tree.is_leaf[children], self._tree.value[children], 1
        )[..., None, None]
        parts *= weights[:, None] / 2
        return (
            factors.reshape(len(branch), -1, 3),
            parts.reshape(len(branch), -1, 3).swapaxes(1, 2).copy(),
        )

    def _walk(
        self,
        columns: np.ndarray,
        attributions: np.ndarray,
        factors: np.ndarray,
        parts: np.ndarray,
    ) -> None:
        """Take some rows through the tree. Each depth has its own arrays, which all its splits reuse."""
        tree = self._tree
        n_points = factors.shape[1] // 2
        n_rows = columns.shape[1]
        credit, *states_at = np.empty((tree.depths[0] + 1, 3, n_rows))
        products_at = np.empty((tree.depths[0], 2 * n_points, n_rows))
        features = tree.feature.tolist()
        children = tree.children.tolist()
        met_so_far: dict[int, np.ndarray | None] = {}

        def visit(node: int, depth: int, product: np.ndarray) -> None:
            """Turn the product at a split, in place, into the sum over its leaves of product times value."""
            feature, states = features[node], states_at[depth]
            states[1], met = tree.goes_left(node, columns[feature]), met_so_far.get(
                feature
            )
            np.subtract(1, states[1], out=states[2])
            if met is None:
                states[0] = 0
            else:
                states[1:] *= met
                np.subtract(1, met, out=states[0])

            below = np.matmul(factors[node], states, out=products_at[depth])
            branches = below[:n_points], below[n_points:]
            for side, child in enumerate(children[node]):
                np.multiply(branches[side], product, out=branches[side])
                if children[child][0] != child:
                    met_so_far[feature] = states[1 + side]
                    visit(child, depth + 1, branches[side])
            met_so_far[feature] = met
            attributions[feature] += np.einsum(
                "sr,sr->r", np.matmul(parts[node], below, out=credit), states
            )
            np.add(*branches, out=product)

        visit(0, 0, np.ones((n_points, n_rows)))
