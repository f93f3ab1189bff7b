"""Explain tree ensembles from any training framework, supplied as a node table."""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadvalue.models.explaining import explain_rows
from leadvalue.models.forest import Forest
from leadvalue.models.shapley import Explainer
from leadvalue.operators.columns import require_columns, select_columns
from leadvalue.session import add_package_to_worker_path

# One row per node, identified by ``tree`` and ``node``; see ``Node`` for the other columns.
NODE_TABLE_SCHEMA = (
    "tree int, node int, feature string, threshold double, categories array<string>, "
    "left int, right int, value double, cover double"
)
# Enough for 600 full trees of depth 12.
MOST_NODES = 5_000_000


class Node(NamedTuple):
    """A regression tree node. The root is node 0.

    A leaf has a ``value`` and a ``cover``, the number of rows that reach it. An internal node routes a row to ``left``
    if its ``feature`` is at most ``threshold`` or in ``categories``. All other rows, including nulls, go to ``right``.
    """

    feature: str | None = None
    threshold: float | None = None
    categories: Sequence | None = None
    left: int | None = None
    right: int | None = None
    value: float | None = None
    cover: float | None = None


@dataclasses.dataclass(frozen=True)
class Ensemble:
    """Regression trees that predict the sum of their leaf values and ``offset``.

    Attributes:
        features: The features used in at least one split, in the forest's column order.
        levels: The levels of each categorical feature that occur in the trees; the forest encodes them starting at 1.
    """

    forest: Forest
    features: Sequence[str]
    levels: Mapping[str, Sequence[str]]
    offset: float = 0.0

    @classmethod
    def from_table(cls, nodes: DataFrame, offset: float = 0.0) -> Ensemble:
        """Load an ensemble from a table matching ``NODE_TABLE_SCHEMA``. Raise if it exceeds ``MOST_NODES`` rows."""
        table = (
            select_columns(nodes, ["tree", "node", *Node._fields])
            .limit(MOST_NODES + 1)
            .toArrow()
        )
        if len(table) > MOST_NODES:
            raise ValueError(
                f"Trees with more than {MOST_NODES} nodes cannot be sent to the executors."
            )
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        features = sorted(table["feature"].unique().drop_null().to_pylist())
        is_categorical = table["categories"].is_valid().to_numpy()
        splits = list(
            zip(
                *table.filter(is_categorical)
                .select(["feature", "categories"])
                .to_pydict()
                .values()
            )
        )
        levels = {
            name: sorted(
                {
                    x
                    for feature, categories in splits
                    if feature == name
                    for x in categories
                }
            )
            for name in dict(splits)
        }
        if levels.keys() & set(table["feature"].filter(~is_categorical).to_pylist()):
            raise ValueError(
                "A feature must be split either by thresholds or by categories."
            )
        category_masks = np.zeros(
            (len(splits), 1 + max(map(len, levels.values()), default=0)), bool
        )
        for mask, (name, categories) in zip(category_masks, splits):
            mask[1 + np.searchsorted(levels[name], categories)] = True

        forest = Forest(
            **_link_nodes(table),
            feature=pc.index_in(table["feature"], pa.array(features, pa.string()))
            .fill_null(0)
            .to_numpy(),
            level_set=np.where(is_categorical, np.cumsum(is_categorical) - 1, -1),
            sets=category_masks,
            **{
                name: table[name].cast(pa.float64()).to_numpy()
                for name in ("threshold", "value", "cover")
            },
        )
        return cls(forest.checked(), features, levels, offset)

    @property
    def base_value(self) -> float:
        """The expected prediction when no feature values are known."""
        return self.offset + Explainer(self.forest).base_value

    def with_covers(self, df: DataFrame) -> Ensemble:
        """Return a copy with leaf covers computed from ``df``, for trees supplied without row counts."""
        add_package_to_worker_path(df.sparkSession)
        forest_bc = df.sparkSession.sparkContext.broadcast(self.forest)
        build_matrix = self._matrix_of

        def count_leaf_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            covers = np.zeros(len(forest_bc.value.value), "int64")
            for leaves in (
                leaves
                for batch in batches
                for leaves in forest_bc.value.leaves(build_matrix(batch))
            ):
                np.add.at(covers, leaves, 1)
            yield pa.record_batch(
                {"place": np.flatnonzero(covers), "rows": covers[covers > 0]}
            )

        counts = select_columns(df, self.features or df.columns[:1]).mapInArrow(
            count_leaf_rows, "place long, rows long"
        )
        leaf_indices, totals = counts.groupBy("place").sum("rows").toArrow().columns
        covers = np.bincount(leaf_indices, totals, minlength=len(self.forest.value))
        return dataclasses.replace(
            self, forest=dataclasses.replace(self.forest, cover=covers)
        )

    def explain(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Run ``explain_rows`` with an attribution for each of ``features``, which must include all split features."""
        if not set(self.features) <= set(features):
            raise ValueError(
                f"The trees also split on {sorted(set(self.features) - set(features))}."
            )
        if np.isnan(self.forest.cover[self.forest.is_leaf]).any():
            raise ValueError("The trees lack row counts; call with_covers first.")
        require_columns(df, features)
        feature_indices = [
            self.features.index(name) if name in self.features else len(self.features)
            for name in features
        ]
        return explain_rows(
            df, self.forest, self.offset, self._matrix_of, feature_indices
        )

    @property
    def _matrix_of(self) -> Callable[[pa.RecordBatch], np.ndarray]:
        return functools.partial(_build_feature_matrix, self.features, self.levels)


def _build_feature_matrix(
    features: Sequence[str], levels: Mapping[str, Sequence[str]], batch: pa.RecordBatch
) -> np.ndarray:
    """Build a matrix of numeric values and category codes, with a trailing placeholder column for unused features."""
    matrix = np.zeros((len(batch), len(features) + 1))
    for index, name in enumerate(features):
        values = batch[name]
        if name in levels:
            values = pc.add(
                pc.index_in(values, pa.array(levels[name]).cast(values.type)), 1
            ).fill_null(0)
        matrix[:, index] = values.to_numpy(zero_copy_only=False)
    return matrix


def _link_nodes(table: pa.Table) -> dict[str, np.ndarray]:
    """Validate the tree structure of a sorted node table and return its ``roots``, ``depths`` and ``children``."""
    _, roots, sizes = np.unique(table["tree"], return_index=True, return_counts=True)
    node_ids = table["node"].to_numpy()
    is_split = table["feature"].is_valid().to_numpy()
    child_ids = np.column_stack(
        [table[side].fill_null(-1).to_numpy() for side in ("left", "right")]
    )
    children = np.repeat(np.arange(len(table)), 2).reshape(-1, 2)
    depths = np.zeros(len(roots), int)
    for tree, (root, size) in enumerate(zip(roots, sizes)):
        tree_nodes = node_ids[root : root + size]
        parents = root + np.flatnonzero(is_split[root : root + size])
        if tree_nodes[0] != 0 or not np.array_equal(
            np.sort(child_ids[parents], axis=None), np.unique(tree_nodes)[1:]
        ):
            raise ValueError(
                f"In tree {tree}, node 0 must be the root and every other node have one parent."
            )
        children[parents] = root + np.searchsorted(tree_nodes, child_ids[parents])
        level = np.array([root])
        while len(level := children[level[is_split[level]]].ravel()):
            depths[tree] += 1
    return {"roots": roots, "depths": depths, "children": children}
