"""Exact top-k search by inner product, with a KD-tree for each shard."""

from __future__ import annotations

import functools
import heapq
import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.batches import lengths_to_offsets
from leadvalue.llm.scratch import store
from leadvalue.llm.vector_search import search_shards, select_valid_vectors

_MAX_SAFE_INTEGER = 2**53


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int,
    scale: float = 1,
    leaf_rows: int = 128,
    shard_rows: int = 2**16,
) -> DataFrame:
    """Return the exact top ``k`` matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each component ``x`` is quantised to ``floor(scale * x)``, and the score is the inner product of these integers.
    Ties go to the smaller id, and a query never matches its own id. Both inputs pass through ``select_valid_vectors``,
    which drops null and non-finite vectors. Only vectors of the same dimension are compared. A score that overflows
    64 bits raises an error.
    """

    def quantise(df: DataFrame) -> DataFrame:
        def scale_and_floor(x):
            return F.rint(scale * x) - (F.rint(scale * x) > scale * x).cast("double")

        return store(
            select_valid_vectors(df).withColumn(
                "embedding", F.transform("embedding", scale_and_floor)
            )
        )

    build_index = functools.partial(KdTree, leaf_rows=leaf_rows)
    quantised_dfs = quantise(vectors), quantise(queries)
    hits = search_shards(
        *quantised_dfs, build_index, k=k, cost_type="long", shard_rows=shard_rows
    )
    return hits.selectExpr("query_id", "rank", "vec_id", "-cost AS score")


@dataclass(frozen=True)
class _Node:
    """A KD-tree node. ``corners`` holds the tight bounding box of ``rows``: the min corner, then the max corner."""

    corners: np.ndarray
    rows: np.ndarray
    children: tuple[_Node, ...]


class KdTree:
    """A KD-tree of integer vectors, split at the median of the widest dimension. Cost is the negated inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> None:
        self._ids = ids
        self._vectors = vectors
        self._leaf_rows = leaf_rows
        self._root = self._split(np.arange(len(ids)))
        self.n_scored = 0

    def _split(self, rows: np.ndarray) -> _Node:
        points = self._vectors[rows]
        low, high = points.min(axis=0), points.max(axis=0)
        child_rows = []
        if len(rows) > self._leaf_rows:
            middle = len(rows) // 2
            child_rows = np.split(
                rows[np.argpartition(points[:, np.argmax(high - low)], middle)],
                [middle],
            )
        return _Node(
            np.concatenate([low, high]), rows, tuple(map(self._split, child_rows))
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int
    ):
        """Run a best-first branch-and-bound search for a batch of queries.

        The next node visited is the one with the smallest lower bound on cost for any query. A node is pruned for a
        query if its lower bound exceeds the query's current k-th best cost or its initial value in ``bounds``.
        """
        to_exact = self._exact_numbers(queries)
        queries = to_exact(-queries)
        corner_weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        costs = np.full((len(queries), k), np.inf, queries.dtype)
        ids = np.zeros((len(queries), k), np.int64)
        bounds = bounds.astype(queries.dtype)
        tiebreaker = itertools.count()
        frontier = []

        def push_node(node: _Node, active: np.ndarray) -> None:
            lower_bounds = np.einsum(
                "ij,j->i", corner_weights[active], to_exact(node.corners)
            )
            heapq.heappush(
                frontier,
                (lower_bounds.min(), next(tiebreaker), node, active, lower_bounds),
            )

        push_node(self._root, np.arange(len(queries)))
        while frontier:
            *_, node, active, lower_bounds = heapq.heappop(frontier)
            active = active[lower_bounds <= bounds[active]]
            if not len(active):
                continue
            for child in node.children:
                push_node(child, active)
            if not node.children:
                leaf_costs = queries[active] @ to_exact(self._vectors[node.rows]).T
                leaf_ids = self._ids[node.rows]
                self.n_scored += leaf_costs.size
                query, row = np.nonzero(
                    (leaf_costs <= bounds[active, None])
                    & (leaf_ids != query_ids[active, None])
                )
                _merge_top_k(
                    costs, ids, active[query], leaf_costs[query, row], leaf_ids[row]
                )
                bounds = np.minimum(bounds, costs[:, -1])
        return [
            (hit_ids[cost < np.inf], cost[cost < np.inf].astype(np.int64))
            for hit_ids, cost in zip(ids, costs)
        ]

    def _exact_numbers(self, queries: np.ndarray):
        """Return a converter for exact arithmetic: fast doubles if all sums stay below 2**53, else Python integers."""
        max_abs_score = (
            int(np.abs(queries).max())
            * int(np.abs(self._root.corners).max())
            * queries.shape[1]
        )
        return (
            np.asarray
            if max_abs_score < _MAX_SAFE_INTEGER
            else np.frompyfunc(int, 1, 1)
        )


def _merge_top_k(
    costs: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_costs: np.ndarray,
    new_ids: np.ndarray,
):
    """Merge new hits into each query's sorted top-k row of ``costs`` and ``ids``, in place."""
    k = costs.shape[1]
    changed, n_new = np.unique(query_idx, return_counts=True)
    all_costs = np.append(costs[changed], new_costs)
    all_ids = np.append(ids[changed], new_ids)
    order = np.lexsort(
        (all_ids, all_costs, np.append(np.repeat(changed, k), query_idx))
    )
    top_k_idx = order[lengths_to_offsets(n_new + k)[:-1, None] + np.arange(k)]
    costs[changed], ids[changed] = all_costs[top_k_idx], all_ids[top_k_idx]
