"""Approximate nearest neighbours using multiprobe p-stable LSH (Datar et al. 2004; Lv et al. 2007).

Each hash table projects vectors onto a few Gaussian directions and quantises the projections into equal-width slots.
A bucket is a combination of one slot per direction. The projection of a neighbour at distance ``r`` differs from the
query's by Gaussian noise with standard deviation ``r``, which gives the probability that each nearby bucket contains
it. Buckets are probed in descending order of probability until the k-th neighbour would have been found with the
target probability, so difficult data increases the number of probes rather than reducing recall.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from leadvalue.llm.batches import concat_ranges
from leadvalue.llm.scratch import store
from leadvalue.llm.vector_search import search_shards, select_valid_vectors

_SLOT_STEPS = np.array([-1, 0, 1])
_PROBES_PER_TABLE = (1, 24, 256)


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the per-shard LSH index.

    Attributes:
        success: Probing stops once the estimated probability of finding the k-th neighbour reaches this value.
            Closer neighbours are found with higher probability.
        width: Slot width, as a multiple of the typical distance to the k-th neighbour.
        sample_rows: Maximum number of vectors sampled per shard to estimate that distance. All vectors are indexed.
    """

    tables: int = 32
    directions: int = 10
    success: float = 0.96
    width: float = 2.5
    sample_rows: int = 32
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int,
    hashing: LshConfig = LshConfig(),
    shard_rows: int = 2**16,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks are 1-based and the score is the exact Euclidean distance in double precision. Ties are broken by the
    smaller id, and a query never matches its own id. Both inputs go through ``select_valid_vectors``, so null and
    non-finite vectors are excluded. Only vectors of the same dimension are compared. If a query has at most ``k``
    candidates, all of them are returned.
    """
    input_dfs = store(select_valid_vectors(vectors)), store(
        select_valid_vectors(queries)
    )
    build_index = functools.partial(LshIndex, hashing=hashing, k=k)
    neighbours_df = search_shards(
        *input_dfs, build_index, k=k, cost_type="double", shard_rows=shard_rows
    )
    return neighbours_df.withColumnRenamed("cost", "score")


class LshIndex:
    """LSH index for one shard, storing all hash tables in a single sorted array of bucket keys."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig, k: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._success = hashing.success
        self._width = hashing.width * _estimate_knn_distance(
            vectors, k, hashing.sample_rows
        )
        rng = np.random.default_rng(hashing.seed)
        shape = (hashing.tables, hashing.directions)
        self._directions = rng.standard_normal((*shape, vectors.shape[1])) / self._width
        self._shifts = rng.random(shape)
        # Keys are random linear combinations of the slots, so an adjacent bucket's key takes a single addition.
        self._coefficients, self._table_keys = (
            rng.integers(-(2**63), 2**63, size) for size in (shape, shape[0])
        )

        tables = zip(
            self._directions, self._shifts, self._coefficients, self._table_keys
        )
        keys = np.concatenate(
            [
                _slots(vectors @ proj.T + shift) @ coefs + salt
                for proj, shift, coefs, salt in tables
            ]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = (order % len(ids)).astype(np.int32)
        self.n_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int
    ):
        """Probe all tables for each query, merge the candidates and rank them by exact distance."""
        return [
            self._search_one(*query_args, k)
            for query_args in zip(query_ids, queries, bounds)
        ]

    def _search_one(
        self, query_id: int, query: np.ndarray, radius: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        projected = np.einsum("tdc,c->td", self._directions, query) + self._shifts
        unvisited = self._ids != query_id
        rows = np.zeros(0, np.int64)
        distances = np.zeros(0)
        # Fall back to scanning the rest of the shard if an outlier query exhausts the probe budget.
        for n_probes in (*_PROBES_PER_TABLE, None):
            is_candidate, target_met = (
                self._probe(projected, radius, n_probes)
                if n_probes
                else (unvisited, True)
            )
            (new_rows,) = np.nonzero(is_candidate & unvisited)
            unvisited[new_rows] = False
            self.n_scored += len(new_rows)
            new_distances = _euclidean_distances(
                self._vectors.take(new_rows, axis=0), query
            )
            in_radius = new_distances <= radius
            rows = np.append(rows, new_rows[in_radius])
            distances = np.append(distances, new_distances[in_radius])
            top_k = np.lexsort((rows, distances))[:k]
            rows, distances = rows[top_k], distances[top_k]
            radius = distances[-1] if len(rows) == k else radius
            if target_met or not unvisited.any():
                break
        return self._ids[rows], distances

    def _probe(
        self, projected: np.ndarray, radius: float, n_probes: int
    ) -> tuple[np.ndarray, bool]:
        """Return a mask of candidate rows for a neighbour at ``radius`` and whether the success target is met."""
        stddev = max(radius / self._width, 1e-9) if radius < np.inf else 0.5
        keys, probs = self._likeliest_buckets(projected, stddev, n_probes)
        # Buckets within a table are mutually exclusive, while misses are independent across tables.
        log_miss_probs = np.log(np.maximum(1 - np.cumsum(probs, axis=1), 1e-12))
        order = np.argsort(-probs, axis=None, kind="stable")
        success_probs = 1 - np.exp(
            np.cumsum(np.diff(log_miss_probs, axis=1, prepend=0).ravel()[order])
        )
        probe_keys = keys.ravel()[
            order[: np.searchsorted(success_probs, self._success) + 1]
        ]

        starts = np.searchsorted(self._keys, probe_keys)
        mask = np.zeros(len(self._ids), bool)
        mask[
            self._rows[
                concat_ranges(
                    starts,
                    np.searchsorted(self._keys, probe_keys, side="right") - starts,
                )
            ]
        ] = True
        return mask, radius < np.inf and success_probs[-1] >= self._success

    def _likeliest_buckets(self, projected: np.ndarray, stddev: float, n_probes: int):
        """Return the keys and probabilities of each table's top ``n_probes`` slot perturbations, most likely first."""
        edges = (np.arange(-1, 3) - (projected % 1)[..., None]) / stddev
        step_probs = np.diff(_normal_cdf(edges), axis=2)
        keys = (
            (_slots(projected) * self._coefficients).sum(axis=1) + self._table_keys
        )[:, None]
        probs = np.ones(keys.shape)
        table_idx = np.arange(len(keys))[:, None]
        for direction in range(projected.shape[1]):
            probs = (probs[..., None] * step_probs[:, None, direction]).reshape(
                len(keys), -1
            )
            keys = (
                keys[..., None]
                + self._coefficients[:, direction, None, None] * _SLOT_STEPS
            ).reshape(len(keys), -1)
            top_idx = np.argsort(-probs, axis=1)[:, :n_probes]
            keys = keys[table_idx, top_idx]
            probs = probs[table_idx, top_idx]
        return keys, probs


def _estimate_knn_distance(vectors: np.ndarray, k: int, sample_rows: int) -> float:
    """Return the median k-th neighbour distance over an evenly spaced sample, ignoring zero-distance duplicates."""
    knn_distances = []
    for vector in vectors[:: -(-len(vectors) // sample_rows)]:
        distances = _euclidean_distances(vectors.copy(), vector)
        knn_distances.extend(
            np.sort(distances[(distances > 0) & (distances < np.inf)])[:k][-1:]
        )
    return float(np.median(knn_distances)) if knn_distances else 1.0


def _euclidean_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to ``query``. Modifies ``points`` in place."""
    points -= query
    return np.sqrt(np.einsum("ij,ij->i", points, points))


def _slots(projected: np.ndarray) -> np.ndarray:
    return np.floor(projected).clip(-(2**62), 2**62).astype(np.int64)


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF (Page 1977), with absolute error below 0.0002."""
    z = z.clip(-10, 10)
    return (1 + np.tanh(0.7978846 * z * (1 + 0.044715 * z * z))) / 2
