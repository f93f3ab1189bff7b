from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from leadvalue.llm import queries
from leadvalue.llm.kd_tree import KdTree, top_inner_products
from leadvalue.llm.multiprobe import LshConfig, LshIndex, nearest_neighbours
from tests.helpers import assert_same_rows, rows_of, create_dataframe

SCHEMA = "vec_id long, embedding array<double>, shard string, rank string"
INVALID_VECTORS = [
    *enumerate([None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0], []], 900),
    (None, [1.0, 1.0]),
]


def find_neighbors_brute_force(
    vectors: dict, query_ids, k: int, cost_fn
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = [
            (cost_fn(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id and len(v) == len(vectors[query_id])
        ]
        results += [
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def test_kd_tree_is_exact_across_shards_with_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            [[0.5, -0.5]] * 150
            + rng.normal(size=(300, 2)).tolist()
            + [[0.0, 0.0], [1.0], [2.0]]
        )
    )
    df = create_dataframe(
        spark, [*vectors.items(), (7, vectors[7]), *INVALID_VECTORS], SCHEMA
    )
    actual_df = top_inner_products(df, df, k=7, scale=4, leaf_rows=5, shard_rows=100)

    def negative_inner_product(a, b):
        return -sum(math.floor(4 * x) * math.floor(4 * y) for x, y in zip(a, b))

    assert rows_of(actual_df) == [
        (*row[:3], -row[3])
        for row in find_neighbors_brute_force(
            vectors, vectors, 7, negative_inner_product
        )
    ]


def test_kd_tree_prunes_most_leaves_and_is_exact_beyond_double_precision():
    points = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3)).astype(float)
    tree = KdTree(np.arange(len(points)), points, leaf_rows=16)
    ((ids, _),) = tree.search(np.array([-1]), points[:1], np.array([np.inf]), 5)
    assert (
        ids.tolist() == np.argsort(-points @ points[0], kind="stable")[:5].tolist()
        and tree.n_scored < 500
    )

    large_points = np.array([[2.0**30, 0], [2.0**30, 1]])
    ((ids, costs),) = KdTree(np.arange(2), large_points, 1).search(
        np.array([-1]), large_points[1:], np.array([np.inf]), 2
    )
    assert (ids.tolist(), costs.tolist()) == ([1, 0], [-(2**60) - 1, -(2**60)])


def test_highest_inner_products_match_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries.HIGHEST_INNER_PRODUCTS_SQL).fetchall()
    assert_same_rows(
        queries.highest_inner_products(spark, small_dir).collect(), expected
    )


def test_lsh_meets_recall_target_with_exact_distances(spark, data_root):
    path = str(data_root / "sf0.1" / "embeddings.parquet")
    vectors = dict(
        zip(*pq.read_table(path, columns=["vec_id", "embedding"]).to_pydict().values())
    )
    df = spark.read.parquet(path)
    actual = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), k=10, shard_rows=600
    ).collect()
    expected = find_neighbors_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 10, math.dist
    )
    assert len(actual) == len(expected)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )


def test_lsh_scores_few_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(200, 16)), 50, axis=0) + 0.05 * rng.normal(
        size=(10_000, 16)
    )
    index = LshIndex(np.arange(len(points)), points, LshConfig(), k=10)
    query_ids = np.arange(0, len(points), 500)
    actual = index.search(
        query_ids, points[query_ids], np.full(len(query_ids), np.inf), 10
    )
    expected = [
        np.argsort(np.linalg.norm(points - points[query_id], axis=1))[1:11]
        for query_id in query_ids
    ]
    assert (
        np.mean(
            [
                np.isin(expected_ids, ids)
                for expected_ids, (ids, _) in zip(expected, actual)
            ]
        )
        >= 0.9
    )
    assert index.n_scored < 0.05 * len(query_ids) * len(points)


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    vectors = {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [1.0, 0.0], 4: [1e30, -5.0], 5: [3.0]}
    df = create_dataframe(
        spark, [*vectors.items(), (2, vectors[2]), *INVALID_VECTORS], SCHEMA
    )
    assert_same_rows(
        nearest_neighbours(df, df, k=10).collect(),
        find_neighbors_brute_force(vectors, vectors, 10, math.dist),
    )


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_empty_index_returns_no_results(spark, search):
    assert (
        search(
            create_dataframe(spark, [], SCHEMA),
            create_dataframe(spark, [(1, [1.0])], SCHEMA),
            k=3,
        ).count()
        == 0
    )
