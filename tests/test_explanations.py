"""Tests for SHAP values, validated against a brute-force computation over all feature subsets."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from leadvalue.models.attribution import Attributions
from leadvalue.models.ensemble import NODE_TABLE_SCHEMA, Ensemble, Node
from leadvalue.session import configured
from tests.helpers import assert_same_rows, executed_plan, rows_of, create_dataframe

FEATURES = ("a", "b", "c", "d", "kind")
SCHEMA = "a double, b double, c double, d int, kind string"


def generate_random_tree(rng: random.Random, depth: int) -> dict[int, Node]:
    """Generate an unbalanced tree that can have repeated split features and unreachable branches."""
    nodes, node_ids = {}, itertools.count(1)

    def build_subtree(node_id: int, remaining_depth: int) -> None:
        if remaining_depth == 0 or (node_id and rng.random() < 0.2):
            nodes[node_id] = Node(value=rng.uniform(-9, 9))
            return
        feature = rng.choice(FEATURES)
        left = next(node_ids)
        right = next(node_ids)
        split = (
            {"categories": rng.sample("xyz", 2)}
            if feature == "kind"
            else {"threshold": rng.randrange(6) / 2}
        )
        nodes[node_id] = Node(feature, left=left, right=right, **split)
        build_subtree(left, remaining_depth - 1)
        build_subtree(right, remaining_depth - 1)

    build_subtree(0, depth)
    return nodes


def goes_left(node: Node, row: dict) -> bool:
    value = row[node.feature]
    return value is not None and (
        value in node.categories if node.categories else value <= node.threshold
    )


def compute_expected_prediction(
    tree: dict, node_id: int, row: dict, coalition: set, background: list[dict]
) -> float:
    node = tree[node_id]
    if node.feature is None:
        return node.value
    left, right = (
        [sample for sample in background if goes_left(node, sample) == side]
        for side in (True, False)
    )
    p_left = (
        goes_left(node, row)
        if node.feature in coalition
        else len(left) / len(background) if background else 0.5
    )
    branches = ((p_left, node.left, left), (1 - p_left, node.right, right))
    return sum(
        weight * compute_expected_prediction(tree, child, row, coalition, rows)
        for weight, child, rows in branches
        if weight
    )


def compute_shap_brute_force(
    trees: list[dict], row: dict, background: list[dict]
) -> tuple:
    subsets = [
        frozenset(names)
        for size in range(len(FEATURES) + 1)
        for names in itertools.combinations(FEATURES, size)
    ]
    payoffs = {
        subset: sum(
            compute_expected_prediction(tree, 0, row, subset, background)
            for tree in trees
        )
        for subset in subsets
    }

    def compute_shapley_value(feature: str) -> float:
        coalitions = (subset for subset in subsets if feature not in subset)
        contributions = (
            (payoffs[s | {feature}] - payoffs[s]) / math.comb(len(FEATURES) - 1, len(s))
            for s in coalitions
        )
        return sum(contributions) / len(FEATURES)

    return (
        *row.values(),
        payoffs[subsets[-1]],
        payoffs[subsets[0]],
        list(map(compute_shapley_value, FEATURES)),
    )


@pytest.mark.parametrize("rows_per_batch", [3, 10_000])
def test_shap_values_match_brute_force(spark, rows_per_batch):
    rng = random.Random(rows_per_batch)
    trees = [generate_random_tree(rng, depth) for depth in (0, 1, 4, 7)]
    records = [
        (*(rng.choice([0, 1, 2, 3, None]) for _ in "abcd"), rng.choice([*"xyw", None]))
        for _ in range(40)
    ]
    df = create_dataframe(spark, records, SCHEMA).coalesce(1)
    row_dicts = [dict(zip(FEATURES, record)) for record in records]
    nodes = [
        (tree_id, node_id, *node)
        for tree_id, tree in enumerate(trees)
        for node_id, node in tree.items()
    ]

    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
    ):
        ensemble = Ensemble.from_table(
            create_dataframe(spark, nodes, NODE_TABLE_SCHEMA)
        ).with_covers(df.repartition(3))
        shap_df = ensemble.explain(df, FEATURES)
        assert_same_rows(
            shap_df.collect(),
            [compute_shap_brute_force(trees, row, row_dicts) for row in row_dicts],
        )
        assert "Exchange" not in executed_plan(shap_df)


def test_rejects_invalid_or_incomplete_trees(spark):
    df = create_dataframe(spark, [], SCHEMA)
    root = Node("a", 1.0, left=1, right=2)
    nodes = [
        (0, node_id, *node)
        for node_id, node in enumerate([root, Node(value=1.0), Node(value=2.0)])
    ]
    with pytest.raises(ValueError, match="In tree 0"):
        Ensemble.from_table(create_dataframe(spark, nodes[:2], NODE_TABLE_SCHEMA))
    ensemble = Ensemble.from_table(create_dataframe(spark, nodes, NODE_TABLE_SCHEMA))
    with pytest.raises(ValueError, match="with_covers"):
        ensemble.explain(df, FEATURES)
    with pytest.raises(ValueError, match="also split on"):
        ensemble.explain(df, ["b"])
    assert ensemble.with_covers(df).base_value == 1.5


def test_rejects_ensemble_exceeding_node_limit(spark, monkeypatch):
    monkeypatch.setattr("leadvalue.models.ensemble.MOST_NODES", 1)
    with pytest.raises(ValueError, match="more than 1 nodes"):
        Ensemble.from_table(
            create_dataframe(
                spark,
                [(tree_id, 0, *Node(value=1.0)) for tree_id in (0, 1)],
                NODE_TABLE_SCHEMA,
            )
        )


def test_attributions_are_ranked_and_binned_by_feature_value(spark):
    records = [
        ([0, 5, 1], [-3, 1, 1]),
        ([1, 5, 1], [1, -1, 1]),
        ([10, 5, 1], [2, 1, -1]),
    ]
    df = create_dataframe(
        spark, records, "feature_values array<double>, attributions array<double>"
    )
    attributions = Attributions(df, ["wide", "tied_b", "tied_a"])
    assert rows_of(attributions.importance(2)) == [("tied_a", 2, 1.0), ("wide", 1, 2.0)]
    expected = [
        ("tied_a", 0, 3, 1, 1, 1 / 3, -1, 1),
        ("wide", 0, 2, 0, 1, -1, -3, 1),
        ("wide", 1, 1, 10, 10, 2, 2, 2),
    ]
    assert_same_rows(attributions.distribution(2, bins=2).collect(), expected)
