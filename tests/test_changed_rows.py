"""Tests for change detection between rebuilt and stored feature rows."""

from __future__ import annotations

from leadvalue.plans.features.refresh import find_changed_rows


def test_detects_changes_without_packing_rebuilt_rows_before_join(spark):
    stored_df = spark.range(3).selectExpr(
        "id AS application_id", "IF(id = 2, 70, NULL) AS age"
    )
    rebuilt_df = spark.range(4).selectExpr(
        "id AS application_id", "IF(id IN (1, 2), 70, NULL) AS age"
    )
    changes_df = find_changed_rows(rebuilt_df, stored_df)
    assert sorted(map(tuple, changes_df.collect())) == [
        (1, 70, "updated"),
        (3, None, "inserted"),
    ]
    plan = changes_df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.child()
    assert list(plan.left().schema().fieldNames()) == rebuilt_df.columns
