from __future__ import annotations

import random
from collections import Counter

import pytest

from leadvalue.llm.columns import word_count
from leadvalue.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from leadvalue.llm.queries import MIXTURE
from leadvalue.session import configured
from tests.helpers import executed_plan, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_random_text

SCHEMA = "doc_id long, text string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["b", "Z", "é", None]
    records = [
        (doc_id, generate_random_text(rng, rng.randint(1, 60)), rng.choice(sources), 0)
        for doc_id in range(400)
    ]
    records += [(doc_id, text, "odd", None) for doc_id, text in EDGE_CASE_ROWS]
    return create_documents(
        spark,
        [
            *records,
            (500, None, "silent", 0),
            (501, generate_random_text(rng, 20_000), "hot", 0),
        ],
        SCHEMA,
    )


def test_excess_budget_of_capped_source_is_redistributed_by_weight():
    targets = MixtureConfig({"a": 5, "b": 2, "c": 1}, total=1.5, most_epochs=2).targets(
        {"a": 10, "b": 100, "c": 90, "d": 0}
    )
    assert targets == {
        "a": 20,
        "b": pytest.approx(560 / 3),
        "c": pytest.approx(280 / 3),
        "d": 0,
    }
    targets = MIXTURE.targets({None: 100, "b": 100, "Z": 100})
    assert targets == {
        "Z": 200,
        "b": pytest.approx(500 / 3),
        None: pytest.approx(250 / 3),
    }


def test_each_source_meets_its_budget_regardless_of_partitioning(spark, docs):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan_df = plan_mixture(docs, word_count(), MIXTURE)
    assert "Python" not in executed_plan(plan_df)
    assert rows_of(plan_df) == rows_of(
        plan_mixture(docs.repartition(7), word_count(), MIXTURE)
    )

    rows = plan_df.collect()
    assert len(rows) == docs.count() and all(
        row["size"] == len((row.text or "").encode().split()) for row in rows
    )
    assert all(0 <= row.taken <= 2 * row["size"] for row in rows)
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert sum(row["size"] for row in source_rows) == source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 0.5
        assert (
            sum(row.taken % row["size"] > 0 for row in source_rows if row["size"]) <= 1
        )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )


def test_mixture_matches_target_word_counts(docs):
    def count_words_by_source(df):
        counts = Counter()
        for row in df.collect():
            counts[row.source] += len((row.text or "").encode().split())
        return counts

    mixed_df = mix_documents(docs, MIXTURE)
    assert (
        mixed_df.dtypes == docs.dtypes
        and mixed_df.filter("n_chars != length(text) OR size != 'extra'").isEmpty()
    )
    targets = MIXTURE.targets(count_words_by_source(docs))
    assert count_words_by_source(mixed_df) == {
        source: round(target) for source, target in targets.items() if target
    }


def test_empty_input_returns_empty_mixture(spark):
    assert mix_documents(create_documents(spark, [], SCHEMA), MIXTURE).count() == 0
