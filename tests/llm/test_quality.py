from __future__ import annotations

import random

import pytest

from leadvalue.llm.quality import ResamplingConfig, classify_quality, filter_by_quality
from leadvalue.llm.queries import read_table
from tests.helpers import rows_of, create_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_random_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_predictions_match_held_out_labels(spark, small_dir):
    labels = read_table(spark, small_dir, "labels")
    classified_df = classify_quality(
        read_table(spark, small_dir, "documents"), labels.filter("doc_id % 3 > 0")
    )
    held_out_df = classified_df.join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    ).selectExpr("quality", "int(keep) AS keep")
    keep_rates = dict(held_out_df.groupBy("quality").avg("keep").collect())
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_fixed_size_sample_selects_top_keys_and_varies_by_seed(spark):
    rng = random.Random(0)
    # Simulate low-quality text with uppercase words and exclamation marks.
    records = [
        (
            n,
            (
                generate_random_text(rng, 50).upper().replace(" ", "!! ")
                if n < 30
                else generate_random_text(rng, 50)
            ),
        )
        for n in range(120)
    ]
    docs = create_documents(spark, records)
    labels = create_dataframe(spark, [(n, 1) for n in range(30, 120, 2)], LABELS_SCHEMA)
    samples = []
    for seed in (0, 1):
        rows = (
            classify_quality(docs, labels, ResamplingConfig(size=40, seed=seed))
            .orderBy("sampling_key")
            .collect()
        )
        assert [row.keep for row in rows] == [False] * 80 + [True] * 40
        samples.append({row.doc_id for row in rows if row.keep})
    assert samples[0] != samples[1] and min(samples[0] | samples[1]) >= 30


@pytest.mark.parametrize(
    "labels", [[], [(9004, 1), (9004, 1), (None, 0), (9005, None), (1, 1), (77, 0)]]
)
def test_keeps_all_non_blank_documents_without_negative_examples(spark, labels):
    docs = create_documents(
        spark, [*EDGE_CASE_ROWS, (1, generate_random_text(random.Random(1), 200_000))]
    )
    filtered_df = filter_by_quality(
        docs, create_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert rows_of(filtered_df) == rows_of(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (9001, 9002, 9003)")
    )


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, records):
    classified_df = classify_quality(
        create_documents(spark, records),
        create_dataframe(spark, [(1, 1)], LABELS_SCHEMA),
    )
    assert rows_of(classified_df) == [(1, None, None, False)] * len(records)
