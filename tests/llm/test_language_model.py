from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from leadvalue.llm.language_model import train_language_model
from leadvalue.llm.maxent import BRANCHES, N_SYMBOLS, Maxent
from leadvalue.llm.queries import language_model_scores
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_random_text


def test_probabilities_sum_to_one_for_random_context():
    rng = np.random.default_rng(0)
    model = Maxent(
        rng.random(N_SYMBOLS), rng.standard_normal((1024, BRANCHES)).astype(np.float32)
    )
    context = np.repeat(
        rng.integers(0, 9999, (4, 1)).astype(np.uint32), N_SYMBOLS, axis=1
    )
    assert (
        10 ** model.log10_probabilities(np.arange(N_SYMBOLS), context)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_counts_are_exact_for_frequent_rare_and_unknown_words(spark):
    rng = random.Random(0)
    train_records = [
        (doc_id, generate_random_text(rng, 40).title()) for doc_id in range(100)
    ] + EDGE_CASE_ROWS
    eval_records = [*train_records, (200, generate_random_text(rng, 60_000))]

    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for _, text in train_records for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens),
        )
        for doc_id, tokens in (
            (doc_id, tokenize(text)) for doc_id, text in eval_records
        )
    ]
    model = train_language_model(
        create_documents(spark, train_records), weight_bits=12, most_frequent_words=50
    )
    assert (
        model.vocabulary.n_tokens == counts.total()
        and 0 < len(model.vocabulary.frequent) <= 50
    )
    rows = model.score(create_documents(spark, eval_records)).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_model_learns_word_order(spark):
    rng = random.Random(1)
    phrases = ["red apples grow", "cold rivers run", "old bells ring"]
    model = train_language_model(
        create_documents(
            spark,
            [(doc_id, " ".join(rng.choices(phrases, k=200))) for doc_id in range(400)],
        )
    )
    words = " ".join(rng.choices(phrases, k=30)).split()
    records = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    fluent, shuffled = (
        model.score(create_documents(spark, records)).orderBy("doc_id").collect()
    )
    assert (
        fluent.score > 0.5 * fluent.base_score and shuffled.score < shuffled.base_score
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    rows = language_model_scores(spark, small_dir).filter("held_out").collect()
    assert sum(row.score - row.base_score for row in rows) > 0.1 * sum(
        row.n_tokens for row in rows
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(create_documents(spark, []), weight_bits=8)
    assert model.score(create_documents(spark, [])).count() == 0
    (row,) = model.score(create_documents(spark, [(1, "two words")])).collect()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and math.isfinite(row.score)
