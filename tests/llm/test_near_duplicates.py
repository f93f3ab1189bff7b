from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from leadvalue.llm.alignment import is_within_edit_distance
from leadvalue.llm.components import connected_components
from leadvalue.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from leadvalue.llm.order_minhash import OrderMinHash, hash_words
from leadvalue.llm.scratch import ScratchSpace
from tests.helpers import rows_of, create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents,
    generate_random_words,
    generate_random_text,
)


def edit_distance(left: np.ndarray, right: np.ndarray) -> int:
    row = insertion_costs = np.arange(len(right) + 1)
    for item in left:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != item)))
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    return int(row[-1])


def apply_random_edits(
    rng: random.Random, items: list, n_edits: int, item_factory
) -> list:
    items = list(items)
    for _ in range(n_edits):
        index = rng.randrange(len(items))
        items[index : index + rng.randint(0, 1)] = [
            item_factory() for _ in range(rng.randint(0, 1))
        ]
    return items


def test_banded_alignment_is_exact_at_distance_threshold():
    rng = random.Random(0)
    for _ in range(60):
        vocab_size, length = rng.choice([2, 5, 1000]), rng.choice([30, 300, 700])
        left = [rng.randrange(vocab_size) for _ in range(length)]
        shift = rng.choice([0, length // 7])
        right = apply_random_edits(
            rng,
            left[shift:] + left[:shift],
            rng.randint(1, length // 4),
            lambda: rng.randrange(vocab_size),
        )
        pair = np.array(left), np.array(right)
        assert is_within_edit_distance(
            *pair, edit_distance(*pair)
        ) and not is_within_edit_distance(*pair, edit_distance(*pair) - 1)


def test_signatures_are_sensitive_to_shingle_order_and_repetition():
    words = [f"w{n}" for n in range(300)]
    minhash = OrderMinHash(shingle_words=1, signatures=200)
    texts = pa.array(
        [" ".join(text).encode() for text in (words, words, words[::-1], words * 4)]
    )
    base_sig, duplicate_sig, reversed_sig, repeated_sig = minhash.sign(
        *minhash.shingle(*hash_words(texts))
    )
    assert (
        (base_sig == duplicate_sig).all()
        and (base_sig == reversed_sig).mean() == 0
        and (base_sig == repeated_sig).mean() < 0.1
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges_df = create_dataframe(
        spark,
        [*itertools.pairwise(path), *((node, 200) for node in range(100, 201))],
        "a long, b long",
    )
    with ScratchSpace(spark) as scratch:
        expected = [(node, 0) for node in range(1, 60)] + [
            (node, 100) for node in range(101, 201)
        ]
        assert rows_of(connected_components(edges_df, scratch)) == expected


def test_clusters_match_brute_force_pairwise_alignment(spark, monkeypatch):
    monkeypatch.setattr("leadvalue.llm.bucket_links._BLOCK_WORDS", 300)
    rng, texts = random.Random(1), []
    shared_prefix = generate_random_words(rng, 60)
    for _ in range(6):
        variants = [generate_random_words(rng, 120)]
        for _ in range(9):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randint(0, 9),
                    lambda: f"x{rng.random()}",
                )
            )
        texts += variants
    texts += [
        shared_prefix + generate_random_words(rng, rng.randint(5, 50))
        for _ in range(30)
    ]
    texts.append(texts[0][60:] + texts[0][:60])
    rng.shuffle(texts)

    shingles = [
        np.array(
            [hash(tuple(text[start : start + 5])) for start in range(len(text) - 4)]
        )
        for text in texts
    ]
    expected = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingles), 2):
        if np.isin(left, right).any() and 5 * edit_distance(left, right) <= max(
            len(left), len(right)
        ):
            min_id, max_id = sorted((expected[i], expected[j]))
            expected = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in expected
            ]

    result_df = find_near_duplicates(
        create_documents(
            spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
        )
    )
    assert rows_of(result_df) == [
        (doc_id, cluster_id, expected.count(cluster_id))
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = generate_random_text(random.Random(2), 50_000)
    docs_df = create_documents(
        spark, [*EDGE_CASE_ROWS, (7, f"Preface. {long_text}"), (8, long_text)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows_of(deduplicated_df.select("doc_id")) == [
        (None,),
        (7,),
        (9001,),
        (9004,),
        (9004,),
        (9005,),
    ]


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_handles_empty_and_single_row_input(spark, records):
    assert rows_of(find_near_duplicates(create_documents(spark, records))) == [
        (1, 1, 1)
    ] * len(records)
