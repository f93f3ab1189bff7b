from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadvalue.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from leadvalue.llm.packing_plan import enumerate_patterns, fit_repeats, plan_patterns
from leadvalue.llm.queries import packed_pieces, tokenizer_path
from leadvalue.llm.tokenizing import TokenEncoder
from tests.helpers import create_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_random_text


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_with_cold_and_warm_cache(
    file, monkeypatch
):
    monkeypatch.setattr("leadvalue.llm.tokenizing._CACHE_BITS", 7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        generate_random_text(random.Random(0), 500),
        "x" * 5000,
    ]
    encoder = TokenEncoder(path)
    reference_tokenizer = Tokenizer.from_file(path)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()), end_id=1)
        actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
        assert actual == [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
            for text in texts
        ]


def test_normalization_preserves_token_ids(token_ids):
    # Fuzz with synthetic strings built from edge-case characters.
    fragments = [
        *"aAsStTIJKkhjwy1.,'-_<=>|!éÉİΣ \n\u0301\u0307\u0338\u030c\u030a\u0331\xa0"
    ]
    fragments += ["'re", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(3)
    encoder = TokenEncoder(tokenizer_path())
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=12))
        assert encoder.encode(pa.array([text.encode()]), end_id=1)[0].tolist() == [
            *token_ids(text),
            1,
        ], text


def test_fit_recovers_known_repeat_counts():
    histogram = np.zeros(21, int)
    histogram[[13, 7, 9, 6, 5]] = [1000, 1000, 400, 400, 400]
    patterns = enumerate_patterns(histogram, 3, np.random.default_rng(0))
    assert (patterns.sum(axis=1) == 20).all()
    repeats = dict(zip(map(tuple, patterns.tolist()), fit_repeats(patterns, histogram)))
    assert (repeats[13, 7, 0], repeats[9, 6, 5]) == pytest.approx((1000, 400), abs=1)


@pytest.mark.parametrize(
    ("n_pieces", "typical"),
    [(0, 600), (1, 600), (300, 600), (20_000, 600), (20_000, 60), (10**6, 900)],
)
def test_plan_packs_all_chunks_with_near_minimal_padding(n_pieces, typical):
    lengths = (
        np.random.default_rng(1)
        .lognormal(np.log(typical), 1, n_pieces)
        .astype(int)
        .clip(1, 4096)
    )
    histogram = np.bincount(lengths, minlength=4097)
    plan = plan_patterns(histogram, 8)
    packed_counts = np.zeros_like(histogram)
    for pattern, repeats in plan.items():
        assert sum(pattern) <= 4096
        np.add.at(packed_counts, list(pattern), repeats)
    assert (packed_counts == histogram).all()
    assert plan.total() <= 1.002 * np.ceil(lengths.sum() / 4096) + 1


def test_chunks_reconstruct_documents_and_are_packed_contiguously(spark, token_ids):
    rng = random.Random(2)
    records = [
        (doc_id, generate_random_text(rng, rng.randint(1, 40))) for doc_id in range(150)
    ] + [(200, generate_random_text(rng, 3000)), *EDGE_CASE_ROWS]
    records += [(201, "a " * 63), (202, "a " * 64)]
    packed_df = assign_chunks_to_sequences(
        chunk_documents(
            create_documents(spark, records), tokenizer_path(), end_id=1, capacity=64
        ),
        capacity=64,
    )
    rows = packed_df.collect()

    tokenized_docs = [
        (doc_id, np.array([*token_ids(text), 1], "<u4")) for doc_id, text in records
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64].tobytes())
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert Counter(
        (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in rows
    ) == Counter(expected)

    sequences: dict[int, bytes] = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            4 * row.offset == len(sequences.setdefault(row.sequence_id, b""))
            and row.offset + row.length <= 64
        )
        sequences[row.sequence_id] += row.ids
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        assign_chunks_to_sequences(
            chunk_documents(create_documents(spark, []), tokenizer_path(), end_id=1)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="length"):
        assign_chunks_to_sequences(
            create_dataframe(spark, [(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        )


def test_sequence_count_is_within_one_of_lower_bound(spark, small_dir):
    n_sequences, n_tokens = (
        packed_pieces(spark, small_dir)
        .selectExpr("count(DISTINCT sequence_id)", "sum(length)")
        .first()
    )
    assert n_sequences <= -(-n_tokens // 4096) + 1
