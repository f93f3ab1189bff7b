from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from leadvalue.llm.queries import tokenizer_path
from leadvalue.llm.rans import RansCodec, CorruptBlockError, scale_counts
from leadvalue.llm.token_files import read_token_files, write_token_files
from leadvalue.session import configured
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents, generate_random_text


@pytest.mark.parametrize(
    ("n_ids", "n_kinds"), [(1, 1), (5000, 1), (127, 50), (100_003, 70_000)]
)
def test_checkpoints_decode_independently_and_size_is_near_entropy(n_ids, n_kinds):
    ids = np.random.default_rng(0).zipf(1.3, n_ids) % n_kinds
    counts = np.bincount(ids)
    codec = RansCodec(scale_counts(counts))
    stream, checkpoints = codec.encode(ids, 3000)
    assert np.array_equal(
        np.concatenate(
            [codec.decode(stream, checkpoint) for checkpoint in checkpoints[::-1]][::-1]
        ),
        ids,
    )
    assert 8 * len(stream) <= 1.01 * -np.log2(counts[ids] / n_ids).sum()


def test_decode_detects_corruption():
    ids = np.random.default_rng(0).integers(0, 300, 5000)
    codec = RansCodec(scale_counts(np.bincount(ids)))
    stream, (checkpoint,) = codec.encode(ids, 5000)
    # Deliberately corrupt the stream by flipping a byte or truncating it.
    for corrupted in (
        stream[:100] + bytes([stream[100] ^ 255]) + stream[101:],
        stream[:400],
    ):
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupted, checkpoint)


def test_round_trip_returns_all_documents_in_id_order(spark, tmp_path, token_ids):
    rng = random.Random(1)
    output_dir = str(tmp_path / "tokens")
    records = [
        (n * 7 % 200, generate_random_text(rng, rng.randint(1, 80))) for n in range(200)
    ]
    records += [(-4, generate_random_text(rng, 30_000)), *EDGE_CASE_ROWS]
    docs = create_documents(spark, records)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            docs,
            output_dir,
            tokenizer_path(),
            end_id=2,
            block_ids=900,
            checkpoint_ids=256,
        )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()

    actual = [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert Counter(actual) == Counter(
        (doc_id, *token_ids(text), 2) for doc_id, text in records
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in records if doc_id is not None),
    ]
    assert [row.start for row in rows] == list(
        itertools.accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert (
        read_token_files(spark, output_dir, rows[50].start, rows[90].start)
        .orderBy("start")
        .collect()
        == rows[50:90]
    )


def test_empty_input_writes_readable_files(spark, tmp_path):
    write_token_files(
        create_documents(spark, []), str(tmp_path / "none"), tokenizer_path(), end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
