from __future__ import annotations

import string

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from leadvalue.llm.queries import read_table
from leadvalue.llm.scratch import store
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark, tiny_dir, token_ids):
    docs = create_documents(
        spark,
        [*read_table(spark, tiny_dir, "documents").collect(), *EDGE_CASE_ROWS],
        SCHEMA,
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], tiny_dir)))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])

    raw, filtered, deduped, trimmed, mixed = (
        [row.text for row in df.collect()] for df in stage_dfs[:-1]
    )
    assert 0.7 * len(raw) < len(filtered) < len(raw) and set(filtered) < set(raw)
    assert len(set(deduped)) == len(deduped) and set(deduped) < set(filtered)
    assert sum(map(len, trimmed)) <= sum(map(len, deduped))
    n_words = [
        sum(len(text.encode().split()) for text in texts) for texts in (trimmed, mixed)
    ]
    assert abs(n_words[1] - 1.5 * n_words[0]) <= 11
    assert sum(row.length for row in stage_dfs[-1].collect()) == sum(
        len(token_ids(text)) + 1 for text in mixed
    )


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark):
    # Synthetic text made of single-letter words.
    over_fifty = " ".join(string.ascii_letters[:51])
    fifty = " ".join(string.ascii_letters[:1:-1])
    texts = [
        f"one {over_fifty} two",
        f"three {over_fifty}",
        over_fifty,
        f"five {fifty} six",
        f"nine {fifty} seven",
    ]
    deduped_df = corpus_pipeline.cut_repeats(
        spark, create_documents(spark, list(enumerate(texts))), ""
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        0: "one  two",
        1: "three ",
        3: texts[3],
        4: texts[4],
    }


def test_pipeline_handles_empty_corpus(spark, tiny_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pa.Table.from_pylist([], pq.read_schema(f"{tiny_dir}/{name}")),
            tmp_path / name,
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
