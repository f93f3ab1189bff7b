"""Build packed training sequences from a raw corpus: filter, deduplicate, remove repeated passages, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadvalue.llm import queries as production
from leadvalue.llm.mixing import mix_documents
from leadvalue.llm.near_duplicates import drop_near_duplicates
from leadvalue.llm.packing import chunk_documents, assign_chunks_to_sequences
from leadvalue.llm.quality import filter_by_quality
from leadvalue.llm.repeats import remove_repeats
from leadvalue.llm.scratch import ScratchSpace, store

# A repeated passage is removed if it reaches either threshold: word count (regardless of word length) or byte size.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by resampling towards those labelled as high quality."""
    return filter_by_quality(docs, production.read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long repeated passages and drop documents that contain nothing else."""
    return remove_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its mixture weight; a document sampled in two epochs appears twice."""
    return mix_documents(docs, production.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ``ids``, sequence and offset."""
    capacity = production.SEQUENCE_TOKENS
    chunks = chunk_documents(
        docs,
        production.tokenizer_path(),
        end_id=production.PACKING_END_ID,
        capacity=capacity,
    )
    return assign_chunks_to_sequences(chunks, capacity=capacity)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared directory for the next stage."""
    docs = production.read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in upstream_stages:
            stage_output = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(docs)
            docs = stage_output
        return store(final_stage(spark, docs, sf_dir))
