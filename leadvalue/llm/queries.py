"""Queries that run each corpus operator on a full table in a data directory, using production parameters."""

from __future__ import annotations

import itertools
import os
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue import storage
from leadvalue.llm.columns import doc_id, utf8_bytes, word_count
from leadvalue.llm.kd_tree import top_inner_products
from leadvalue.llm.language_model import train_language_model
from leadvalue.llm.licenses import scan_licenses
from leadvalue.llm.mixing import MixtureConfig, Source, plan_mixture
from leadvalue.llm.multiprobe import nearest_neighbours
from leadvalue.llm.near_duplicates import find_near_duplicates
from leadvalue.llm.packing import chunk_documents, assign_chunks_to_sequences
from leadvalue.llm.quality import classify_quality
from leadvalue.llm.repeats import find_repeats
from leadvalue.llm.token_files import read_token_files, write_token_files
from leadvalue.operators.sizing import ensure_parallelism

SEQUENCE_TOKENS = 4096
PACKING_END_ID = 1
FILE_END_ID = 2
REPEAT_BYTES = 400


def _round_robin_weights(sources: Sequence[Source]) -> list[int]:
    return list(itertools.islice(itertools.cycle((5, 2, 1)), len(sources)))


MIXTURE = MixtureConfig(_round_robin_weights, total=1.5, most_epochs=2)

HIGHEST_INNER_PRODUCTS_SQL = (
    resources.files(__package__) / "highest_inner_products.sql"
).read_text()


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(storage.join_path(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it across cores if it is stored as a single unsplittable file."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each chunk's position and checksum."""
    docs_df = read_documents(spark, data_dir)
    chunks_df = chunk_documents(
        docs_df, tokenizer_path(), end_id=PACKING_END_ID, capacity=SEQUENCE_TOKENS
    )
    return assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the canonical document in each cluster."""
    clusters_df = find_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn("keep", F.expr("doc_id <=> class_id"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours among non-zero embeddings for each id divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings").filter(
        F.exists("embedding", lambda x: x != 0)
    )
    return nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 100 = 0"), k=10)


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled good and flag the ones selected by importance resampling."""
    return classify_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mixture."""
    sizes_df = read_documents(spark, data_dir).select(
        doc_id(), "source", word_count().alias("size")
    )
    plan_df = plan_mixture(sizes_df, F.col("size"), MIXTURE)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products of quantised embeddings for each id divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=20, scale=64
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on an 80% split, which includes documents with a null id, and score all documents."""
    docs_df = read_documents(spark, data_dir)
    held_out = F.crc32(utf8_bytes("doc_id")) % 5 == 1
    model = train_language_model(docs_df.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.score(docs_df).select(*columns)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated spans of at least 400 bytes, and a hash of the remaining text."""
    return find_repeats(read_documents(spark, data_dir), REPEAT_BYTES).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, read them back and return each document's offset and checksum."""
    output_dir = storage.new_folder_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_path(),
        end_id=FILE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the usage they permit."""
    return scan_licenses(read_documents(spark, data_dir))
