"""Near-duplicate detection using Order MinHash candidates, banded alignment checks and connected components.

Exact duplicates are first collapsed into a single node. ``bucket_links`` then finds the same clusters as aligning
all pairs in every bucket would, without materializing those pairs.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.batches import Batches, map_batches, pack, split_batches
from leadvalue.llm.bucket_links import cluster_bucket_members, with_root
from leadvalue.llm.columns import content_hash, doc_id, utf8_bytes
from leadvalue.llm.order_minhash import OrderMinHash, hash_words
from leadvalue.llm.scratch import ScratchSpace, store
from leadvalue.operators.joins import look_up

_SIGNATURE_BATCH_BYTES = 2**19


def find_near_duplicates(
    docs_df: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (minimum id in its cluster) and ``class_size`` (cluster row count).

    Null texts and texts without words form a single cluster. Identical rows count as duplicates of each other. If
    all ids in a cluster are null, its ``class_id`` is null.
    """
    hashed_df = docs_df.select(doc_id(), content_hash().alias("digest"))
    return hashed_df.join(_cluster_texts(docs_df, method), "digest").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs_df: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row with the minimum id per ``find_near_duplicates`` cluster, preserving all columns."""
    canonical_df = (
        _cluster_texts(docs_df, method)
        .filter("is_kept")
        .selectExpr("digest AS kept_digest", "class_id", "n")
    )
    hashed_df = docs_df.select(
        doc_id(), content_hash().alias("digest"), F.struct("*").alias("row")
    )
    is_canonical = F.expr("digest = kept_digest AND doc_id <=> class_id")
    matched_df = hashed_df.join(canonical_df.hint("shuffle_hash"), is_canonical).select(
        "digest", "row", "n"
    )
    # Only texts that occur more than once can have duplicate rows, so the others skip the extra shuffle.
    return (
        matched_df.filter("n = 1")
        .union(matched_df.filter("n > 1").dropDuplicates(["digest"]))
        .select("row.*")
    )


def _cluster_texts(docs_df: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each distinct text's row count ``n``, its cluster and whether it is the cluster's canonical text."""
    texts_df = docs_df.select(
        doc_id(), content_hash().alias("digest"), utf8_bytes().alias("text")
    )
    with ScratchSpace(docs_df.sparkSession) as scratch:
        signatures_df = map_batches(
            texts_df,
            functools.partial(_compute_signatures, method),
            "doc_id long, digest binary, buckets array<long>",
        )
        distinct_df = signatures_df.groupBy("digest", "buckets").agg(
            F.expr("min(doc_id) AS first_id"), F.expr("count(*) AS n")
        )
        indexed_df = distinct_df.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
        nodes_df = scratch.store(indexed_df)

        node_buckets_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
        collisions_df = (
            node_buckets_df.groupBy("bucket")
            .agg(F.count("*").alias("bucket_size"))
            .filter("bucket_size > 1")
        )
        members_df = scratch.store(
            look_up(node_buckets_df, collisions_df, ["bucket"], how="inner")
        )
        candidates_df = nodes_df.join(
            members_df.select("node").distinct(), "node"
        ).selectExpr("node", "digest AS own", "first_id")
        candidate_texts_df = texts_df.join(
            candidates_df, F.expr("digest = own AND doc_id <=> first_id")
        ).select("node", "text")
        words_df = map_batches(
            candidate_texts_df, _hash_words, "node long, words binary"
        ).dropDuplicates(["node"])

        clustered_df = with_root(
            nodes_df,
            cluster_bucket_members(
                members_df, scratch.store(words_df), method, scratch
            ),
        )
        canonical_doc = F.min(F.struct(F.isnull("first_id"), "first_id", "digest"))
        clusters_df = clustered_df.groupBy("root").agg(
            canonical_doc.alias("first"), F.sum("n").alias("class_size")
        )
        columns = [
            "digest",
            "n",
            "first.first_id AS class_id",
            "class_size",
            "digest = first.digest AS is_kept",
        ]
        return store(
            look_up(clustered_df, clusters_df, ["root"], how="inner").selectExpr(
                *columns
            )
        )


def _compute_signatures(method: OrderMinHash, batches: Batches):
    for batch in split_batches(batches, "text", most_bytes=_SIGNATURE_BATCH_BYTES):
        signatures = method.sign(*method.shingle(*hash_words(batch["text"])))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * method.signatures
        yield [
            batch["doc_id"],
            batch["digest"],
            pa.ListArray.from_arrays(offsets, signatures.ravel()),
        ]


def _hash_words(batches: Batches):
    for batch in split_batches(batches, "text"):
        yield [batch["node"], pack(*hash_words(batch["text"]))]
