"""Cluster near-duplicates within hash buckets without an all-pairs comparison.

1. Align each member with its bucket's pivot (most representative member). This resolves duplicate buckets of any size.
2. In buckets that still span multiple clusters, prune members that share too few shingles with other clusters. This
   eliminates the many texts that collided only because they quote the same passage.
3. The rest are near the threshold. Compare those outside their bucket's largest cluster against the bucket in blocks,
   aligning only pairs that share enough shingles and whose clusters are not yet connected.

Each step is exact. Only the last can be superlinear: the number of borderline texts times their bucket size.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadvalue.llm.alignment import is_within_edit_distance
from leadvalue.llm.batches import Batches, map_batches, split_batches, unpack_binary
from leadvalue.llm.components import connected_components
from leadvalue.llm.order_minhash import WORD_HASH, OrderMinHash
from leadvalue.llm.scratch import ScratchSpace
from leadvalue.operators.joins import look_up

_BLOCK_WORDS = 2**19


def cluster_bucket_members(
    members: DataFrame, words: DataFrame, method: OrderMinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``connected_components`` of near-duplicates that share a bucket.

    Args:
        members: A materialized table of ``node``, ``bucket`` and ``bucket_size``.
        words: A materialized table of each ``node`` and its hashed ``words``.
    """
    pivot_scores = members.groupBy("node").agg(
        F.sum(F.length(F.bin("bucket_size"))).alias("typicality")
    )
    pivot_expr = F.max(F.struct("typicality", "node"))["node"].alias("pivot")
    pivots = members.join(pivot_scores, "node").groupBy("bucket").agg(pivot_expr)
    members = scratch.store(
        look_up(members, pivots, ["bucket"], how="inner").filter("node != pivot")
    )
    roots = connected_components(_links_to_pivots(members, words, method), scratch)

    members = _find_unresolved_members(with_root(members, roots), scratch)
    if members.isEmpty():
        return roots
    unresolved = scratch.store(
        words.join(members.select("node", "root").distinct(), "node")
    )
    candidates = scratch.store(_filter_link_candidates(unresolved, method))
    members = _find_unresolved_members(
        members.join(candidates, "node", "left_semi"), scratch
    )
    edges = scratch.store(_compare_block_pairs(members, candidates, method))
    return (
        roots if edges.isEmpty() else connected_components(roots.union(edges), scratch)
    )


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's component ``root``, defaulting to the node itself."""
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _links_to_pivots(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    pairs = members.selectExpr(
        "least(node, pivot) AS low", "greatest(node, pivot) AS high"
    ).distinct()
    pair_words = pairs.join(words.toDF("low", "low_words"), "low").join(
        words.toDF("high", "high_words"), "high"
    )
    return map_batches(
        pair_words,
        functools.partial(_verify_candidate_pairs, method),
        "low long, high long",
    )


def _find_unresolved_members(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return members of multi-cluster buckets, with their ``root`` and that of the bucket's ``largest`` cluster."""
    members = members.select("bucket", "node", "root")
    sizes = members.groupBy("bucket", "root").count()
    buckets = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root")).alias("top"), F.count("*").alias("n")
    )
    unresolved_buckets = buckets.filter("n > 1").selectExpr(
        "bucket", "top.root AS largest"
    )
    return scratch.store(look_up(members, unresolved_buckets, ["bucket"], how="inner"))


def _filter_link_candidates(nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    """Keep nodes that could match a node in another cluster. Each shingle unique to their cluster costs an edit."""
    schema = "node long, root long, shingle long"
    shingles = map_batches(
        nodes.repartition("node"), functools.partial(_explode_shingles, method), schema
    )
    cross_cluster = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(root) < max(root)").alias("crosses"))
        .filter("crosses")
    )
    shared_counts = (
        look_up(shingles, cross_cluster, ["shingle"], how="inner")
        .groupBy("node")
        .count()
    )
    n_shingles = F.greatest(
        F.length("words") / WORD_HASH.itemsize - method.shingle_words + 1, F.lit(1)
    ).cast("long")
    with_counts = nodes.join(shared_counts, "node").withColumn("n_shingles", n_shingles)
    is_candidate = F.col("n_shingles") - F.col("count") <= method.most_edits(
        F.col("n_shingles")
    )
    return with_counts.filter(is_candidate).select("node", "n_shingles", "words")


def _compare_block_pairs(
    members: DataFrame, candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Compare members outside a bucket's largest cluster with all bucket members, in block pairs of bounded size."""
    flagged = members.join(candidates.drop("words"), "node").withColumn(
        "is_outsider", F.expr("root != largest")
    )
    block_counts = flagged.groupBy("bucket").agg(
        F.ceil(
            F.expr("sum(n_shingles) FILTER (WHERE is_outsider)") / _BLOCK_WORDS
        ).alias("n_asking"),
        F.ceil(F.sum("n_shingles") / _BLOCK_WORDS).alias("n_asked"),
    )
    query_blocks = "transform(sequence(0, n_asked - 1), asked -> (pmod(xxhash64(node), n_asking), asked, true))"
    target_blocks = "transform(sequence(0, n_asking - 1), asking -> (asking, pmod(xxhash64(node, 1), n_asked), false))"
    with_counts = look_up(flagged, block_counts, ["bucket"], how="inner")
    queries, targets = (
        df.selectExpr(
            "bucket", "node", "root", f"inline({blocks_expr}) AS (asking, asked, asks)"
        )
        for df, blocks_expr in (
            (with_counts.filter("is_outsider"), query_blocks),
            (with_counts, target_blocks),
        )
    )
    block_pairs = (
        queries.union(targets)
        .join(candidates, "node")
        .groupBy("bucket", "asking", "asked")
    )
    return block_pairs.applyInArrow(
        lambda block_pair: _link_clusters(method, block_pair), "low long, high long"
    )


def _link_clusters(method: OrderMinHash, block_pair: pa.Table) -> pa.Table:
    shingles, offsets = method.shingle(
        *unpack_binary(block_pair["words"].combine_chunks(), WORD_HASH)
    )
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    sequences = np.split(shingle_ids, offsets[1:-1])
    lengths = np.diff(offsets)
    roots = block_pair["root"].to_numpy().copy()
    is_query = block_pair["asks"].to_numpy()
    edges = []
    for query in np.flatnonzero(is_query):
        in_query = np.zeros(len(unique_shingles), bool)
        in_query[sequences[query]] = True
        max_lengths = np.maximum(lengths, lengths[query])
        min_edits = max_lengths - np.add.reduceat(in_query[shingle_ids], offsets[:-1])
        for target in np.flatnonzero(
            ~is_query & (min_edits <= method.most_edits(max_lengths))
        ):
            if roots[target] != roots[query] and _is_near_duplicate(
                method, sequences[query], sequences[target]
            ):
                edges.append((roots[query], roots[target]))
                roots[roots == roots[query]] = roots[target]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["low", "high"])


def _explode_shingles(method: OrderMinHash, batches: Batches):
    for batch in split_batches(batches, "words"):
        shingles, offsets = method.shingle(*unpack_binary(batch["words"], WORD_HASH))
        key_columns = (
            np.repeat(batch[name].to_numpy(), np.diff(offsets))
            for name in ("node", "root")
        )
        yield [*key_columns, shingles.view(np.int64)]


def _verify_candidate_pairs(method: OrderMinHash, batches: Batches):
    def to_shingle_sequences(words: pa.BinaryArray) -> list[np.ndarray]:
        shingles, offsets = method.shingle(*unpack_binary(words, WORD_HASH))
        return np.split(shingles, offsets[1:-1])

    for batch in split_batches(batches, "low_words", "high_words"):
        pairs = zip(
            to_shingle_sequences(batch["low_words"]),
            to_shingle_sequences(batch["high_words"]),
        )
        is_match = [_is_near_duplicate(method, *pair) for pair in pairs]
        yield [batch["low"].filter(is_match), batch["high"].filter(is_match)]


def _is_near_duplicate(
    method: OrderMinHash, left: np.ndarray, right: np.ndarray
) -> bool:
    return is_within_edit_distance(
        left, right, int(method.most_edits(max(len(left), len(right))))
    )
