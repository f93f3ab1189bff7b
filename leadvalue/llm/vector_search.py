"""Sharded top-k vector search with a pluggable per-shard index.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate embeddings spread evenly. A task builds
its shard's index once and runs the queries against it in blocks. Each query first searches a single shard. The cost
of its k-th hit there is then used as an upper bound when searching all other shards.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadvalue.llm.batches import Batches, map_batches, find_run_starts
from leadvalue.llm.scratch import store

_QUERIES_PER_BLOCK = 1024
_MIN_SHARD_ROWS = 1024
_MAX_SHARD_CELLS = 2**23


class ShardIndex(Protocol):
    """An index over one shard's ids and vectors, which are supplied in ascending id order."""

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int
    ) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and costs of up to ``k`` vectors per query, excluding itself, ordered by cost and then id.

        Vectors whose cost exceeds the query's bound may be omitted. The bound can be infinite.
        """


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) from rows with a non-null id and a non-empty, finite vector.

    Rows are deduplicated by id. If an id has several different vectors, the lexicographically smallest is kept.
    """
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = vectors.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], ShardIndex],
    *,
    k: int,
    cost_type: str,
    shard_rows: int,
) -> DataFrame:
    """Find the ``k`` lowest-cost vectors of the same dimension for each query.

    Args:
        vectors: A materialized result of ``select_valid_vectors``. The same applies to ``queries``.

    Returns:
        One row per hit, with ``query_id``, ``rank``, ``vec_id`` and ``cost``.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    n_rows, n_cells = vectors.selectExpr(
        "count(*)", "coalesce(sum(size(embedding)), 0)"
    ).first()
    min_parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_SHARD_ROWS
    )
    n_shards = max(
        -(-n_rows // shard_rows), -(-n_cells // _MAX_SHARD_CELLS), min_parallelism, 1
    )
    assigned_shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    sharded_vectors = vectors.withColumns(
        {"shard": assigned_shard, "is_query": F.lit(False)}
    )

    def search(sharded_queries: DataFrame) -> DataFrame:
        combined_df = sharded_vectors.unionByName(
            sharded_queries.withColumn("is_query", F.lit(True)),
            allowMissingColumns=True,
        )
        partitioned_df = combined_df.withColumn(
            "length", F.size("embedding")
        ).repartitionById(n_shards, "shard")
        schema = f"query_id long, vec_ids array<long>, costs array<{cost_type}>"
        sorted_df = partitioned_df.sortWithinPartitions("length", "is_query", "vec_id")
        return map_batches(
            sorted_df, functools.partial(_search_shard, build, k), schema
        )

    initial_hits = store(
        search(
            queries.withColumns(
                {"shard": assigned_shard, "bound": F.lit(None).cast(cost_type)}
            )
        )
    )
    bounds = initial_hits.select(
        F.col("query_id").alias("vec_id"), F.get("costs", k - 1).alias("bound")
    )
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    remaining_hits = search(
        queries.join(bounds, "vec_id")
        .withColumn("shard", all_shards)
        .filter(F.col("shard") != assigned_shard)
    )

    hits = initial_hits.union(remaining_hits).selectExpr(
        "query_id", "inline(arrays_zip(vec_ids, costs)) AS (vec_id, cost)"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "cost").filter(
        F.col("rank") <= k
    )


def _search_shard(
    build: Callable[[np.ndarray, np.ndarray], ShardIndex], k: int, batches: Batches
):
    for _, dimension_blocks in itertools.groupby(
        _split_uniform_blocks(batches), lambda block: block["length"][0].as_py()
    ):
        index = None
        for is_query, blocks in itertools.groupby(
            dimension_blocks, lambda block: block["is_query"][0].as_py()
        ):
            if not is_query:
                index = build(
                    *_extract_ids_and_vectors(pa.concat_batches(list(blocks)))
                )
            elif index is not None:
                for block in blocks:
                    bounds = np.array(
                        [
                            np.inf if x is None else x
                            for x in block["bound"].to_pylist()
                        ],
                        object,
                    )
                    yield [
                        block["vec_id"],
                        *zip(
                            *index.search(*_extract_ids_and_vectors(block), bounds, k)
                        ),
                    ]


def _split_uniform_blocks(batches: Batches) -> Iterable[pa.RecordBatch]:
    """Split batches into small blocks whose rows share the same vector dimension and ``is_query`` flag."""
    for batch in batches:
        group_keys = 2 * batch["length"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        boundaries = sorted(
            {
                *find_run_starts(group_keys),
                *range(0, len(batch), _QUERIES_PER_BLOCK),
                len(batch),
            }
        )
        yield from (
            batch.slice(start, stop - start)
            for start, stop in itertools.pairwise(boundaries)
        )


def _extract_ids_and_vectors(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return block["vec_id"].to_numpy(), block["embedding"].flatten().to_numpy().reshape(
        len(block), -1
    )
