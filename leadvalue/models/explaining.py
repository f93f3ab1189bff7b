"""Spreading the work of Shapley values over tasks.

A tree's tables cost as much as looking up some twenty thousand rows in them, so a task explains many rows at once.
Where that would leave cores idle, several tasks take the same rows, each with its share of the trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from leadvalue.models.attribution import ATTRIBUTIONS
from leadvalue.models.forest import Forest
from leadvalue.models.shapley import Explainer
from leadvalue.operators.columns import quote
from leadvalue.session import add_package_to_worker_path
from leadvalue.storage import cut_lineage

MatrixBuilder = Callable[[pa.RecordBatch], np.ndarray]

_MOST_ROWS = 100_000
_MAX_CELLS = 2**22
# The tables of fewer nodes are built in less time than a shuffle takes.
_FEWEST_NODES_TO_SPREAD = 20_000

_ROW = "_explained_row"
_TREE_SHARD = "_share_of_trees"
_EXPLANATION = [
    StructField("prediction", DoubleType()),
    StructField("base_value", DoubleType()),
    StructField(ATTRIBUTIONS, ArrayType(DoubleType())),
]


def explain_rows(
    rows: DataFrame,
    forest: Forest,
    offset: float,
    matrix_of: MatrixBuilder,
    shown: list[int],
) -> DataFrame:
    """Append ``prediction``, ``base_value`` and the ``attributions`` of the ``shown`` columns of the forest's input.

    Every task explains its own rows; nothing is shuffled.
    """
    return _explain_tree_shards(
        rows.withColumn(_TREE_SHARD, F.lit(0)), 1, forest, offset, matrix_of, shown
    ).drop(_TREE_SHARD)


def explain_rows_balanced(
    rows: DataFrame,
    width: int,
    forest: Forest,
    offset: float,
    matrix_of: MatrixBuilder,
    shown: list[int],
) -> DataFrame:
    """Like ``explain_rows``, with equal work for every core. The rows have ``width`` features and are read twice."""
    if len(forest.value) < _FEWEST_NODES_TO_SPREAD:
        return explain_rows(rows, forest, offset, matrix_of, shown)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    fewest_blocks = max(math.ceil(rows.count() / _max_batch_rows(width)), 1)
    n_tasks = n_cores * math.ceil(fewest_blocks / n_cores)
    n_shares = min(n_tasks // fewest_blocks, len(forest))
    if n_shares == 1:
        return explain_rows(rows.repartition(n_tasks), forest, offset, matrix_of, shown)

    n_blocks = n_tasks // n_shares
    numbered = cut_lineage(rows.withColumn(_ROW, F.monotonically_increasing_id()))
    copies = numbered.withColumn(_TREE_SHARD, F.explode(F.lit(list(range(n_shares)))))
    dealt = copies.repartitionById(
        n_blocks * n_shares,
        F.expr(f"int({_ROW} % {n_blocks} * {n_shares} + {_TREE_SHARD})"),
    )
    parts = _explain_tree_shards(dealt, n_shares, forest, offset, matrix_of, shown)
    carried = [
        quote(name)
        for name in parts.columns
        if name not in (_ROW, _TREE_SHARD, ATTRIBUTIONS)
    ]
    # Adding the shares in one order gives equal rows equal values, to the last bit.
    in_order = F.sort_array(F.collect_list(F.struct(_TREE_SHARD, ATTRIBUTIONS)))[
        ATTRIBUTIONS
    ]
    total = F.aggregate(
        in_order,
        F.array_repeat(F.lit(0.0), len(shown)),
        lambda a, b: F.zip_with(a, b, F.try_add),
    )
    summed = parts.groupBy(_ROW).agg(
        F.first(F.struct(*carried)).alias("carried"), total.alias(ATTRIBUTIONS)
    )
    return summed.select("carried.*", ATTRIBUTIONS)


def _explain_tree_shards(
    rows: DataFrame,
    n_shares: int,
    forest: Forest,
    offset: float,
    matrix_of: MatrixBuilder,
    shown: list[int],
) -> DataFrame:
    """Explain each row by the share of the trees that it names. Its prediction and base value are those of all."""
    add_package_to_worker_path(rows.sparkSession)
    shipped = rows.sparkSession.sparkContext.broadcast(Explainer(forest.checked()))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        explainer = shipped.value
        for share, held, matrix in _group_batches(batches, matrix_of):
            attributions = explainer.attributions(matrix, share, n_shares)
            predictions = offset + explainer.forest.predict(matrix)
            first = 0
            for batch in held:
                own = slice(first, first + len(batch))
                bounds = np.arange(len(batch) + 1, dtype="int32") * len(shown)
                added = {
                    "prediction": predictions[own],
                    "base_value": np.full(len(batch), offset + explainer.base_value),
                    ATTRIBUTIONS: pa.ListArray.from_arrays(
                        bounds, attributions[own, shown].ravel()
                    ),
                }
                yield pa.record_batch(
                    dict(zip(batch.schema.names, batch.columns)) | added
                )
                first = own.stop

    return rows.mapInArrow(explain, StructType([*rows.schema, *_EXPLANATION]))


def _group_batches(
    batches: Iterable[pa.RecordBatch], matrix_of: MatrixBuilder
) -> Iterator[tuple[int, list, np.ndarray]]:
    """Runs of batches with the matrix of all their rows. A task's rows all name the same share."""
    held, matrices = [], []
    for batch in filter(len, batches):
        held.append(batch)
        matrices.append(matrix_of(batch))
        is_heavy = sum(own.nbytes for own in held) > 16 * _MAX_CELLS
        if is_heavy or sum(map(len, held)) >= _max_batch_rows(matrices[0].shape[1]):
            yield held[0][_TREE_SHARD][0].as_py(), held, np.concatenate(matrices)
            held, matrices = [], []
    if held:
        yield held[0][_TREE_SHARD][0].as_py(), held, np.concatenate(matrices)


def _max_batch_rows(width: int) -> int:
    return max(min(_MOST_ROWS, _MAX_CELLS // width), 1)
