"""Distributed stochastic gradient boosting (Friedman 2002), in stages of trees that are grown in parallel.

The binned training rows are cached in blocks, together with their current predictions. A stage has two steps. First,
``growing`` chooses the splits of the stage's trees from the rows of all blocks. Second, every block routes all its rows
through these trees, and the per-leaf sums are aggregated across the cluster to compute the leaf values.

A stage holds enough trees for their learning rates to sum to about 0.5, so 500 trees at a rate of 0.01 take 10 stages.
The trees of a stage share their Spark jobs.

Every leaf gets two values: a *trial* value fitted without the held-out rows, used to compute the validation loss, and
a *final* value fitted on all rows. This allows early stopping without excluding any row from the final model.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import math
import operator
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from leadvalue import storage
from leadvalue.models.forest import Forest
from leadvalue.models.growing import Grower, RowBlock, collect_and_clean_up
from leadvalue.models.recipe import ABSOLUTE, Recipe
from leadvalue.models.splits import BINS, GRADIENT_STEP
from leadvalue.models.vectors import SparseEntries, to_matrix, is_sparse
from leadvalue.session import add_package_to_worker_path

T = TypeVar("T")

_CORRECTION_PER_STAGE = 0.5
_STAGES_PER_CHECKPOINT = 20
# Both count leaves times blocks. Up to the first, a shuffle costs more than it saves; the second sizes reduce tasks.
_LEAVES_SUMMED_DIRECTLY = 2**14
_LEAVES_SUMMED_PER_TASK = 2**20
# Lower bound on the errors in the reweighted least-squares leaf update used for absolute loss.
_MIN_ABSOLUTE_ERROR = 0.1


@dataclasses.dataclass(frozen=True)
class Binning:
    """The upper bin edges of each feature, and the categorical features, whose codes serve as bin indices."""

    edges: np.ndarray
    coded: np.ndarray

    @classmethod
    def behind(cls, forest: Forest) -> tuple[Binning, Forest]:
        """Invert ``unbinned``: return a fitted forest's binning, and the forest with bin indices as thresholds."""
        edges = np.full((int(forest.feature.max()) + 1, BINS - 1), np.inf)
        threshold = np.zeros(len(forest.value), np.uint8)
        is_numeric_split = ~forest.is_leaf & (forest.level_set < 0)
        for feature in np.unique(forest.feature[is_numeric_split]):
            nodes = np.flatnonzero(is_numeric_split & (forest.feature == feature))
            splits, threshold[nodes] = np.unique(
                forest.threshold[nodes], return_inverse=True
            )
            edges[feature, : len(splits)] = splits
        categorical_features = np.unique(forest.feature[forest.level_set >= 0])
        edges[categorical_features] = np.arange(BINS - 1) + 0.5
        return cls(edges, categorical_features), dataclasses.replace(
            forest, threshold=threshold
        )

    def bins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the bin index of every matrix entry."""
        return np.column_stack(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(self.edges, matrix.T)
            ]
        )

    def bins_of(self, vectors: pa.Array) -> np.ndarray:
        """Return bin indices for a batch of vectors. Implicit zeros in sparse vectors are binned once for all rows."""
        if not is_sparse(vectors):
            return self.bins(to_matrix(vectors))
        entries = SparseEntries.of(vectors)
        bins = np.tile((self.edges < 0).sum(axis=1, dtype=np.uint8), (len(vectors), 1))
        order = np.argsort(entries.features, kind="stable")
        starts = np.searchsorted(
            entries.features[order], np.arange(len(self.edges) + 1)
        )
        for feature in np.flatnonzero(np.diff(starts)):
            indices = order[starts[feature] : starts[feature + 1]]
            bins[entries.rows[indices], feature] = np.searchsorted(
                self.edges[feature], entries.values[indices]
            )
        return bins

    def unbinned(self, forest: Forest) -> Forest:
        """Replace the bin indices in a forest's thresholds with feature values."""
        return dataclasses.replace(
            forest, threshold=self.edges[forest.feature, forest.threshold]
        )


class BoostingTask(NamedTuple):
    """Input columns for training. Rows with weight 0 are used only for evaluation."""

    vector: Column
    target: Column
    weight: Column
    held_out: Column


class _Block(NamedTuple):
    number: int
    bins: np.ndarray
    target: np.ndarray
    held_out: np.ndarray
    # Weights and predictions each have one row for the trial values and one for the final values.
    weights: np.ndarray
    predictions: np.ndarray
    held_out_losses: np.ndarray = np.zeros(0)
    # The sampled rows for each tree of the next stage, cached because every pass of that stage needs them.
    draws: Mapping[int, np.ndarray] | None = None


class _Stage(NamedTuple):
    """The fitted trees of a stage. Spark keeps broadcasts on disk, so they use no memory until they are read."""

    shapes: Broadcast
    leaves: Broadcast
    rate: float


@dataclasses.dataclass
class BoostingResult:
    """All fitted ``stages`` and the number of trees to keep."""

    stages: list[_Stage]
    n_trees: int
    binning: Binning

    def take_forest(self, final: bool = True, unit: float = 1.0) -> Forest:
        """Build the forest from the ``final`` or trial leaf values, scaled by ``unit``. This frees the stages."""
        return Forest.join(self._take_stages(final, unit))

    def _take_stages(self, final: bool, unit: float) -> Iterator[Forest]:
        n_remaining = self.n_trees
        while self.stages:
            shapes, leaves, rate = self.stages.pop(0)
            forest, (steps, cover) = _consume_broadcast(shapes), _consume_broadcast(
                leaves
            )
            if n_selected := min(n_remaining, len(forest)):
                forest = dataclasses.replace(
                    forest,
                    value=rate * steps[int(final)].astype(float) * unit,
                    cover=cover,
                )
                yield self.binning.unbinned(forest.first(n_selected))
                n_remaining -= n_selected


def _consume_broadcast(broadcast: Broadcast[T]) -> T:
    value = broadcast.value
    broadcast.destroy()
    return value


def boost(
    rows: DataFrame, task: BoostingTask, binning: Binning, recipe: Recipe, seed: int
) -> BoostingResult:
    """Fit gradient-boosted trees, starting from a prediction of 0.

    Each partition of ``rows`` is a block, so a reproducible fit requires deterministic partitioning and row order.
    """
    sc = rows.sparkSession.sparkContext
    blocks = previous_blocks = _cache_blocks(rows, task, binning)
    grower = Grower(len(binning.edges), binning.coded, recipe, seed)

    stages: list[_Stage] = []
    losses: list[float] = []
    try:
        for (tree_ids, rate), (next_tree_ids, _) in itertools.pairwise(
            [*_plan_stages(recipe), (range(0), 0)]
        ):
            compute_stats = functools.partial(_compute_block_stats, grower, tree_ids)
            new_losses, block_sizes, sample_counts = zip(
                *blocks.map(compute_stats).collect()
            )
            if previous_blocks is not blocks:
                previous_blocks.unpersist()
            losses += np.sum(new_losses, axis=0).tolist()
            if not tree_ids or (
                losses and 0 < recipe.patience < len(losses) - np.argmin(losses)
            ):
                break

            # Coalesce first: doing so between two Python transformations would take two Python workers per task.
            gradients = _coalesce_to_cores(blocks).map(
                functools.partial(_with_gradients, recipe)
            )
            n_sampled = dict(zip(tree_ids, np.sum(sample_counts, axis=0).tolist()))
            forest = grower.grow(gradients, sum(block_sizes), n_sampled).checked()
            shapes = sc.broadcast(forest)
            leaves = sc.broadcast(_fit_leaves(blocks, shapes, forest.is_leaf, recipe))
            stages.append(_Stage(shapes, leaves, rate))

            apply_stage, subsample = functools.partial(
                _apply_stage, stages[-1], recipe
            ), functools.partial(_subsample_block, grower, next_tree_ids)
            previous_blocks, blocks = blocks, blocks.map(apply_stage).map(
                subsample
            ).persist(StorageLevel.MEMORY_AND_DISK)
            if len(stages) % _STAGES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    return BoostingResult(
        stages, int(np.argmin(losses)) + 1 if recipe.patience else recipe.trees, binning
    )


def _plan_stages(recipe: Recipe) -> Iterator[tuple[range, float]]:
    """Yield each stage's tree IDs and learning rate. The last stage is empty and only evaluates the previous one."""
    n_full_steps = int(recipe.trees * recipe.learning_rate < 1)
    if n_full_steps:
        yield range(1), 1.0
    stage_size = max(round(_CORRECTION_PER_STAGE / recipe.learning_rate), 1)
    for start in (*range(n_full_steps, recipe.trees, stage_size), recipe.trees):
        yield range(start, min(start + stage_size, recipe.trees)), recipe.learning_rate


def _cache_blocks(rows: DataFrame, task: BoostingTask, binning: Binning) -> RDD[_Block]:
    """Cache binned blocks in an RDD, which keeps NumPy arrays between short jobs and can recompute lost blocks."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            (binning.bins_of(batch["vector"]), to_matrix(batch["facts"]))
            for batch in batches
        ]
        if chunks:
            yield pa.record_batch(
                [[np.concatenate(arrays).tobytes()] for arrays in zip(*chunks)],
                ["bins", "facts"],
            )

    def unpack_blocks(
        partition_id: int, packed_rows: Iterable[Row]
    ) -> Iterator[_Block]:
        for row in packed_rows:
            target, weight, held_out = np.frombuffer(row.facts).reshape(-1, 3).T.copy()
            bins = np.frombuffer(row.bins, np.uint8).reshape(len(target), -1)
            weights = _downcast_weights(np.stack([weight * (1 - held_out), weight]))
            yield _Block(
                partition_id,
                bins,
                target,
                held_out > 0,
                weights,
                np.zeros((2, len(bins))),
            )

    add_package_to_worker_path(rows.sparkSession)
    storage.get_shared_folder(rows.sparkSession)
    label_info = F.array(
        *(col.cast("double") for col in (task.target, task.weight, task.held_out))
    )
    examples = rows.select(task.vector.alias("vector"), label_info.alias("facts"))
    packed_df = examples.mapInArrow(pack_partition, "bins binary, facts binary")
    return packed_df.rdd.mapPartitionsWithIndex(unpack_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _coalesce_to_cores(blocks: RDD[_Block]) -> RDD[_Block]:
    """Coalesce to at most one partition per core, so shuffled partial sums do not grow with blocks times nodes."""
    n_cores = blocks.context.defaultParallelism
    return blocks.coalesce(n_cores) if blocks.getNumPartitions() > n_cores else blocks


def _downcast_weights(weights: np.ndarray) -> np.ndarray:
    """Downcast weights to uint8 if they are all 0 or 1. Size matters because every job reads all blocks."""
    is_one = weights == 1
    return is_one.view(np.uint8) if np.array_equal(is_one, weights) else weights


def _subsample_block(grower: Grower, numbers: range, block: _Block) -> _Block:
    sample_rows = grower.draws(_as_rows(block, np.zeros(0)))
    return block._replace(draws={tree: sample_rows(tree) for tree in numbers})


def _compute_block_stats(
    grower: Grower, numbers: range, block: _Block
) -> tuple[np.ndarray, int, list[int]]:
    """Return a block's held-out losses from the previous stage, its row count, and each upcoming tree's sample size."""
    bitmaps = _subsample_block(grower, numbers, block).draws.values()
    return (
        block.held_out_losses,
        len(block.bins),
        [int(np.count_nonzero(np.unpackbits(bitmap))) for bitmap in bitmaps],
    )


def _with_gradients(recipe: Recipe, block: _Block) -> RowBlock:
    gradients = _compute_gradients(
        block.target - block.predictions[0], block.weights[0], recipe
    )
    gradients *= 1 / GRADIENT_STEP
    np.rint(gradients, out=gradients)
    gradients *= GRADIENT_STEP
    return _as_rows(block, gradients)


def _as_rows(block: _Block, gradients: np.ndarray) -> RowBlock:
    return RowBlock(
        block.number,
        block.bins,
        gradients,
        np.flatnonzero(block.weights[0] > 0),
        block.draws,
    )


def _compute_gradients(
    errors: np.ndarray, weights: np.ndarray, recipe: Recipe
) -> np.ndarray:
    return weights * (np.sign(errors) if recipe.loss == ABSOLUTE else errors)


def _compute_gradients_and_hessians(
    block: _Block, recipe: Recipe
) -> tuple[np.ndarray, np.ndarray]:
    """Return weighted gradients and Hessians. The ratio of their sums over a leaf is its optimal step."""
    errors = block.target - block.predictions
    gradients = _compute_gradients(errors, block.weights, recipe)
    if recipe.loss == ABSOLUTE:
        return gradients, block.weights / np.maximum(
            np.abs(errors), _MIN_ABSOLUTE_ERROR
        )
    return gradients, block.weights


def _fit_leaves(
    blocks: RDD[_Block], shapes: Broadcast, is_leaf: np.ndarray, recipe: Recipe
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the trial step, final step and row count of every node. All are 0 for internal nodes."""
    compute_leaf_sums = functools.partial(_leaf_sums, shapes, recipe)
    if is_leaf.sum() * blocks.getNumPartitions() <= _LEAVES_SUMMED_DIRECTLY:
        partial_sums = blocks.flatMap(compute_leaf_sums)
        by_tree = itertools.groupby(
            sorted(partial_sums.collect(), key=operator.itemgetter(0)),
            operator.itemgetter(0),
        )
        results = {
            tree: _leaf_steps(sum(sums for _, sums in group)) for tree, group in by_tree
        }
    else:
        partial_sums = _coalesce_to_cores(blocks).flatMap(compute_leaf_sums)
        n_sums = is_leaf.sum() * partial_sums.getNumPartitions()
        totals = partial_sums.reduceByKey(
            operator.add, math.ceil(n_sums / _LEAVES_SUMMED_PER_TASK), int
        )
        results = dict(collect_and_clean_up(totals.mapValues(_leaf_steps)))
    leaf_steps, leaf_counts = map(
        np.hstack, zip(*(results[tree] for tree in sorted(results)))
    )
    steps = np.zeros((2, len(is_leaf)), leaf_steps.dtype)
    cover = np.zeros(len(is_leaf), leaf_counts.dtype)
    steps[:, is_leaf], cover[is_leaf] = leaf_steps, leaf_counts
    return steps, cover


def _leaf_sums(
    shapes: Broadcast, recipe: Recipe, block: _Block
) -> Iterator[tuple[int, np.ndarray]]:
    forest = shapes.value
    terms = np.vstack(
        [*_compute_gradients_and_hessians(block, recipe), block.weights[1] > 0]
    )
    trees = zip(
        forest.roots,
        np.split(forest.is_leaf, forest.roots[1:]),
        forest.leaves_of_bins(block.bins),
    )
    for tree, (root, is_leaf, leaves) in enumerate(trees):
        leaf_offsets = leaves - root
        yield tree, np.stack(
            [np.bincount(leaf_offsets, term, len(is_leaf))[is_leaf] for term in terms]
        )


def _leaf_steps(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Casting to float32 drops the low-order bits, which vary with task completion order.
    steps = (sums[:2] / np.maximum(sums[2:4], 1e-300)).astype(np.float32)
    return steps, sums[4].astype(np.min_scalar_type(int(sums[4].max())))


def _apply_stage(stage: _Stage, recipe: Recipe, block: _Block) -> _Block:
    values = stage.rate * stage.leaves.value[0].astype(float)
    predictions, losses = block.predictions.copy(), []
    (held_out,) = block.held_out.nonzero()
    held_out_target = block.target[held_out]
    for leaves in stage.shapes.value.leaves_of_bins(block.bins):
        for model_predictions, steps in zip(predictions, values):
            model_predictions += steps.take(leaves)
        errors = held_out_target - predictions[0].take(held_out)
        losses.append(np.sum(np.abs(errors) if recipe.loss == ABSOLUTE else errors**2))
    return block._replace(predictions=predictions, held_out_losses=np.array(losses))
