"""Distributed tree training for one boosting stage over all row blocks (based on PLANET; Panda et al. 2009).

Nodes that exceed the per-task row limit are split using histograms aggregated across all blocks, with one job per
level for all trees. The rows of a smaller node are shuffled to a single task, which grows its entire subtree. Both
strategies produce the same splits, so the row limit only affects where the work runs.

The trees of a stage are fitted to the same gradients, so their nodes overlap heavily. Overlapping nodes share a task,
which receives each row once with a membership bit per node, and ``counting`` builds their histograms together.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import math
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from leadvalue.models.counting import build_histograms, bitmap_to_indices
from leadvalue.models.forest import Forest
from leadvalue.models.recipe import Recipe
from leadvalue.models.splits import (
    GrowingTree,
    to_column_major,
    find_best_splits,
    choose_splits,
    histogram,
)

_MAX_TASK_CELLS = 25_000_000
# Limits for a task that grows subtrees: approximate input size in blocks, and number of nodes.
_MAX_TASK_BLOCKS = 4
_MAX_TASK_NODES = 512
_HISTOGRAMS_PER_TASK = 64
# Maximum nodes times features per pass over the blocks (16 MB of histograms). Wider levels need multiple passes.
_MAX_COUNT_BATCH_SIZE = 2**15
# Node overlap is estimated from a small row sample. It only affects task assignment, never the resulting subtrees.
_PROBES_PER_BLOCK = 512
_MAX_PROBES = 2**15


class RowBlock(NamedTuple):
    """A block of binned rows, with its ID and the indices of the rows eligible for split selection.

    Attributes:
        known_draws: Cached sample bitmaps from ``Grower.draws``, keyed by tree ID. May cover only some trees.
    """

    block: int
    bins: np.ndarray
    gradients: np.ndarray
    choosing: np.ndarray
    known_draws: Mapping[int, np.ndarray] | None = None


class _Node(NamedTuple):
    tree: int
    number: int
    n_rows: int
    # One entry per ancestor split: its feature and a byte mask of the bins that are routed toward this node.
    path: tuple[tuple[int, bytes], ...] = ()

    @property
    def depth(self) -> int:
        return len(self.path)

    @property
    def key(self) -> tuple[int, int]:
        return self.tree, self.number

    def place(self) -> tuple:
        """Return a sort key that keeps overlapping nodes adjacent: path features and directions, then thresholds."""
        return [(feature, bin_mask[0]) for feature, bin_mask in self.path], self.path


def rows_per_task(n_features: int, config: Recipe) -> int:
    """Return the approximate row limit for a block, or for a node whose subtree is grown in a single task."""
    return max(min(config.block_rows, _MAX_TASK_CELLS // n_features), 1)


@dataclasses.dataclass(frozen=True)
class Grower:
    """Selects tree splits over ``width`` features; ``coded`` lists the features that hold category codes."""

    width: int
    coded: np.ndarray
    recipe: Recipe
    seed: int

    def draw(self, rows: RowBlock, tree_id: int) -> np.ndarray:
        """Return the indices of the rows that a tree samples from a block."""
        return bitmap_to_indices(self.draws(rows)(tree_id))

    def draws(self, rows: RowBlock) -> Callable[[int], np.ndarray]:
        """Return a function that maps a tree ID to the bitmap of rows it samples from a block."""
        is_eligible = np.zeros(len(rows.bins), bool)
        is_eligible[rows.choosing] = True

        def sample_rows(tree_id: int) -> np.ndarray:
            if rows.known_draws and tree_id in rows.known_draws:
                return rows.known_draws[tree_id]
            random_values = np.random.default_rng(
                [abs(self.seed), tree_id, rows.block]
            ).random(len(rows.bins))
            return np.packbits((random_values < self.recipe.split_share) & is_eligible)

        return sample_rows

    def grow(
        self, blocks: RDD[RowBlock], n_rows: int, sample_sizes: Mapping[int, int]
    ) -> Forest:
        """Grow the trees in ``sample_sizes``, which maps each tree ID to how many of the ``n_rows`` it samples.

        A partition may contain several blocks. They are read one at a time, and their histograms are combined map-side.
        """
        trees = {}
        for tree_id, size in sample_sizes.items():
            scaled_min_rows = max(round(self.recipe.min_leaf_rows * size / n_rows), 1)
            trees[tree_id] = GrowingTree(
                self.coded, self.recipe.replace(min_leaf_rows=scaled_min_rows)
            )
        max_rows = rows_per_task(self.width, self.recipe)
        nodes = [
            _Node(tree_id, 0, size)
            for tree_id, size in sample_sizes.items()
            if trees[tree_id].may_split(0, size)
        ]
        if n_rows <= max_rows:
            n_tasks = min(
                len(nodes), blocks.getNumPartitions(), blocks.context.defaultParallelism
            )
            groups = [nodes[task::n_tasks] for task in range(n_tasks)]
        else:
            # The max_leaves limit is shared by all nodes of a level, so subtrees cannot grow independently if it is set.
            nodes = self._split_large(
                blocks, trees, nodes, 0 if self.recipe.max_leaves else max_rows
            )
            n_blocks = max(blocks.getNumPartitions(), math.ceil(n_rows / max_rows))
            groups = nodes and self._group_by_overlap(
                blocks, n_blocks, nodes, _MAX_TASK_BLOCKS * max_rows
            )
        if groups:
            self._grow_branches(blocks, trees, groups)
        return Forest.join([tree.as_forest() for tree in trees.values()])

    def _split_large(
        self,
        blocks: RDD[RowBlock],
        trees: Mapping[int, GrowingTree],
        roots: Sequence[_Node],
        max_rows: int,
    ) -> list[_Node]:
        """Split nodes larger than ``max_rows`` level by level, and return the smaller nodes that can still be split."""
        min_leaf_rows = {
            tree_id: tree.recipe.min_leaf_rows for tree_id, tree in trees.items()
        }

        def find_splits(
            active_keys: set, histograms: Iterable[tuple]
        ) -> Iterator[tuple]:
            for key, hist in histograms:
                if key in active_keys:
                    yield key, find_best_splits(
                        [hist], self.coded, min_leaf_rows[key[0]]
                    )

        level, small_nodes, children_by_parent, histograms = roots, [], {}, None
        while True:
            level = [
                node
                for node in level
                if trees[node.tree].may_split(node.depth, node.n_rows)
            ]
            small_nodes += [node for node in level if node.n_rows <= max_rows]
            if not (level := [node for node in level if node.n_rows > max_rows]):
                break
            active_keys = {node.key for node in level}
            children_by_parent = {
                key: pair
                for key, pair in children_by_parent.items()
                if pair[1].key in active_keys
            }
            histograms = self._sum_histograms(
                blocks, level, children_by_parent, histograms
            )
            best_splits = histograms.mapPartitions(
                functools.partial(find_splits, active_keys)
            ).collectAsMap()
            children_by_parent = dict(_split(trees, level, best_splits))
            level = [child for pair in children_by_parent.values() for child in pair]
        if histograms is not None:
            histograms.cleanShuffleDependencies()
        return small_nodes

    def _sum_histograms(
        self,
        blocks: RDD[RowBlock],
        level: Sequence[_Node],
        children: Mapping[tuple, list[_Node]],
        parents: RDD | None,
    ) -> RDD:
        """Aggregate a level's histograms by node key.

        The larger child's histogram is derived by subtracting its sibling's from the parent histogram in ``parents``.
        """
        nodes_to_scan = sorted(
            [smaller for smaller, _ in children.values()] or level, key=_Node.place
        )
        larger_child = {parent: larger.key for parent, (_, larger) in children.items()}
        siblings = {larger.key: smaller.key for smaller, larger in children.values()}

        def scan_block(nodes: Sequence[_Node], rows: RowBlock) -> Iterator[tuple]:
            bitmaps = map(self._members(rows), nodes)
            histograms = build_histograms(
                functools.partial(histogram, rows.bins, rows.gradients), bitmaps
            )
            return zip((node.key for node in nodes), histograms)

        def subtract_siblings(pairs: Iterable[tuple]) -> Iterator[tuple]:
            totals = dict(_sum_histograms_by_key(pairs))
            return (
                (key, hist - totals[siblings[key]] if key in siblings else hist)
                for key, hist in totals.items()
            )

        def get_partition(key: tuple) -> int:
            return partition_by_key[siblings.get(key, key)]

        batch_size = max(_MAX_COUNT_BATCH_SIZE // self.width, 1)
        batches = (
            nodes_to_scan[start : start + batch_size]
            for start in range(0, len(nodes_to_scan), batch_size)
        )
        rdds = [
            blocks.flatMap(functools.partial(scan_block, nodes)).mapPartitions(
                _sum_histograms_by_key
            )
            for nodes in batches
        ]
        if parents is not None:
            rdds.append(
                parents.flatMap(
                    lambda kv: (
                        [(larger_child[kv[0]], kv[1])] if kv[0] in larger_child else []
                    )
                )
            )
        n_tasks = math.ceil(len(nodes_to_scan) / _HISTOGRAMS_PER_TASK)
        partition_by_key = {
            node.key: i % n_tasks for i, node in enumerate(nodes_to_scan)
        }
        # Co-partitioned RDDs are unioned partition by partition. A union before the shuffle would need a second worker.
        partitioned = blocks.context.union(
            [rdd.partitionBy(n_tasks, get_partition) for rdd in rdds]
        )
        return partitioned.mapPartitions(subtract_siblings)

    def _group_by_overlap(
        self,
        blocks: RDD[RowBlock],
        n_blocks: int,
        nodes: Sequence[_Node],
        max_rows: int,
    ) -> list[list[_Node]]:
        """Group nodes into tasks by row overlap, with up to about ``max_rows`` distinct rows per task."""
        n_probes = max(min(_PROBES_PER_BLOCK, _MAX_PROBES // n_blocks), 1)
        tree_ids, tree_indices = np.unique(
            [node.tree for node in nodes], return_inverse=True
        )

        def route_sample(rows: RowBlock) -> np.ndarray:
            """Return the index in ``nodes`` that each sampled row reaches in each tree, or ``len(nodes)`` if none."""
            bins = rows.bins[rows.choosing[:n_probes]]
            assignments = np.full(
                (len(bins), len(tree_ids)), len(nodes), np.min_scalar_type(len(nodes))
            )
            route = _make_router(bins)
            all_rows = np.packbits(np.ones(len(bins), bool))
            for i, node in enumerate(nodes):
                assignments[
                    bitmap_to_indices(route(all_rows, node)), tree_indices[i]
                ] = i
            return assignments

        assignments = np.concatenate(blocks.map(route_sample).collect())
        sizes = np.array([n.n_rows for n in nodes])
        hits = np.bincount(assignments.ravel(), minlength=len(nodes) + 1)[:-1]
        target_load = sizes.sum() / blocks.context.defaultParallelism
        groups = []
        is_unassigned = np.ones(len(nodes), bool)
        while is_unassigned.any():
            group, n_distinct, load, is_covered, new_hits = (
                [],
                0.0,
                0,
                np.zeros(len(assignments), bool),
                hits.copy(),
            )
            while (
                is_unassigned.any()
                and load < target_load
                and len(group) < _MAX_TASK_NODES
            ):
                new_fraction = np.divide(
                    new_hits, hits, out=np.ones(len(nodes)), where=hits > 0
                )
                best = np.where(is_unassigned, new_fraction, np.inf).argmin()
                n_distinct += new_fraction[best] * sizes[best] / self.recipe.split_share
                if group and min(n_distinct, load + sizes[best]) > max_rows:
                    break
                newly_covered = (
                    assignments[:, tree_indices[best]] == best
                ) & ~is_covered
                new_hits -= np.bincount(
                    assignments[newly_covered].ravel(), minlength=len(nodes) + 1
                )[:-1]
                is_covered |= newly_covered
                is_unassigned[best], load = False, load + sizes[best]
                group.append(nodes[best])
            groups.append(group)
        return sorted(groups, key=lambda group: -sum(node.n_rows for node in group))

    def _grow_branches(
        self,
        blocks: RDD[RowBlock],
        trees: Mapping[int, GrowingTree],
        groups: Sequence[Sequence[_Node]],
    ) -> None:
        """Shuffle each node group's rows to one task, grow the subtrees there and attach them to their trees."""
        configs = {tree_id: tree.recipe for tree_id, tree in trees.items()}
        groups = [sorted(group, key=_Node.place) for group in groups]

        def key_rows_by_task(rows: RowBlock) -> Iterator[tuple]:
            get_bitmap = self._members(rows)
            for task, group in enumerate(groups):
                bitmaps = [get_bitmap(node) for node in group]
                indices = bitmap_to_indices(functools.reduce(operator.or_, bitmaps))
                membership = np.stack(
                    [
                        np.packbits(np.unpackbits(bitmap).take(indices))
                        for bitmap in bitmaps
                    ]
                )
                yield task, (
                    rows.bins.take(indices, axis=0),
                    rows.gradients.take(indices),
                    membership,
                )

        def grow_subtrees(
            records: Iterable[tuple],
        ) -> Iterator[tuple[int, int, int, bytes]]:
            parts_by_task: dict[int, list] = {}
            for task, part in records:
                parts_by_task.setdefault(task, []).append(part)
            for task in list(parts_by_task):
                bins, gradients, membership = zip(*parts_by_task.pop(task))
                sizes, bins, gradients = (
                    list(map(len, bins)),
                    np.concatenate(bins),
                    np.concatenate(gradients),
                )
                bitmaps = [_concat_bitmaps(parts, sizes) for parts in zip(*membership)]
                columns = to_column_major(bins)
                root_histograms = build_histograms(
                    functools.partial(histogram, bins, gradients), bitmaps
                )
                for node, bitmap, hist in zip(groups[task], bitmaps, root_histograms):
                    config = configs[node.tree].replace(
                        depth=self.recipe.depth - node.depth
                    )
                    subtree = choose_splits(
                        bins,
                        gradients,
                        bitmap_to_indices(bitmap),
                        self.coded,
                        config,
                        hist,
                        columns,
                    )
                    yield node.tree, node.number, node.depth + subtree.depth, subtree.packed()

        task_inputs = blocks.flatMap(key_rows_by_task)
        if blocks.getNumPartitions() > 1 or len(groups) > 1:
            task_inputs = task_inputs.partitionBy(len(groups), int)
        for tree_id, node_id, depth, subtree in sorted(
            collect_and_clean_up(task_inputs.mapPartitions(grow_subtrees))
        ):
            trees[tree_id].graft(node_id, depth, subtree)

    def _members(self, rows: RowBlock) -> Callable[[_Node], np.ndarray]:
        """Return a function that maps a node to the bitmap of this block's rows sampled by its tree and reaching it."""
        route = _make_router(rows.bins)
        sample_rows = functools.cache(self.draws(rows))
        return lambda node: route(sample_rows(node.tree), node)


def _sum_histograms_by_key(
    pairs: Iterable[tuple[tuple, np.ndarray]],
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Sum histograms by key, releasing each result as it is yielded."""
    totals: dict[tuple, np.ndarray] = {}
    for key, hist in pairs:
        totals[key] = totals[key] + hist if key in totals else hist
    while totals:
        yield totals.popitem()


def _make_router(bins: np.ndarray) -> Callable[[np.ndarray, _Node], np.ndarray]:
    """Return a function that filters a bitmap over the rows of ``bins`` to those that reach a given node."""
    get_column = functools.cache(lambda feature: np.ascontiguousarray(bins[:, feature]))

    @functools.lru_cache(2 * _MAX_TASK_NODES)
    def evaluate_split(feature: int, bin_mask: bytes) -> np.ndarray:
        return np.packbits(
            _bin_membership_mask(get_column(feature), np.frombuffer(bin_mask, bool))
        )

    return lambda bitmap, node: functools.reduce(
        operator.and_, itertools.starmap(evaluate_split, node.path), bitmap
    )


def _bin_membership_mask(bins: np.ndarray, bin_mask: np.ndarray) -> np.ndarray:
    """Compute ``bin_mask[bins]`` by comparing bytes at run boundaries, which is much faster than a lookup per value."""
    matches = np.full(len(bins), bin_mask[0])
    for run_end in np.flatnonzero(np.diff(bin_mask)).tolist():
        matches ^= bins > run_end
    return matches


def _concat_bitmaps(bitmaps: Sequence[np.ndarray], sizes: Sequence[int]) -> np.ndarray:
    return np.packbits(
        np.concatenate(
            [np.unpackbits(bitmap)[:size] for bitmap, size in zip(bitmaps, sizes)]
        )
    )


def _split(
    trees: Mapping[int, GrowingTree],
    level: Iterable[_Node],
    splits: Mapping[tuple, Sequence[np.ndarray]],
) -> Iterator[tuple[tuple, list[_Node]]]:
    """Apply ``splits`` to their trees, and yield each parent's key with its children, smaller child first."""
    for tree_id, tree_nodes in itertools.groupby(
        sorted(level), operator.attrgetter("tree")
    ):
        nodes = list(tree_nodes)
        _, feature, goes_left, sizes = best = list(
            map(np.concatenate, zip(*(splits[node.key] for node in nodes)))
        )
        left_ids = trees[tree_id].add_splits(
            np.array([node.number for node in nodes]), nodes[0].depth, best
        )
        for i in np.flatnonzero(left_ids):
            paths = [
                (*nodes[i].path, (int(feature[i]), mask.tobytes()))
                for mask in (goes_left[i], ~goes_left[i])
            ]
            children = [
                _Node(
                    tree_id, int(left_ids[i] + side), int(sizes[i, side]), paths[side]
                )
                for side in (0, 1)
            ]
            yield nodes[i].key, sorted(children, key=operator.attrgetter("n_rows"))


def collect_and_clean_up(rdd: RDD) -> list:
    """Collect an RDD and release its shuffle files immediately instead of waiting for garbage collection."""
    collected = rdd.collect()
    rdd.cleanShuffleDependencies()
    return collected
