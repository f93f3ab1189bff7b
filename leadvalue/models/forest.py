"""Regression trees as flat arrays, the form in which tasks apply them to a batch of rows."""

from __future__ import annotations

import dataclasses
import io
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# The bound on a forest that is sent to every executor.
MAX_FOREST_BYTES = 2**30

_ROUTING_BATCH_SIZE = 2**14
# Few enough rows to stay in the processor's cache on their way from a root to the leaves.
_JOINT_ROUTING_SIZE = 2**12


@dataclasses.dataclass(frozen=True)
class Forest:
    """The nodes of all trees, tree after tree with the root first. A prediction is the sum of the leaves reached.

    A row goes left if its feature is at most ``threshold``, or is a code that the node's set holds. NaN goes right.

    Attributes:
        roots: The first node of each tree.
        depths: The depth of each tree.
        feature: The column of the input matrix that each node looks at.
        level_set: The row of ``sets`` that a node uses, or -1.
        sets: Whether each code goes left.
        children: The left and right child. A leaf is its own child.
        cover: The number of training rows that reach each leaf.
    """

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    level_set: np.ndarray
    sets: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def __len__(self) -> int:
        return len(self.roots)

    @property
    def is_leaf(self) -> np.ndarray:
        """Which nodes are leaves."""
        return self.children[:, 0] == np.arange(len(self.children))

    @classmethod
    def join(cls, forests: Iterable[Forest]) -> Forest:
        """All trees of several forests, in order. The arrays grow in place, so only one part is needed at a time."""
        joined: dict[str, np.ndarray] = {}
        for forest in forests:
            n_nodes = len(joined.get("value", ()))
            n_sets = len(joined.get("sets", ()))
            level_set = np.where(
                forest.level_set < 0, forest.level_set, forest.level_set + n_sets
            )
            moved = {
                "roots": forest.roots + n_nodes,
                "children": forest.children + n_nodes,
                "level_set": level_set,
            }
            for name, part in (vars(forest) | moved).items():
                whole = joined.get(name, part[:0].copy())
                joined[name] = whole = whole.astype(
                    np.result_type(whole, part), copy=False
                )
                whole.resize((len(whole) + len(part), *part.shape[1:]), refcheck=False)
                whole[len(whole) - len(part) :] = part
        return cls(**joined)

    def first(self, n_trees: int) -> Forest:
        """The first trees only."""
        n_nodes = np.append(self.roots, len(self.value))[n_trees]
        sizes = {
            "roots": n_trees,
            "depths": n_trees,
            "sets": self.level_set[:n_nodes].max(initial=-1) + 1,
        }
        return Forest(
            **{
                name: array[: sizes.get(name, n_nodes)]
                for name, array in vars(self).items()
            }
        )

    def trees(self) -> Iterator[Forest]:
        """Each tree as a forest of its own."""
        for at, (root, stop) in enumerate(
            zip(self.roots, [*self.roots[1:], len(self.value)])
        ):
            own = {name: array[root:stop] for name, array in vars(self).items()}
            own |= {
                "roots": np.array([0]),
                "depths": self.depths[at : at + 1],
                "sets": self.sets,
            }
            yield Forest(**own | {"children": own["children"] - root})

    def goes_left(self, node: int, values: np.ndarray) -> np.ndarray:
        """Which of the values of its feature a node sends left."""
        if self.level_set[node] < 0:
            return values <= self.threshold[node]
        return self.sets[self.level_set[node]].take(values.astype(np.intp))

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf that each row reaches."""
        cells = matrix.ravel()
        row_starts = np.arange(len(matrix)) * matrix.shape[1]
        at_once = max(_ROUTING_BATCH_SIZE // max(len(matrix), 1), 1)
        children = self.children.ravel()
        has_set = self.level_set >= 0
        for first in range(0, len(self), at_once):
            nodes = np.repeat(self.roots[first : first + at_once], len(matrix))
            starts = np.resize(row_starts, len(nodes))
            for _ in range(self.depths[first : first + at_once].max()):
                values = cells.take(starts + self.feature.take(nodes))
                goes_left = values <= self.threshold.take(nodes)
                (by_set,) = has_set.take(nodes).nonzero()
                goes_left[by_set] = self.sets[
                    self.level_set[nodes[by_set]], values[by_set].astype(np.intp)
                ]
                nodes = children.take(2 * nodes + ~goes_left).astype(
                    np.intp, copy=False
                )
            yield from nodes.reshape(min(at_once, len(self) - first), len(matrix))

    def leaves_of_bins(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Like ``leaves``, for fitted trees and cells that are all codes. Many rows then pay for ``Routes``."""
        if len(bins) < _JOINT_ROUTING_SIZE:
            yield from self.leaves(bins)
            return
        cells = bins.ravel()
        row_starts = np.array_split(
            np.arange(len(bins)) * bins.shape[1], len(bins) // _JOINT_ROUTING_SIZE
        )
        for root, tree in zip(self.roots, self.trees()):
            routes, reached = RoutingTable.of(tree), []
            for starts in row_starts:
                nodes = np.zeros(len(starts), np.intp)
                for _ in range(tree.depths[0]):
                    nodes = routes.step(nodes, cells, starts)
                reached.append(nodes + root)
            yield np.concatenate(reached)

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """The sum over the trees, added in their order so that it does not depend on the other rows."""
        return sum(
            (self.value[leaves] for leaves in self.leaves(matrix)),
            np.zeros(len(matrix)),
        )

    def levels(self) -> Iterator[np.ndarray]:
        """The nodes that split, for one depth after the other."""
        nodes, is_leaf = self.roots, self.is_leaf
        while len(nodes := nodes[~is_leaf[nodes]]):
            yield nodes
            nodes = self.children[nodes].ravel()

    def rows_reaching(self) -> np.ndarray:
        """``cover`` for all nodes, not just the leaves."""
        rows = self.cover.astype(float)
        for nodes in reversed(list(self.levels())):
            rows[nodes] = rows[self.children[nodes]].sum(axis=1)
        return rows

    def checked(self) -> Forest:
        """This forest, if it is small enough to broadcast."""
        if sum(array.nbytes for array in vars(self).values()) > MAX_FOREST_BYTES:
            raise ValueError(
                f"Trees of more than {MAX_FOREST_BYTES} bytes cannot be sent to the executors."
            )
        return self

    def to_bytes(self) -> bytes:
        """The arrays as a NumPy ``.npz`` file."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Forest:
        """The inverse of ``to_bytes``."""
        return cls(**np.load(io.BytesIO(content)))


class RoutingTable(NamedTuple):
    """A fitted tree over at most 32 codes, in two numbers per node. In such a tree a right child follows the left.

    Attributes:
        turns: The right child in the upper 32 bits, and in the lower a bit for each code that goes left.
    """

    feature: np.ndarray
    turns: np.ndarray

    @classmethod
    def of(cls, tree: Forest) -> RoutingTable:
        """Pack a forest of one tree."""
        going_left = (2 << tree.threshold.astype(np.int64)) - 1
        has_set = tree.level_set >= 0
        going_left[has_set] = tree.sets[tree.level_set[has_set]] @ (
            1 << np.arange(tree.sets.shape[1], dtype=np.int64)
        )
        going_left *= ~tree.is_leaf
        return cls(
            tree.feature.astype(np.intp),
            tree.children[:, 1].astype(np.int64) << 32 | going_left,
        )

    def step(
        self, nodes: np.ndarray, cells: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """The next node of each of the rows that begin at ``starts`` in ``cells``."""
        places = self.feature.take(nodes, mode="wrap").astype(np.intp, copy=False)
        places += starts
        turns = self.turns.take(nodes, mode="wrap")
        children = turns >> 32
        turns >>= cells.take(places, mode="wrap")
        turns &= 1
        children -= turns
        return children


class Scorer(NamedTuple):
    """A fitted forest over bins, cut down to what a prediction needs, since every Python worker holds a copy."""

    roots: np.ndarray
    depths: np.ndarray
    routes: RoutingTable
    value: np.ndarray

    @classmethod
    def of(cls, forest: Forest) -> Scorer:
        """Pack the trees one at a time."""
        turns = np.empty(len(forest.value), np.int64)
        for root, tree in zip(forest.roots.tolist(), forest.trees()):
            turns[root : root + len(tree.value)] = RoutingTable.of(tree).turns + (
                root << 32
            )
        return cls(
            forest.roots,
            forest.depths,
            RoutingTable(forest.feature, turns),
            forest.value,
        )

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """``Forest.predict`` for at least one row. Few rows go down several trees at once."""
        cells, sums = bins.ravel(), []
        for row_starts in np.array_split(
            np.arange(len(bins)) * bins.shape[1], len(bins) // _JOINT_ROUTING_SIZE or 1
        ):
            at_once = max(_JOINT_ROUTING_SIZE // len(row_starts), 1)
            total = np.zeros(len(row_starts))
            starts = np.tile(row_starts, at_once)
            for first in range(0, len(self.roots), at_once):
                nodes = self.roots[first : first + at_once].repeat(len(row_starts))
                for _ in range(self.depths[first : first + at_once].max()):
                    nodes = self.routes.step(nodes, cells, starts[: len(nodes)])
                for values in self.value.take(nodes).reshape(-1, len(row_starts)):
                    total += values
            sums.append(total)
        return np.concatenate(sums)
