"""Vectorized random forest inference inside Spark tasks, one Arrow batch at a time.

Traversing hundreds of trees for a single row causes a CPU cache miss at nearly every node, so each
chunk of rows is evaluated one tree at a time instead. Like ``kernels``, this module imports nothing
from the package and is pickled by value with each task.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row and cell limits per chunk. Chunks have fewer rows if the trees split on very many categories.
_SLAB_ROWS, _SLAB_CELLS = 5_000, 4_000_000


class Grove(NamedTuple):
    """A group of decision trees stored as node arrays. Both children of a leaf are the leaf itself."""

    roots: np.ndarray
    depth: int
    # Features used in at least one split. A node's ``column`` is an index into this array.
    features: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    # Per node, the right child (value above the threshold), then the left child (any other value).
    children: np.ndarray
    shares: np.ndarray
    # Per node, the predicted class: the one with the highest weight.
    winner: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, depth: int) -> "Grove":
        """Build from a node table of tree, id, left, right, feature, threshold and class weights."""
        nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
        node_index = np.arange(len(nodes))
        root = node_index - nodes["id"].to_numpy()
        is_leaf = nodes["left"].to_numpy() < 0
        branches = [
            np.where(is_leaf, node_index, root + nodes[side].to_numpy())
            for side in ("right", "left")
        ]
        features, column = np.unique(
            nodes["feature"].to_numpy().clip(0), return_inverse=True
        )
        weights = pc.list_flatten(nodes["weights"]).to_numpy().reshape(len(nodes), -1)
        totals = sum(weights.T)[:, None]
        probs = np.divide(
            weights, totals, out=np.zeros_like(weights), where=totals != 0
        )
        threshold = nodes["threshold"].to_numpy()
        children = np.column_stack(branches)
        predicted = weights.argmax(axis=1).astype(np.int8)
        return cls(
            np.unique(root),
            depth,
            features,
            column,
            threshold,
            children,
            probs,
            predicted,
        )

    def cut_to(self, depth: int) -> "Grove":
        """Prune the trees to ``depth``, merging sibling leaves of the same class as training does."""
        if depth >= self.depth:
            return self
        levels = [self.roots]
        for _ in range(depth):
            levels.append(np.unique(self.children[levels[-1]]))
        is_leaf = np.zeros(len(self.children), dtype=bool)
        predicted = self.winner.copy()
        is_leaf[levels.pop()] = True
        for nodes in reversed(levels):
            right, left = self.children[nodes].T
            can_merge = (
                is_leaf[right] & is_leaf[left] & (predicted[right] == predicted[left])
            )
            is_leaf[nodes[can_merge]], predicted[nodes[can_merge]] = (
                True,
                predicted[left[can_merge]],
            )
        children = np.where(
            is_leaf[:, None], np.arange(len(is_leaf))[:, None], self.children
        )
        return self._replace(depth=depth, children=children, winner=predicted)

    def votes(self, indices: pa.Array, values: pa.Array) -> np.ndarray:
        """Sum the leaf class probabilities across all trees for each sparse row."""
        total = np.zeros((len(indices), self.shares.shape[1]))
        chunk_size = max(1, min(_SLAB_ROWS, _SLAB_CELLS // len(self.features)))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(total), chunk_size)
        ):
            matrix = self._dense(indices[chunk], values[chunk])
            row_offsets = np.arange(len(matrix)) * len(self.features)
            for node in self.roots:
                for _ in range(self.depth):
                    value = matrix.take(row_offsets + self.column.take(node))
                    node = self.children.take(
                        2 * node + (value <= self.threshold.take(node))
                    )
                total[chunk] += self.shares.take(node, axis=0)
        return total

    def _dense(self, indices: pa.Array, values: pa.Array) -> np.ndarray:
        row = np.repeat(
            np.arange(len(indices)), pc.list_value_length(indices).to_numpy()
        )
        feature = pc.list_flatten(indices).to_numpy()
        value = pc.list_flatten(values).to_numpy()
        column = np.searchsorted(self.features, feature)
        is_used = self.features.take(column, mode="clip") == feature
        matrix = np.zeros((len(indices), len(self.features)))
        matrix[row[is_used], column[is_used]] = value[is_used]
        return matrix


def count_votes(
    tree_groups: Sequence[Grove], indices: pa.Array, values: pa.Array
) -> pa.Array:
    """Return a list of per-class votes for each sparse row, summed across all tree groups."""
    votes = sum(group.votes(indices, values) for group in tree_groups)
    offsets = np.arange(len(votes) + 1, dtype=np.int32) * votes.shape[1]
    return pa.ListArray.from_arrays(offsets, votes.ravel())
