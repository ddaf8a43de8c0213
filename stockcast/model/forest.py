"""Fitted trees stored as NumPy arrays for vectorized batch scoring and feature attribution.

Traversing a hundred trees for one row takes hundreds of unpredictable branches. Instead, the 32 paths through a
tree's top five levels are encoded as a bitmask. One lookup per feature value eliminates paths across all trees,
and each row follows the leftmost remaining path (QuickScorer; Lucchese et al., 2015).
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Row

# Serialize this module with the task closure so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOP_LEVELS = 5
_NUM_PATHS = 2**_TOP_LEVELS
_ALL_PATHS_MASK = np.uint32(2**_NUM_PATHS - 1)

# Small enough for a batch's bitmasks to stay in the CPU cache.
_BATCH_ROWS = 256


@dataclass(frozen=True)
class Forest:
    """A tree ensemble flattened into arrays with a global node index. A leaf is its own left and right child.

    Methods expect ``inputs`` to be a matrix of finite numbers with one column per feature.

    Attributes:
        value: the node's mean label or gradient, multiplied by its tree's weight.
        feature: the index of the node's split feature, or -1 for a leaf.
        threshold: the split threshold; values less than or equal to it go to the left child.
    """

    roots: np.ndarray
    value: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    depth: int

    @classmethod
    def of(
        cls, nodes: Sequence[tuple[int, Row]], weights: Sequence[float], depth: int
    ) -> "Forest":
        """Build a forest from the (tree ID, node) pairs that Spark ML saves for a tree ensemble."""
        node_indices = {
            (tree_id, node.id): index for index, (tree_id, node) in enumerate(nodes)
        }
        children = [
            [
                node_indices.get((tree_id, child_id), index)
                for child_id in (node.leftChild, node.rightChild)
            ]
            for index, (tree_id, node) in enumerate(nodes)
        ]
        return cls(
            roots=np.array(
                [node_indices[tree_id, 0] for tree_id in range(len(weights))]
            ),
            value=np.array(
                [node.prediction * weights[tree_id] for tree_id, node in nodes]
            ),
            feature=np.array([node.split.featureIndex for _, node in nodes]),
            threshold=np.array(
                [
                    (node.split.leftCategoriesOrThreshold or [0.0])[0]
                    for _, node in nodes
                ]
            ),
            children=np.array(children),
            depth=depth,
        )

    @property
    def base(self) -> float:
        """The baseline prediction before any split is applied."""
        return float(self.value[self.roots].sum())

    def thresholds_on(self, feature_idx: int) -> np.ndarray:
        """Return a feature's distinct split thresholds across all trees, in ascending order."""
        return np.unique(self.threshold[self.feature == feature_idx])

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's prediction, the sum of its leaf values."""
        predictions = np.empty(len(inputs))
        for batch, leaves in self._leaves(inputs):
            predictions[batch] = self.value.take(leaves, mode="clip").sum(axis=1)
        return predictions

    def squared_errors(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors after each boosting iteration."""
        sse = np.zeros(len(self.roots))
        for batch, leaves in self._leaves(inputs):
            sse += np.square(
                self.value.take(leaves, mode="clip").cumsum(axis=1)
                - labels[batch, None]
            ).sum(axis=0)
        return sse

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each row's prediction, relative to the baseline."""
        node_contribs = self._moves_to_nodes(inputs.shape[1])
        row_contribs = np.empty(inputs.shape)
        for batch, leaves in self._leaves(inputs):
            row_contribs[batch] = node_contribs.take(leaves.T, axis=0, mode="clip").sum(
                axis=0
            )
        return row_contribs

    def _moves_to_nodes(self, n_features: int) -> np.ndarray:
        """Return each feature's cumulative contribution along the path from the root to each node."""
        contribs = np.zeros((len(self.value), n_features))
        parents = self.roots
        while len(parents := parents[self.feature[parents] >= 0]):
            for children in self.children[parents].T:
                contribs[children] = contribs[parents]
                contribs[children, self.feature[parents]] += (
                    self.value[children] - self.value[parents]
                )
            parents = self.children[parents].ravel()
        return contribs

    def _leaves(self, inputs: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and the leaf that each of its rows reaches in each tree."""
        exit_nodes = self._top[-1]
        tree_offsets = np.arange(0, exit_nodes.size, _NUM_PATHS) - 1
        lookups = [
            (masks, splits.searchsorted(inputs[:, index]))
            for index, (splits, masks) in self._open_ways.items()
        ]
        for start in range(0, len(inputs), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            path_masks = np.full((len(inputs[batch]), len(self.roots)), _ALL_PATHS_MASK)
            for masks, buckets in lookups:
                path_masks &= masks.take(buckets[batch], axis=0, mode="clip")
            nodes = exit_nodes.take(
                tree_offsets + np.bitwise_count(path_masks ^ (path_masks - 1)),
                mode="clip",
            )
            for _ in range(_TOP_LEVELS, self.depth):
                nodes = self._descend(inputs[batch], nodes)
            yield batch, nodes

    def _descend(self, inputs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        values = np.take_along_axis(inputs, self.feature[nodes], axis=1)
        return self.children[nodes, np.where(values <= self.threshold[nodes], 0, 1)]

    @cached_property
    def _top(self) -> list[np.ndarray]:
        """Each tree's node indices from left to right, for depths 0 through ``_TOP_LEVELS``."""
        levels = [self.roots[:, None]]
        for _ in range(_TOP_LEVELS):
            levels.append(self.children[levels[-1]].reshape(len(self.roots), -1))
        return levels

    @cached_property
    def _open_ways(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Each feature's thresholds and per-tree masks of reachable paths, indexed by number of thresholds exceeded."""
        nodes, lookups = np.hstack(self._top[:-1]), {}
        widths = [_NUM_PATHS >> level for level in range(_TOP_LEVELS)]
        left_masks = np.uint32(
            [
                (2 ** (width // 2) - 1) << shift
                for width in widths
                for shift in range(0, _NUM_PATHS, width)
            ]
        )
        for feature_idx in np.setdiff1d(self.feature[nodes], -1):
            tree_ids, positions = split_indices = np.nonzero(
                self.feature[nodes] == feature_idx
            )
            splits, ranks = np.unique(
                self.threshold[nodes[split_indices]], return_inverse=True
            )
            masks = np.full((len(splits) + 1, len(self.roots)), _ALL_PATHS_MASK)
            np.bitwise_and.at(masks, (ranks + 1, tree_ids), ~left_masks[positions])
            lookups[feature_idx] = splits, np.bitwise_and.accumulate(masks)
        return lookups
