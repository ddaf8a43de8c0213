"""Histogram-based gradient boosting with squared-error loss, aggregated by Spark over all training rows.

Training scans every row once per tree level, hundreds of times in total, so the cost per pass dominates runtime.
``GBTRegressor`` keeps several objects per row and visits each on every pass. Here a row is one byte per feature
plus its residual, cached in columnar blocks. Only the smaller of two sibling nodes is aggregated; the other is
derived from the parent by histogram subtraction. Tasks return only histograms, whose size is independent of
the row count.

The feature table is built per product, so adjacent rows often share many feature values. Blocks run-length
encode those features and add each run to the histograms in one step. Row order affects only performance, not
the resulting trees.
"""

import math
import sys
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from stockcast.runtime import max_task_rows, shared_folder

# Ship this module with task closures so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RunEncoding = SimpleNamespace
"""Run-length encoded features: their indices (``inputs``), per-feature ``bins`` and run boundaries (``edges``)."""

Block = tuple[np.ndarray, np.ndarray, list[int], RunEncoding]
"""A columnar batch of rows: (dense feature bins, residuals, dense feature indices, run-length encoded features)."""

Tree = list[SimpleNamespace]
"""Nodes, parents first, each with ``n_rows``, ``mean`` residual, ``gain`` and ``split`` (None for a leaf)."""

Splits = dict[int, tuple[int, int, int]]
"""Maps internal node id to (feature index, last left bin, left child id). The right child has the next id."""

_BATCHES_PER_BLOCK = 16
_TREES_PER_CHECKPOINT = 20
_HISTOGRAMS_PER_MERGE = 64

# Below this average run length, the per-pass overhead of run-length encoding outweighs the savings.
_MIN_RUN_ROWS = 16

# Limit the nodes per batch so that a block's (run, node) sums never outnumber its rows.
_NODES_PER_BATCH = _MIN_RUN_ROWS

# A task holds one block at a time, so it can process this many times more rows than a sort task.
_TASK_ROWS_FACTOR = 4

# Below this row count, a pass is dominated by task startup overhead, which recurs at every tree level.
_MIN_PASS_ROWS = 500_000

# Floating-point tolerance: relative when comparing gains, absolute when comparing means.
_ROUNDING_TOLERANCE = 1e-10

# The JVM already holds blocks as bytes; a serialised storage level would decompress them on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def fit_boosted_trees(
    binned_rdd: RDD,
    thresholds: Sequence[np.ndarray],
    learning_rates: Sequence[float],
    max_depth: int,
    min_leaf_rows: int,
) -> list[Tree]:
    """Fit one tree per learning rate, each on the residuals of the rate-weighted sum of the previous trees.

    Args:
        binned_rdd: the output of :func:`binned_blocks` for these thresholds. May be shared between fits.
    """
    shape = len(thresholds), max(map(len, thresholds)) + 1
    cached_rdds = [binned_rdd.mapPartitions(iter).persist(_STORAGE_LEVEL)]
    trees = []
    try:
        for rate in learning_rates:
            if trees and len(trees) % _TREES_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()
            (root_hist,) = _histograms(cached_rdds[-1], {}, [0], shape)
            if trees:
                cached_rdds.pop(0).unpersist()
            trees.append(
                tree := _grow_tree(cached_rdds[-1], root_hist, max_depth, min_leaf_rows)
            )
            steps = rate * np.array([node.mean for node in tree])
            cached_rdds.append(
                cached_rdds[-1]
                .map(partial(_update_residuals, _get_splits(tree), steps))
                .persist(_STORAGE_LEVEL)
            )
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return trees


def binned_blocks(
    examples: DataFrame, n_rows: int, thresholds: Sequence[np.ndarray]
) -> RDD:
    """Bin the examples into blocks, partitioned evenly to fill whole task waves.

    Args:
        examples: the label column, followed by one finite feature column per entry of ``thresholds``.
    """
    shared_folder(examples.sparkSession)
    spark = examples.sparkSession
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *features = (column.to_numpy() for column in batch.columns)
            bins = np.array(
                [
                    edges.searchsorted(values)
                    for edges, values in zip(thresholds, features)
                ],
                bin_dtype,
            )
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.astype(float).tobytes()]}
            )

    def merge_into_blocks(rows: Iterable[Row]) -> Iterator[Block]:
        for batches in batched(rows, _BATCHES_PER_BLOCK):
            bins = [
                np.frombuffer(batch.bins, bin_dtype).reshape(len(thresholds), -1)
                for batch in batches
            ]
            yield _build_block(
                np.hstack(bins),
                np.hstack([np.frombuffer(batch.labels) for batch in batches]),
            )

    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _TASK_ROWS_FACTOR * max_task_rows(spark)))
    max_partitions = max(
        math.ceil(n_rows / min(_MIN_PASS_ROWS, max_task_rows(spark))), 2
    )
    n_partitions = min(max_partitions, n_waves * n_cores)
    return (
        examples.mapInArrow(bin_batches, "bins binary, labels binary")
        .repartition(n_partitions)
        .rdd.mapPartitions(merge_into_blocks)
    )


def _build_block(bins: np.ndarray, labels: np.ndarray) -> Block:
    """Build a block, run-length encoding features (fewest changes first) as long as the runs stay long enough."""
    changes = bins[:, 1:] != bins[:, :-1]
    is_run_end = np.zeros(len(labels) - 1, bool)
    rle_features = []
    for index in sorted(
        range(len(bins)), key=lambda index: np.count_nonzero(changes[index])
    ):
        if (np.count_nonzero(is_run_end | changes[index]) + 1) * _MIN_RUN_ROWS <= len(
            labels
        ):
            is_run_end |= changes[index]
            rle_features.append(index)
    edges = np.flatnonzero(np.r_[True, is_run_end, True])
    dense_features = [index for index in range(len(bins)) if index not in rle_features]
    runs = RunEncoding(
        inputs=rle_features,
        bins=bins.take(edges[:-1], axis=1)[rle_features],
        edges=edges,
    )
    return bins[dense_features], labels, dense_features, runs


def _grow_tree(
    blocks: RDD, root_hist: np.ndarray, max_depth: int, min_leaf_rows: int
) -> Tree:
    """Grow a tree level-wise, with one pass over the blocks for each level below the root."""
    tree, level_hists = [_make_leaf(root_hist[0].sum())], {0: root_hist}
    for depth in range(1, max_depth + 1):
        split_nodes = []
        for node_id, histogram in level_hists.items():
            if best_split := _find_best_split(histogram, min_leaf_rows):
                feature, split_bin, tree[node_id].gain = best_split
                left = len(tree)
                tree[node_id].split = feature, split_bin, left
                tree += [
                    _make_leaf(side.sum())
                    for side in np.split(histogram[feature], [split_bin + 1])
                ]
                split_nodes.append(
                    (
                        histogram,
                        *sorted([left, left + 1], key=lambda child: tree[child].n_rows),
                    )
                )
        if depth == max_depth or not split_nodes:
            break
        smaller_hists = _histograms(
            blocks,
            _get_splits(tree),
            [smaller for _, smaller, _ in split_nodes],
            root_hist.shape,
        )
        level_hists = {}
        for (parent_hist, smaller, larger), histogram in zip(
            split_nodes, smaller_hists
        ):
            level_hists |= {smaller: histogram, larger: parent_hist - histogram}
    return tree


def _make_leaf(total: complex) -> SimpleNamespace:
    return SimpleNamespace(
        n_rows=int(total.imag),
        mean=float(total.real / total.imag),
        gain=0.0,
        split=None,
    )


def _get_splits(tree: Tree) -> Splits:
    return {node_id: node.split for node_id, node in enumerate(tree) if node.split}


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[int, int, float] | None:
    """Return (feature index, last left bin, gain) for the largest variance reduction, if any. Ties take the first."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    features, bins = valid_splits = np.nonzero(
        np.minimum(left.imag, right.imag) >= min_leaf_rows
    )
    left = left[valid_splits]
    right = right[valid_splits]
    mean_diff = left.real / left.imag - right.real / right.imag
    gains = left.imag * right.imag * (mean_diff / (left.imag + right.imag)) ** 2
    if gains.max(initial=0) <= _ROUNDING_TOLERANCE**2:
        return None
    best = np.argmax(gains >= gains.max() * (1 - _ROUNDING_TOLERANCE))
    return int(features[best]), int(bins[best]), float(gains[best])


def _histograms(
    blocks: RDD, splits: Splits, nodes: Sequence[int], shape: tuple[int, int]
) -> np.ndarray:
    """Aggregate histograms indexed by node, feature and bin.

    Each entry holds the residual sum (real part) and row count (imaginary part), so one addition updates both.
    """
    (n_features, n_bins), width = shape, len(nodes) * shape[1]
    bin_offsets = dict(
        zip(nodes, np.arange(0, width, n_bins, dtype=np.min_scalar_type(width)))
    )

    def aggregate_partition(partition: Iterable[Block]) -> Iterator[np.ndarray]:
        stacked_hists = np.zeros((n_features, width), complex)
        for block in partition:
            if not splits:
                _accumulate_block(stacked_hists, block)
                continue
            for node_masks in batched(
                _iter_node_masks(splits, block, bin_offsets), _NODES_PER_BATCH
            ):
                _accumulate_node_rows(
                    stacked_hists,
                    block,
                    {bin_offsets[node]: mask for node, mask in node_masks},
                )
        yield stacked_hists.reshape(n_features, len(nodes), n_bins).swapaxes(0, 1)

    depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _HISTOGRAMS_PER_MERGE)), 1
    )
    return blocks.mapPartitions(aggregate_partition).treeReduce(np.add, depth)


def _accumulate_block(histogram: np.ndarray, block: Block) -> None:
    bins, residuals, dense_features, runs = block
    terms = residuals + 1j
    _accumulate_terms(histogram, dense_features, bins, terms)
    _accumulate_terms(
        histogram, runs.inputs, runs.bins, np.add.reduceat(terms, runs.edges[:-1])
    )


def _accumulate_node_rows(
    stacked_hists: np.ndarray, block: Block, node_masks: Mapping[np.integer, np.ndarray]
) -> None:
    """Update the histograms of several nodes, selecting their rows from the block in one step.

    Args:
        node_masks: maps each node's bin offset in ``stacked_hists`` to a mask of the rows that reach the node.
    """
    bins, residuals, dense_features, runs = block
    bin_offsets = np.array(list(node_masks))
    node_codes = np.zeros(len(residuals), np.uint8)
    for code, mask in enumerate(node_masks.values(), 1):
        node_codes += mask.view(np.uint8) * code
    row_indices = np.flatnonzero(node_codes > 0)
    node_indices = node_codes[row_indices] - 1
    terms = residuals[row_indices] + 1j
    offsets = bin_offsets.take(node_indices, mode="clip")
    _accumulate_terms(
        stacked_hists,
        dense_features,
        (column[row_indices] + offsets for column in bins),
        terms,
    )

    run_terms = np.zeros((len(runs.edges) - 1) * len(node_masks), complex)
    run_starts = np.arange(0, len(run_terms), len(node_masks))
    np.add.at(
        run_terms,
        run_starts.repeat(np.diff(row_indices.searchsorted(runs.edges))) + node_indices,
        terms,
    )
    nonempty = np.flatnonzero(run_terms.imag > 0)
    run_indices, node_indices = np.divmod(nonempty, len(node_masks))
    _accumulate_terms(
        stacked_hists,
        runs.inputs,
        runs.bins.take(run_indices, axis=1) + bin_offsets[node_indices],
        run_terms[nonempty],
    )


def _accumulate_terms(
    histogram: np.ndarray,
    inputs: Sequence[int],
    bins: Iterable[np.ndarray],
    terms: np.ndarray,
) -> None:
    for index, column in zip(inputs, bins):
        np.add.at(histogram[index], column.astype(np.intp), terms)


def _iter_node_masks(
    splits: Splits, block: Block, nodes: Container[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``nodes`` with its row mask. Depth-first traversal keeps the masks in the CPU cache."""
    bins, residuals, dense_features, runs = block
    dense_bins = dict(zip(dense_features, bins))
    rle_bins = dict(zip(runs.inputs, runs.bins))
    run_lengths = np.diff(runs.edges)
    stack = [(0, np.ones(len(residuals), bool))]
    while stack:
        node, mask = stack.pop()
        if node in nodes:
            yield node, mask
        elif node in splits:
            feature, split_bin, left = splits[node]
            left_mask = (
                dense_bins[feature] <= split_bin
                if feature in dense_bins
                else (rle_bins[feature] <= split_bin).repeat(run_lengths)
            )
            left_mask &= mask
            stack += [(left, left_mask), (left + 1, mask ^ left_mask)]


def _update_residuals(splits: Splits, steps: np.ndarray, block: Block) -> Block:
    """Return the block with each row's scaled leaf value (from ``steps``) subtracted from its residual."""
    bins, residuals, dense_features, runs = block
    leaf_ids = np.zeros(len(residuals), np.min_scalar_type(len(steps)))
    for node, mask in _iter_node_masks(
        splits, block, range(len(steps)) - splits.keys()
    ):
        leaf_ids += mask.view(np.uint8) * leaf_ids.dtype.type(node)
    return bins, residuals - steps.take(leaf_ids, mode="clip"), dense_features, runs
