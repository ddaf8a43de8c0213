"""Connected components of the near-duplicate graph.

The graph is contracted in rounds: every node is relabelled with its minimum neighbour under some ordering, and the
edges between the resulting groups form the next, smaller graph (Łącki, Mirrokni and Włodarczyk, 2018).
Once the remaining edge count fits in a single task, a local union-find resolves the components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.lookups import join_lookup
from stockcast.runtime import max_task_rows, stage_to_parquet

EDGE_SCHEMA = "node long, other long"


class Forest:
    """A vectorised union-find over a fixed set of nodes."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._places = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._places[left]
        right = self._places[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def smallest(self) -> np.ndarray:
        """Return the smallest node in each input node's component, in input order."""
        return self._nodes[self._roots[self._places]]

    def stars(self) -> pa.Table:
        """Return the components as star graphs: one edge from each non-root node to its component's smallest node."""
        is_non_root = self._roots != np.arange(len(self._nodes))
        return pa.table(
            {
                "node": self._nodes[is_non_root],
                "other": self._nodes[self._roots[is_non_root]],
            }
        )


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``label`` to each ``node`` of a staged edge table. Nodes share a label if and only if connected.

    A label is one of its component's nodes. Neighbours are only ever aggregated to their minimum, which is
    done map-side before the shuffle, so a node may have any degree.
    """
    updates_by_round: list[DataFrame] = []
    while not updates_by_round or edges.count() > max_task_rows(edges.sparkSession):
        updates_by_round.append(
            updates := stage_to_parquet(
                _compute_label_updates(edges, len(updates_by_round)), "moves"
            )
        )
        relabelled = _apply_labels(
            _apply_labels(edges, "node", updates), "other", updates
        )
        canonical_edges = relabelled.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        edges = stage_to_parquet(
            canonical_edges.filter(F.col("node") != F.col("other")).distinct(), "links"
        )
    labels = stage_to_parquet(
        edges.coalesce(1)
        .mapInArrow(_resolve_components_locally, EDGE_SCHEMA)
        .toDF("node", "label"),
        "labels",
    )
    for updates in reversed(updates_by_round):
        labels = stage_to_parquet(_apply_labels(updates, "label", labels), "labels")
    return labels


def _compute_label_updates(edges: DataFrame, round_number: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours under this round's ordering.

    Input edges form stars around small node ids, so the first round orders by id to contract them in one step.
    Later rounds use a pseudo-random order.
    """
    endpoints = edges.select(
        F.explode(F.array("node", "other")).alias("end"),
        F.array("node", "other").alias("both"),
    )
    candidates = endpoints.select(
        F.col("end").alias("node"), F.explode("both").alias("choice")
    )
    sort_key = (
        F.xxhash64(F.lit(round_number), "choice") if round_number else F.col("choice")
    )
    return candidates.groupBy("node").agg(F.min_by("choice", sort_key).alias("label"))


def _apply_labels(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        df,
        labels.select(F.col("node").alias(column), F.col("label").alias("new")),
        column,
    )
    return joined_df.withColumn(column, F.coalesce("new", column)).select(*df.columns)


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        forest = Forest(np.concatenate([edges["node"], edges["other"]]))
        indices = np.arange(len(edges))
        forest.unite(indices, indices + len(edges))
        yield from forest.stars().to_batches()
