"""Convert fitted trees to a Spark ML model for persistence."""

import json
import math
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Row, SparkSession

from stockcast.model.boosting import Tree
from stockcast.runtime import scratch_folder, run_concurrently
from stockcast.sources import files

_TREE_SCHEMA = "treeID int, metadata string, weights double"
NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""
_Node = Row(
    "id",
    "prediction",
    "impurity",
    "impurityStats",
    "rawCount",
    "gain",
    "leftChild",
    "rightChild",
    "split",
)
_Split = Row("featureIndex", "leftCategoriesOrThreshold", "numCategories")

# The Spark version whose saved model format is written here. Later versions can still read it.
_LAYOUT_VERSION = "4.1.0"


def serialize_nodes(
    trees: Sequence[Tree], thresholds: Sequence[np.ndarray]
) -> list[tuple[int, Row]]:
    """Return the nodes of all trees as rows matching ``NODE_SCHEMA``."""
    return [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_node_rows(tree, thresholds)
    ]


def as_spark_model(
    spark: SparkSession,
    nodes: list[tuple[int, Row]],
    weights: Sequence[float],
    n_features: int,
    params: Mapping[str, object],
) -> GBTRegressionModel:
    """Build a model from weighted trees via a scratch directory, since Spark ML only accepts them in saved form."""
    model_dir = scratch_folder(spark, "trees")
    metadata = _build_metadata(
        "GBTRegressionModel", params, numFeatures=n_features, numTrees=len(weights)
    )
    tree_rows = [
        (tree_id, _build_metadata("DecisionTreeRegressionModel", {}), weight)
        for tree_id, weight in enumerate(weights)
    ]

    def write(name: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), schema
        ).write.parquet(f"{model_dir}/{name}")

    files.create_text_file_atomically(
        spark, f"{model_dir}/metadata/part-00000", metadata
    )
    run_concurrently(
        spark,
        lambda: write("treesMetadata", tree_rows, _TREE_SCHEMA),
        lambda: write("data", nodes, NODE_SCHEMA),
    )
    return GBTRegressionModel.load(model_dir)


def _build_metadata(
    class_name: str, params: Mapping[str, object], **extra_metadata: int
) -> str:
    identity = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
    }
    provenance = {"timestamp": int(time.time() * 1000), "sparkVersion": _LAYOUT_VERSION}
    param_maps = {"paramMap": dict(params), "defaultParamMap": {"impurity": "variance"}}
    return json.dumps(identity | provenance | param_maps | extra_metadata)


def _iter_node_rows(tree: Tree, thresholds: Sequence[np.ndarray]) -> Iterator[Row]:
    """Yield one row per node. Variance and sum of squares are NaN because neither training nor scoring uses them."""
    for node_id, node in enumerate(tree):
        common_fields = (
            node_id,
            node.mean,
            math.nan,
            [float(node.n_rows), node.mean * node.n_rows, math.nan],
            node.n_rows,
        )
        if node.split is None:
            yield _Node(*common_fields, -1.0, -1, -1, _Split(-1, [], -1))
        else:
            feature, split_bin, left = node.split
            yield _Node(
                *common_fields,
                node.gain,
                left,
                left + 1,
                _Split(feature, [float(thresholds[feature][split_bin])], -1),
            )
