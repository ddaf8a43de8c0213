"""Test that histogram-based boosting matches Spark ML's trees while using less memory and scanning fewer rows."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from stockcast.errors import ConfigurationError
from stockcast.model import boosting, demand
from stockcast.model.binning import compute_split_thresholds
from stockcast.model.demand import (
    OUTPUT_COL,
    BoostingParams,
    TrainingSet,
    fit_model,
    with_feature_vector,
)
from stockcast.runtime import MAX_TASK_ROWS_CONF
from stockcast.schemas import LABEL
from tests.builders import setting
from tests.comparison import assert_same_rows

INPUTS = ["last_mo_sales", "max_allocation"]


def create_sales_df(spark, n_rows, n_partitions=3):
    ids_df = spark.range(n_rows, numPartitions=n_partitions)
    features_df = ids_df.selectExpr(
        "id", "sin(id) AS last_mo_sales", "CAST(id % 7 AS DOUBLE) AS max_allocation"
    )
    return features_df.withColumn(
        LABEL, F.expr("exp(last_mo_sales) * sqrt(max_allocation) + cos(id * id)")
    )


@pytest.mark.parametrize("bins", [16, 300])
def test_trees_match_spark_ml(spark, bins, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    training = TrainingSet.of(create_sales_df(spark, 2_000), INPUTS)
    model = training.fit(
        BoostingParams(trees=4, learning_rate=0.5, max_depth=3, bins=bins)
    )
    regressor = GBTRegressor(
        labelCol=LABEL,
        maxIter=4,
        stepSize=0.25,
        maxDepth=3,
        minInstancesPerNode=20,
        maxBins=bins,
    )
    scored_df = with_feature_vector(
        model.score_encoded(training.examples), training.encoder
    )
    comparison_df = (
        regressor.setFeaturesCol(model.trees.getFeaturesCol())
        .fit(scored_df)
        .transform(scored_df)
    )
    assert (
        comparison_df.agg(
            F.max(F.abs(F.col(OUTPUT_COL) - F.col("prediction")))
        ).first()[0]
        < 1e-10
    )


def test_histogram_passes_use_compact_rows_and_aggregate_only_smaller_siblings(
    spark, monkeypatch
):
    original_histograms = boosting._histograms
    row_counts = []
    block_bytes = set()

    def spy_histograms(blocks, *args):
        histograms = original_histograms(blocks, *args)
        row_counts.append(histograms[:, 0].imag.sum())
        block_bytes.add(
            blocks.map(lambda block: block[0].nbytes + block[1].nbytes).sum()
        )
        return histograms

    monkeypatch.setattr(boosting, "_histograms", spy_histograms)
    fit_model(
        create_sales_df(spark, 2_000), BoostingParams(trees=1, max_depth=3), INPUTS
    )
    assert (
        row_counts[0] == 2_000 and len(row_counts) == 3 and max(row_counts[1:]) <= 1_000
    )
    assert block_bytes == {2_000 * (len(INPUTS) + 8)}


def test_fit_on_high_cardinality_feature_is_independent_of_partitioning(spark):
    params = BoostingParams(trees=1, max_depth=3, bins=16)
    first_model, second_model = (
        fit_model(create_sales_df(spark, 30_000, n_partitions), params, INPUTS)
        for n_partitions in (1, 5)
    )
    assert_same_rows(
        first_model.score(create_sales_df(spark, 500)),
        second_model.score(create_sales_df(spark, 500)),
    )


def test_rare_values_are_binned_evenly_in_skewed_column(spark):
    df = spark.range(80_000).selectExpr(
        "CAST(least(id, 40000) AS DOUBLE) AS capped", "1D AS constant"
    )
    capped_thresholds, constant_thresholds = compute_split_thresholds(
        df, df.columns, 80_000, bins=8, seed=0
    )
    *quantile_thresholds, last_threshold = capped_thresholds
    np.testing.assert_allclose(
        quantile_thresholds, [10_000, 20_000, 30_000, 40_000], atol=1_000
    )
    assert 39_950 < last_threshold < 40_000
    assert constant_thresholds.size == 0


@pytest.mark.parametrize(
    "name", ["trees", "learning_rate", "max_depth", "min_leaf_rows", "bins"]
)
def test_rejects_out_of_range_params(name):
    with pytest.raises(ConfigurationError, match=name):
        BoostingParams(**{name: -1})


def test_sorted_features_are_run_length_encoded_without_changing_trees(
    spark, monkeypatch
):
    original_histograms = boosting._histograms
    dense_bytes = []

    def spy_histograms(blocks, *args):
        dense_bytes.append(blocks.map(lambda block: block[0].nbytes).sum())
        return original_histograms(blocks, *args)

    sales_df = create_sales_df(spark, 2_000)
    params = BoostingParams(trees=2, max_depth=4)
    unsorted_model = fit_model(sales_df, params, INPUTS)
    monkeypatch.setattr(boosting, "_histograms", spy_histograms)
    sorted_model = fit_model(
        sales_df.sortWithinPartitions("max_allocation"), params, INPUTS
    )
    assert set(dense_bytes) == {2_000}
    assert_same_rows(sorted_model.score(sales_df), unsorted_model.score(sales_df))


def test_small_fit_uses_few_tasks_and_large_fit_bounds_task_size(spark, monkeypatch):
    original_histograms = boosting._histograms
    task_counts = []

    def spy_histograms(blocks, *args):
        task_counts.append(blocks.getNumPartitions())
        return original_histograms(blocks, *args)

    monkeypatch.setattr(boosting, "_histograms", spy_histograms)
    training = TrainingSet.of(create_sales_df(spark, 100_000), INPUTS)
    stump_params = BoostingParams(trees=1, max_depth=1)
    training.fit(stump_params)
    with setting(spark, MAX_TASK_ROWS_CONF, 5_000):
        training.fit(stump_params)
    assert task_counts[0] == 2 and task_counts[1] >= 5


def test_candidates_with_same_binning_reuse_blocks_and_match_individual_fits(
    spark, monkeypatch
):
    monkeypatch.setattr(
        demand, "binned_blocks", binning_spy := Mock(wraps=demand.binned_blocks)
    )
    sales_df = create_sales_df(spark, 2_000)
    training = TrainingSet.of(sales_df, INPUTS)
    candidates = [
        BoostingParams(trees=2, max_depth=depth, bins=bins)
        for depth, bins in [(1, 16), (3, 16), (2, 8)]
    ]
    models = training.fit_all(candidates)
    assert binning_spy.call_count == 2
    for model, candidate in zip(models, candidates, strict=True):
        assert_same_rows(model.score(sales_df), training.fit(candidate).score(sales_df))


def build_level_histograms(depth, n_bins):
    """Return the histograms for a tree level's left children over one block, and a row-by-row reference."""
    rng = np.random.default_rng(depth)
    bins = rng.integers(n_bins, size=(8, 4_000)).astype(np.min_scalar_type(n_bins - 1))
    bins[::2] = bins[::2, :100].repeat(40, axis=1)
    residuals = rng.normal(size=4_000)
    splits = {
        node: ((node + 1).bit_length(), n_bins // 2, 2 * node + 1)
        for node in range(2**depth - 1)
    }
    nodes = list(range(2**depth - 1, 2 ** (depth + 1) - 1, 2))
    expected = np.zeros((len(nodes), 8, n_bins), complex)
    for row, residual in zip(bins.T, residuals):
        node = 0
        while node in splits:
            feature_index, split_bin, left_child = splits[node]
            node = left_child + int(row[feature_index] > split_bin)
        if node in nodes:
            expected[nodes.index(node), range(8), row] += residual + 1j
    block = boosting._build_block(bins, residuals)
    mock_rdd = Mock(
        getNumPartitions=lambda: 1,
        mapPartitions=lambda func: Mock(treeReduce=lambda *_: sum(func([block]))),
    )
    return boosting._histograms(mock_rdd, splits, nodes, (8, n_bins)), expected


@pytest.mark.parametrize(("depth", "n_bins"), [(1, 256), (3, 64), (4, 255), (7, 1_100)])
def test_batched_node_histograms_match_row_by_row_reference(depth, n_bins):
    np.testing.assert_allclose(*build_level_histograms(depth, n_bins), atol=1e-10)


def test_block_scan_count_is_the_same_for_one_and_eight_nodes(monkeypatch):
    def count_scans(depth):
        with monkeypatch.context() as patch:
            patch.setattr(
                np, "flatnonzero", flatnonzero_spy := Mock(wraps=np.flatnonzero)
            )
            build_level_histograms(depth, 255)
        return flatnonzero_spy.call_count

    assert count_scans(4) == count_scans(1)
