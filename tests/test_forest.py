"""Batch scoring with lookup tables must produce the same outputs as traversing every tree."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from stockcast.model.demand import (
    OUTPUT_COL,
    BoostingParams,
    fit_model,
    with_feature_vector,
)
from stockcast.model.forest import Forest
from tests.builders import get_query_plan
from tests.test_boosting import INPUTS, create_sales_df


@pytest.mark.parametrize("depth", [0, 2, 5, 8])
def test_batch_scoring_matches_spark_ml_at_and_just_above_split_thresholds(
    spark, depth, capsys
):
    model = fit_model(
        create_sales_df(spark, 2_000),
        BoostingParams(trees=2, max_depth=depth, min_leaf_rows=5),
        INPUTS,
    )
    thresholds = np.array([-1, *model.thresholds_on("last_mo_sales")], float)
    values = np.r_[thresholds, np.nextafter(thresholds, np.inf)].tolist()
    grid_df = spark.createDataFrame(
        [(value, i / 2) for value in values for i in range(14)], INPUTS
    )
    scored_df = model.score_encoded(model.encoder.encode(grid_df.coalesce(1)))
    assert "ArrowEvalPython" in get_query_plan(scored_df, capsys)
    comparison_df = model.trees.transform(with_feature_vector(scored_df, model.encoder))
    assert (
        comparison_df.agg(
            F.max(F.abs(F.col(OUTPUT_COL) - F.col(model.trees.getPredictionCol())))
        ).first()[0]
        < 1e-12
    )


def test_per_leaf_contribution_lookup_matches_tree_traversal(spark, monkeypatch):
    sales_df = create_sales_df(spark, 600)
    forest = fit_model(sales_df, BoostingParams(trees=2), INPUTS).forest()
    inputs = sales_df.select(INPUTS).toPandas().to_numpy()
    expected = np.zeros(inputs.shape)
    for values, contributions in zip(inputs, expected):
        for node in forest.roots:
            while (feature_index := forest.feature[node]) >= 0:
                child = forest.children[
                    node, int(values[feature_index] > forest.threshold[node])
                ]
                contributions[feature_index] += forest.value[child] - forest.value[node]
                node = child
    monkeypatch.delattr(Forest, "_descend")
    np.testing.assert_allclose(forest.contributions(inputs), expected, atol=1e-12)
