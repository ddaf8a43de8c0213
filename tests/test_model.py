"""Tests for model training, persistence and scoring, using small models and datasets."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.errors import NoTrainingRowsError, UnknownModelError
from stockcast.functions.measures import cap_at, predicted_units
from stockcast.jobs.scoring import forecast
from stockcast.jobs.training import train
from stockcast.model.binning import compute_split_thresholds, thresholds_from_counts
from stockcast.model.demand import OUTPUT_COL, BoostingParams, TrainingSet, fit_model
from stockcast.model.encoding import Encoder
from stockcast.model.forecast import plan_reservations
from stockcast.model.registry import ModelRegistry
from stockcast.operators import joins, states
from stockcast.operators.features import (
    RAW_ALLOCATION,
    RAW_CONSUMPTION,
    derive_features,
)
from stockcast.operators.levels import unpivot_levels, level_totals, with_level_values
from stockcast.operators.splits import is_pending, is_training
from stockcast.operators.windows import POSITION
from stockcast.runtime import checkpoint
from stockcast.schemas import (
    CATEGORICAL_INPUTS,
    CELL_KEY,
    DOUBLE,
    LABEL,
    LEDGER,
    extend_schema,
)
from stockcast.sources.journal import CommitLog
from tests.builders import create_df, collect_sorted, get_query_plan, setting
from tests.comparison import assert_same_rows

SINGLE_TREE = BoostingParams(trees=1, max_depth=2)


@pytest.fixture(scope="module")
def features(small):
    return checkpoint(derive_features(small.inputs()))


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("output", "allocation", "expected"),
    [
        (-0.5, 25, 0),
        (math.log(11), 25, 10),
        (math.log(41), 25, 25),
        (math.log(41), None, 40),
        (-0.5, -1, -1),
        (None, 5, None),
    ],
)
def test_zero_floor_is_applied_before_allocation_cap(
    spark, output, allocation, expected
):
    capped = cap_at(
        predicted_units(F.lit(output).cast("double")), F.lit(allocation).cast("double")
    )
    assert spark.range(1).select(capped).first()[0] == pytest.approx(expected)


def test_training_excludes_holdout_and_unlabelled_rows(small_model, features):
    n_rows, mean_label = (
        features.where(is_training()).agg(F.count("*"), F.avg(LABEL)).first()
    )
    assert (small_model.n_training, small_model.mean_label) == (
        n_rows,
        pytest.approx(mean_label),
    )
    years_df = small_model.encoder.means.where("feature = 'calendar_year'").select(
        "category"
    )
    assert collect_sorted(years_df) == [("2018",), ("2019",), ("2020",)]
    assert set(small_model.encoder.mean_sizes) == set(CATEGORICAL_INPUTS)


@pytest.mark.parametrize("n_levels", [1, 31, 32, 300])
def test_target_encoding_uses_smoothed_means_at_any_cardinality(spark, n_levels):
    df = spark.range(n_levels).selectExpr(
        "CAST(id AS STRING) AS color", f"CAST(id AS DOUBLE) AS {LABEL}"
    )
    encoded = collect_sorted(
        Encoder.fit(df, ["color"]).encode(df).select(LABEL, "color_encoded")
    )
    expected = [(label + 20 * (n_levels - 1) / 2) / 21 for label in range(n_levels)]
    assert [value for _, value in encoded] == pytest.approx(expected, abs=1e-6)


def test_backtest_pushes_down_holdout_filter_and_prunes_staged_feature_columns(
    spark, small, registry, capsys
):
    with setting(spark, "spark.sql.maxMetadataStringLength", 5_000):
        plan = get_query_plan(
            train(small, registry, boosting=SINGLE_TREE).backtest, capsys
        )
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/features-" in line
    )
    assert "EqualTo(calendar_year,2020)" in scan and "retailer_name" not in scan


def test_retraining_reproduces_stored_model_scores(small_model, features):
    retrained_model = fit_model(features.where(is_training()), small_model.boosting)
    assert_same_rows(retrained_model.score(features), small_model.score(features))


def test_scores_are_unchanged_when_level_means_are_too_large_to_broadcast(
    spark, small_model, features, monkeypatch
):
    expected = small_model.score(features).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert_same_rows(small_model.score(features), expected)


def test_training_without_labels_raises(features):
    with pytest.raises(NoTrainingRowsError):
        fit_model(features.where(F.col(LABEL).isNull()))


def test_registry_increments_versions_and_rejects_unknown_versions(
    registry, small_model, features
):
    with pytest.raises(UnknownModelError, match="no model named 'm'"):
        registry.load("m")
    assert [
        registry.store("m", small_model, tag="first"),
        registry.store("m", fit_model(features, SINGLE_TREE)),
    ] == [1, 2]
    assert (registry.load("m").version, registry.load("m").boosting) == (2, SINGLE_TREE)
    assert (
        registry.version_tagged("m", "first"),
        registry.version_tagged("m", "other"),
    ) == (1, None)
    assert_same_rows(registry.load("m", 1).score(features), small_model.score(features))
    for version in (0, 3):
        with pytest.raises(UnknownModelError, match="its versions are 1 to 2"):
            registry.load("m", version)


def test_interrupted_store_commits_no_version(registry, small_model, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(CommitLog, "add", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        registry.store("m", small_model)
    assert registry.latest_version("m") == 0


def test_scoring_uses_month_offset_from_training(small, registry):
    assert (
        train(small, registry, boosting=SINGLE_TREE, month_offset=1).model.month_offset
        == 1
    )
    pending_df = derive_features(small.inputs(), month_offset=1).where(is_pending())
    assert_same_rows(
        forecast(small, registry).drop("prediction"), pending_df.select(*CELL_KEY.names)
    )


def test_array_based_forest_matches_spark_scores(small_model, features):
    scored_pdf = small_model.score_encoded(
        small_model.encoder.encode(features)
    ).toPandas()
    forest = small_model.forest()
    inputs = scored_pdf[small_model.encoder.columns].to_numpy()
    np.testing.assert_allclose(
        forest.base + forest.contributions(inputs).sum(axis=1),
        scored_pdf[OUTPUT_COL],
        atol=1e-12,
    )


def reference_recursive_predictions(model, pending_df):
    """Compute recursive predictions for one pending series in a Python loop. The lag must be the last model input."""
    forest = model.forest()
    previous_row = None
    predictions = []
    for row in (
        model.encoder.encode(pending_df).orderBy("calendar_year", POSITION).collect()
    ):
        inputs = [row[name] for name in model.encoder.columns]
        if row[POSITION] > 1 and previous_row[RAW_CONSUMPTION] is None:
            inputs[-1] = math.log1p(predictions[-1]) if predictions[-1] > -1 else -1
        units = max(
            math.expm1(forest.base + forest.contributions(np.array([inputs])).sum()), 0
        )
        predictions.append(
            units if row[RAW_ALLOCATION] is None else min(units, row[RAW_ALLOCATION])
        )
        previous_row = row
    return predictions


def test_entry_states_are_exact_for_non_converging_state_machines(spark, monkeypatch):
    monkeypatch.setattr(states, "BLOCK_STEPS", 5)
    rng = np.random.default_rng(0)
    transitions = []
    expected = []
    for key, positions in enumerate([range(1), range(12, 110)]):
        state = 0
        for position in positions:
            transitions.append((key, position, rng.permutation(4).tolist()))
            expected.append((key, position, state))
            state = transitions[-1][2][state]
    transitions_df = spark.createDataFrame(
        transitions, "key int, place int, moves array<int>"
    )
    assert (
        collect_sorted(states.compute_entry_states(transitions_df, ["key"], "place"))
        == expected
    )


def test_reservations_count_each_cell_once(spark):
    ledger = [
        (1, 2021, 1, 10, 30, None, 11),
        (1, 2021, 1, 20, None, None, 11),
        (1, 2021, 1, None, 5, None, 12),
        (1, 2021, 1, 9, None, None, 13),
        (1, 2021, 1, 9, None, None, 14),
        (2, 2021, 1, 9, 9, None, 11),
    ]
    forecasts = [(11, 1, 2021, 1, 99), (13, 1, 2021, 1, 2), (13, 1, 2021, 1, 4)]
    predictions_df = create_df(
        spark, forecasts, extend_schema(CELL_KEY, prediction=DOUBLE)
    )
    assert collect_sorted(
        plan_reservations(create_df(spark, ledger, LEDGER), predictions_df)
    ) == [(1, 2021, 1, 2, 1, 1, 25, 4, 29)]


@pytest.mark.parametrize(
    "inputs",
    [["productsku", "last_mo_sales", "color", "fit"], ["color"], ["last_mo_sales"]],
)
def test_thresholds_from_counts_match_encoded_rows_without_join_or_materialization(
    spark, inputs, capsys
):
    df = spark.range(30_000).selectExpr(
        "id div 2 AS productsku",
        "if(id % 5 = 0, NULL, sin(id)) AS last_mo_sales",
        "CAST(nullif(greatest(id % 50, 9), 9) AS STRING) AS color",
        "CAST(NULL AS STRING) AS fit",
        f"sqrt(id % 997) AS {LABEL}",
    )
    training_set = TrainingSet.of(df, inputs)
    assert training_set.examples.inputFiles() == []
    counts_df = training_set.encoder.value_counts(df)
    assert "Join" not in get_query_plan(counts_df, capsys)
    expected = compute_split_thresholds(
        training_set.examples, training_set.encoder.columns, 30_000, bins=16, seed=0
    )
    np.testing.assert_equal(
        thresholds_from_counts(counts_df, len(inputs), 30_000, bins=16, seed=0),
        expected,
    )


def test_preaggregated_level_totals_match_row_level_aggregation(rough, capsys):
    training_df = checkpoint(derive_features(rough.inputs()).where(is_training()))
    totals_df = level_totals(training_df, CATEGORICAL_INPUTS, LABEL)
    *_, first_expand_node = (
        line
        for line in get_query_plan(totals_df, capsys).splitlines()
        if "Expand" in line
    )
    assert "category" not in first_expand_node
    by_level = unpivot_levels(training_df, CATEGORICAL_INPUTS, LABEL).groupBy(
        "feature", "category"
    )
    assert_same_rows(
        totals_df, by_level.agg(F.count("*").alias("n"), F.sum(LABEL).alias("sum"))
    )


def test_level_lookup_is_scoped_per_feature_without_concatenated_join_keys(
    spark, capsys
):
    level_rows = [
        ("retailer", "7", 1),
        ("color", "7", 2),
        ("color", "slim", 3),
        ("fit", "slim", 4),
    ]
    levels_df = spark.createDataFrame(
        level_rows, "feature string, category string, code int"
    )
    df = spark.createDataFrame(
        [(7, "7", "7"), (8, "slim", "slim"), (9, None, "")],
        ["retailer", "color", "fit"],
    )
    encoded_df = with_level_values(
        df, levels_df, dict.fromkeys(df.columns, (2, 5)), "code"
    )
    assert "concat" not in get_query_plan(encoded_df, capsys)
    assert collect_sorted(encoded_df.drop("color", "fit")) == [
        (7, 1, 2, None),
        (8, None, 3, 4),
        (9, None, None, None),
    ]
