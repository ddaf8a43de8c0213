import re
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stockcast.llm.quality_classifier import (
    STATISTICS,
    RuleEnsemble,
    fit_classifier,
    score_documents,
)
from stockcast.llm.queries import quality_scores
from stockcast.llm.rule_fitting import (
    fit_rules,
    evaluate_rule,
    fit_lasso_logistic,
    generate_tree_paths,
)
from tests.builders import get_query_plan
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def compute_margins(intercept, rules, features):
    return intercept + sum(
        weight * evaluate_rule(path, features) for path, weight in rules.items()
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(3000, bool), rng.random((3000, 30)) < 0.3])
    labels = (
        rng.random(3000) < 1 / (1 + np.exp(1 - 3 * design[:, 1] + 2 * design[:, 2]))
    ).astype(float)
    weights = fit_lasso_logistic(design, labels, 0.01)
    gradient = (
        design.T
        @ (1 / (1 + np.exp(-design.astype(float) @ weights)) - labels)
        / len(labels)
    )
    active_indices = np.flatnonzero(weights)[1:]
    assert {1, 2} <= set(active_indices) and len(active_indices) < 6
    np.testing.assert_allclose(
        gradient[active_indices], -0.01 * np.sign(weights[active_indices]), atol=1e-4
    )
    assert abs(gradient[0]) < 1e-4 and np.abs(gradient).max() < 0.0101


def test_rules_learn_a_conjunction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(1)
    features = rng.random((3000, len(STATISTICS)))
    true_labels = (features[:, 1] > 0.4) & (features[:, 5] <= 0.7)
    noisy_labels = (true_labels ^ (rng.random(3000) < 0.05)).astype(float)
    intercept, rules = fit_rules(
        features[:2500], noisy_labels[:2500], n_trees=40, depth=3, penalty=0.002
    )
    expected = 1 / (1 + np.exp(-compute_margins(intercept, rules, features[2500:])))
    assert ((expected > 0.5) == true_labels[2500:]).mean() > 0.97
    assert (
        len(rules)
        < len(
            set(
                generate_tree_paths(
                    features[:2500], noisy_labels[:2500], n_trees=40, depth=3
                )
            )
        )
        / 5
    )
    ensemble = RuleEnsemble(intercept, rules)
    held_out_df = spark.createDataFrame(features[2500:].tolist(), STATISTICS)
    np.testing.assert_allclose(
        held_out_df.select(ensemble.score(F.struct(*STATISTICS))).toArrow()[0], expected
    )
    assert STATISTICS[1] in ensemble.describe()[0]


def test_held_out_accuracy(spark, medium_dir, capsys):
    scored_df = quality_scores(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(scored_df, capsys))
    scores = scored_df.toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.92
    assert (held_out.predicted[held_out.quality == 0] == 0).mean() > 0.6


def test_handles_edge_case_rows_and_labels(spark):
    clean_rows = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 130)]
    low_quality_rows = [
        (doc_id, generate_text(doc_id).replace(" ", "### "))
        for doc_id in range(200, 230)
    ]
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in clean_rows + low_quality_rows
    ] * 2 + [(None, 1), (0, None), (1, 7), (999, 0)]
    docs = with_colliding_columns(
        create_documents_df(
            spark, [*build_edge_case_rows(), *clean_rows, *low_quality_rows]
        ),
        "score",
        "quality",
    )
    ensemble = fit_classifier(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), max_rows=40
    )
    scored_rows = score_documents(docs, ensemble).collect()
    assert_colliding_columns_preserved(scored_rows)
    assert len(scored_rows) == len(build_edge_case_rows()) + 60 and all(
        0 < row.score < 1 for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[0] == scores[1]
    assert (
        min(scores[doc_id] for doc_id, _ in clean_rows)
        > 0.5
        > max(scores[doc_id] for doc_id, _ in low_quality_rows)
    )


def test_scores_are_constant_without_labels(spark):
    empty_df = create_documents_df(spark, [])
    ensemble = fit_classifier(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert score_documents(empty_df, ensemble).count() == 0
    assert {
        row.score
        for row in score_documents(
            create_documents_df(spark, build_edge_case_rows()), ensemble
        ).collect()
    } == {0.5}
