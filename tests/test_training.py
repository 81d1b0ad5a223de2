"""Tests for iterative solvers against exact reference fits, random forest accuracy and end-to-end training."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col

from reelmood.functions.vectors import SPARSE_VECTOR_SCHEMA, to_ml_vector
from reelmood.operators.forest import (
    TFIDF_BIN_THRESHOLDS,
    ForestModel,
    fit_random_forest,
    extract_forest_nodes,
)
from reelmood.operators.scoring import ModelSet
from reelmood.operators.tfidf import Vocabulary
from reelmood.operators.training_set import TrainingSet
from reelmood.plans import inputs, scoring_sql, training, tuning
from reelmood.sources.folders import require_version
from reelmood.sources.model_store import load_features, load_models
from reelmood.sources.tables import read_table
from tests import brute_force
from tests.odd_tables import write_edge_case_tables
from tests.support import query_tables, collect_sorted_rows


@pytest.fixture(scope="module")
def on_terms(data_dir):
    return brute_force.build_tfidf_dataset(data_dir)


@pytest.fixture(scope="module")
def on_vectors(data_dir):
    return brute_force.build_vector_dataset(data_dir)


def to_weight_vector(coefficients_df, terms):
    weights_by_term = dict(coefficients_df.collect())
    assert len(weights_by_term) == len(terms) + 1
    return np.array([weights_by_term[term] for term in [*terms, "(intercept)"]])


def assert_predictions_close(result_df, test_data, probabilities, tolerance):
    ids, labels, predictions, confidences = map(
        np.array, zip(*collect_sorted_rows(result_df))
    )
    expected_confidences = np.maximum(probabilities, 1 - probabilities)
    assert (
        ids.tolist() == test_data.ids.tolist()
        and labels.tolist() == test_data.labels.tolist()
    )
    np.testing.assert_allclose(confidences, expected_confidences, rtol=tolerance)
    assert (predictions == (probabilities > 0.5))[
        expected_confidences > 0.5 + tolerance / 2
    ].all()


def compute_confusion_counts(labels, predictions):
    return tuple(
        np.bincount(2 * np.asarray(labels) + np.asarray(predictions), minlength=4)
    )


def test_logistic_regression_converges_to_minimum_loss(spark, data_dir, on_terms):
    data = on_terms.training
    min_loss = brute_force.logistic_objective(
        data, brute_force.fit_logistic(data.features, data.labels)
    )
    weights = to_weight_vector(
        training.train_logistic_regression(spark, data_dir), data.terms
    )
    assert brute_force.logistic_objective(data, weights) == pytest.approx(
        min_loss, rel=1e-4
    )


def test_linear_svm_converges_to_minimum_loss(spark, data_dir, on_terms):
    data = on_terms.training
    min_loss = brute_force.hinge_objective(data, brute_force.fit_squared_hinge(data))
    weights = to_weight_vector(training.train_linear_svm(spark, data_dir), data.terms)
    assert brute_force.hinge_objective(data, weights) == pytest.approx(
        min_loss, rel=1e-4
    )


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (training.logistic_regression_holdout, "on_terms"),
        (training.word_vector_logistic_holdout, "on_vectors"),
    ],
)
def test_logistic_predictions_match_reference_fit(
    spark, data_dir, request, job, dataset
):
    data = request.getfixturevalue(dataset)
    weights = brute_force.fit_logistic(data.training.features, data.training.labels)
    assert_predictions_close(
        job(spark, data_dir),
        data.test,
        brute_force.sigmoid(data.test.features @ weights),
        0.005,
    )


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (training.calibrated_svm_holdout, "on_terms"),
        (training.word_vector_svm_holdout, "on_vectors"),
    ],
)
def test_calibrated_svm_predictions_match_reference_fits(
    spark, data_dir, request, tmp_path, job, dataset
):
    data = request.getfixturevalue(dataset)
    assert_predictions_close(
        job(spark, data_dir, tmp_path),
        data.test,
        brute_force.calibrated_probabilities(data),
        0.01,
    )
    (model,) = load_models(spark, tmp_path / "models").models
    assert [(member.fold, member.sigmoid_slope > 0) for member in model.members] == [
        (0, True),
        (1, True),
        (2, True),
    ]


@pytest.mark.parametrize(
    "job", [training.random_forest_holdout, training.word_vector_forest_holdout]
)
def test_forest_is_accurate_and_scores_the_same_after_reloading(
    spark, data_dir, tmp_path, job
):
    predictions = collect_sorted_rows(job(spark, data_dir, tmp_path))
    assert (
        np.mean([label == prediction for _, label, prediction, _ in predictions])
        >= 0.75
    )
    assert all(0.5 <= confidence <= 1 for *_, confidence in predictions)

    reloaded = load_models(spark, tmp_path / "models")
    assert reloaded.models[0].nodes.select("tree").distinct().count() == 200
    _, test_df = inputs.read_train_test_reviews(spark, data_dir)
    assert (
        collect_sorted_rows(
            reloaded.score(test_df, "review_id", "label").drop(
                "model", "model_order", "probability"
            )
        )
        == predictions
    )


@pytest.mark.parametrize("feature_set", ["tfidf", "w2v"])
def test_node_table_probabilities_match_source_mllib_forest(
    spark, odd_dir, feature_set
):
    reviews_df = inputs.tokenize_texts(
        inputs.read_labelled_reviews(spark, odd_dir), odd_dir
    )
    data = TrainingSet.of(
        reviews_df, load_features(spark, odd_dir, feature_set)
    ).stored()
    mllib_model = RandomForestClassifier(numTrees=7, maxDepth=6).fit(data.for_mllib())
    probability_col = ForestModel(
        "forest", feature_set, data.width, extract_forest_nodes(spark, mllib_model)
    ).probability(col(feature_set))
    comparison_df = mllib_model.transform(
        data.rows.withColumns(
            {"features": to_ml_vector(feature_set, data.width), "ours": probability_col}
        )
    )
    assert all(
        row.ours == pytest.approx(row.probability[1]) for row in comparison_df.collect()
    )


@pytest.fixture(scope="module")
def odd_training(spark, odd_dir):
    """Return a training set from the edge-case corpus for each saved feature set."""
    train_df, _ = inputs.read_train_test_reviews(spark, odd_dir, folds=True)
    return {
        name: TrainingSet.of(train_df, load_features(spark, odd_dir, name)).stored()
        for name in ("tfidf", "w2v")
    }


@pytest.mark.parametrize("feature_set", ["tfidf", "w2v"])
def test_forest_is_independent_of_input_partitioning(odd_training, feature_set):
    data = odd_training[feature_set]
    single_partition_forest, multi_partition_forest = (
        fit_random_forest(replace(data, rows=data.rows.repartition(count)), 5, 6)
        for count in (1, 9)
    )
    assert collect_sorted_rows(single_partition_forest.nodes) == collect_sorted_rows(
        multi_partition_forest.nodes
    )


def test_trees_split_on_tfidf_weight(spark):
    rows = [
        (review_id, review_id % 2, ([0], [0.5 if review_id % 2 else 0.1]))
        for review_id in range(40)
    ]
    train_df = spark.createDataFrame(
        rows, f"review_id long, label int, tfidf struct<{SPARSE_VECTOR_SCHEMA}>"
    )
    forest = fit_random_forest(
        TrainingSet(train_df, "tfidf", 1, {0: 20, 1: 20}), trees=3
    )
    assert {row.threshold for row in forest.nodes.where("feature = 0").collect()} == {
        TFIDF_BIN_THRESHOLDS[-1]
    }
    assert train_df.where(forest.probability(col("tfidf")) != col("label")).isEmpty()


def test_forest_respects_max_training_rows_and_scores_all_rows(
    spark, odd_dir, odd_training
):
    forest = fit_random_forest(odd_training["w2v"], trees=5, max_training_rows=4)
    assert all(
        row["count"] < 2 * 4 for row in forest.nodes.groupBy("tree").count().collect()
    )
    reviews_df = inputs.read_tokenized_reviews(spark, odd_dir)
    scored_df = ModelSet([forest], [load_features(spark, odd_dir, "w2v")]).score(
        reviews_df
    )
    assert scored_df.where("confidence BETWEEN 0.5 AND 1").count() == reviews_df.count()


def test_cross_validation_refits_vocabulary_and_model_per_fold(spark, odd_dir):
    rows = tuning.cross_validate_logistic_regression(spark, odd_dir).collect()
    results = {(row.setting, row.fold): row for row in rows}
    assert len(results) == 9
    for fold in range(3):
        data = brute_force.build_tfidf_dataset(odd_dir, held_out_fold=fold)
        for setting, c in enumerate((0.1, 1.0, 10.0), 1):
            weights = brute_force.fit_logistic(
                data.training.features, data.training.labels, 1 / c
            )
            signed_margins = (2 * data.test.labels - 1) * (data.test.features @ weights)
            row = results[setting, fold]
            assert (row.c_value, row.vocabulary_size, row.fold_rows) == (
                c,
                len(data.terms),
                len(signed_margins),
            )
            assert (
                (signed_margins > 0.01).sum()
                <= row.correct
                <= (signed_margins > -0.01).sum()
            )


def test_retraining_publishes_best_model_and_prefers_saved_on_tie(
    spark, odd_dir, tmp_path
):
    data = brute_force.build_tfidf_dataset(odd_dir)
    margins = data.test.features @ brute_force.fit_logistic(
        data.training.features, data.training.labels
    )
    retrained, saved = (
        tuning.retrain_against_saved_model(spark, odd_dir, tmp_path)
        .orderBy("candidate")
        .collect()
    )
    assert retrained[1:6] == (
        len(margins),
        *compute_confusion_counts(data.test.labels, margins > 0),
    )
    assert (
        retrained.is_best
        and not saved.is_best
        and saved.test_rows == retrained.test_rows
    )
    assert (
        load_models(spark, tmp_path / "models").vocabulary.terms.to_pylist()
        == data.terms
    )

    rerun_df = tuning.retrain_against_saved_model(
        spark, odd_dir, tmp_path, tmp_path / "models"
    )
    assert collect_sorted_rows(rerun_df) == [
        ("retrained", *retrained[1:-1], False),
        ("saved", *retrained[1:-1], True),
    ]


def test_analysis_after_training_uses_saved_artifacts(spark, odd_dir, tmp_path):
    analyses = (
        training.train_save_and_analyze(spark, odd_dir, tmp_path)
        .orderBy("submission_id")
        .collect()
    )
    version_dir = require_version(spark, tmp_path / "models")
    tables = {
        name: read_table(spark, version_dir, name).collect()
        for name in ("saved_terms", "saved_models")
    }
    write_edge_case_tables(tmp_path, **tables)
    expected = (
        query_tables(scoring_sql.ANALYZE_SUBMISSIONS, tmp_path)
        .sort_by("submission_id")
        .to_pylist()
    )
    assert [
        (row.submission_id, row.prediction, row.confidence, row.top_terms)
        for row in analyses
    ] == [
        (
            row["submission_id"],
            row["prediction"],
            pytest.approx(row["confidence"]),
            row["top_terms"],
        )
        for row in expected
    ]
    assert all(
        min(row.known_terms, 10)
        == len(row.top_terms.split(", ") if row.top_terms else [])
        for row in analyses
    )
