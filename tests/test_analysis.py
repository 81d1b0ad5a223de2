"""Tests for text analysis with each type of saved model."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from reelmood import cli
from reelmood.operators.explanation import with_model_predictions
from reelmood.operators.forest import fit_random_forest
from reelmood.operators.scoring import ModelSet
from reelmood.operators.training_set import TrainingSet
from reelmood.plans import inputs, scoring, scoring_sql, training
from reelmood.sources.folders import read_published, require_version
from reelmood.sources.model_store import load_models, save_models
from reelmood.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

ONE_CALIBRATED_FOLD = "TF-IDF + One Fold"
MODELS_WITH_TERM_COEFFICIENTS = [
    "TF-IDF + Naive Bayes",
    "TF-IDF + Logistic Regression",
    ONE_CALIBRATED_FOLD,
]
OTHER_MODELS = [
    "TF-IDF + SVM",
    "Word2Vec + Logistic Regression",
    "Word2Vec + SVM",
    "TF-IDF + Random Forest",
]


@pytest.fixture(scope="module")
def model_dir(spark, odd_dir, tmp_path_factory):
    """Return a directory with the five saved models, a small random forest and a single-fold calibrated SVM."""
    saved_models = load_models(spark, odd_dir)
    folder = tmp_path_factory.mktemp("models")
    forest = fit_random_forest(
        TrainingSet.of(
            inputs.read_training_reviews(spark, odd_dir), saved_models.vocabulary
        ),
        5,
        5,
    )
    (svm,) = saved_models.only("TF-IDF + SVM").models
    fold = replace(svm.members[0], sigmoid_slope=2.5, sigmoid_offset=-0.4)
    single_fold_svm = replace(svm, name=ONE_CALIBRATED_FOLD, members=(fold,))
    save_models(
        ModelSet.numbered(
            [*saved_models.models, forest, single_fold_svm], saved_models.features
        ),
        folder,
    )
    return folder


@pytest.mark.parametrize("model", MODELS_WITH_TERM_COEFFICIENTS + OTHER_MODELS)
def test_analysis_matches_scoring(spark, odd_dir, model_dir, model):
    analyses = scoring.analyze_submissions(
        spark, odd_dir, model_dir=model_dir, model=model
    )
    texts = inputs.tokenize_texts(
        inputs.read_accepted_deliveries(spark, odd_dir).distinct(), odd_dir
    )
    scores = (
        load_models(spark, model_dir, model)
        .score(texts, "submission_id", "tokens")
        .toArrow()
    )
    prediction_cols = ["submission_id", "prediction", "confidence"]
    assert_same_rows(
        analyses.select(prediction_cols).toArrow(), scores.select(prediction_cols)
    )

    rows = analyses.collect()
    tokens_by_id = {row["submission_id"]: row["tokens"] for row in scores.to_pylist()}
    assert any(row.top_terms for row in rows) == (
        model in MODELS_WITH_TERM_COEFFICIENTS
    )
    for row in rows:
        tokens = tokens_by_id[row.submission_id]
        preview = ", ".join(tokens[:20]) + "..." * (len(tokens) > 20)
        assert row.token_preview == (None if row.top_terms else preview)


def test_multi_model_analysis_matches_single_model_runs(
    spark, odd_dir, model_dir, tmp_path
):
    models = [
        "TF-IDF + Random Forest",
        "TF-IDF + Logistic Regression",
        ONE_CALIBRATED_FOLD,
    ]
    dir_args = [
        "--data-dir",
        odd_dir,
        "--model-dir",
        str(model_dir),
        "--output-dir",
        str(tmp_path),
    ]
    cli.run_batch(
        spark,
        cli.build_parser().parse_args(
            ["analyze_with_any_model", *dir_args, "--models", *models]
        ),
    )

    published_df = read_published(spark, tmp_path / "analyses_by_model")
    assert {row.model for row in published_df.collect()} == set(models)
    for model in models:
        single_model_df = scoring.analyze_submissions(
            spark, odd_dir, model_dir=model_dir, model=model
        )
        assert_same_rows(
            published_df.where(col("model") == model).drop("model").toArrow(),
            single_model_df.toArrow(),
        )
    rejected_sql = f"SELECT * RENAME (status AS reason) FROM ({scoring_sql.VALIDATE_SUBMISSIONS}) WHERE status <> 'accepted'"
    assert_matches_sql(
        read_published(spark, tmp_path / "refused"), rejected_sql, odd_dir
    )


def test_missing_model_raises_before_writing_output(spark, odd_dir, tmp_path):
    with pytest.raises(
        FileNotFoundError, match=r"no classifier named TF-IDF \+ Random Forest"
    ):
        scoring.analyze_with_any_model(
            spark, odd_dir, tmp_path, models=["TF-IDF + SVM", "TF-IDF + Random Forest"]
        )
    assert not any(tmp_path.iterdir())


def test_all_models_share_one_pass_without_a_shuffle(spark, odd_dir, capsys):
    texts = inputs.tokenize_texts(read_table(spark, odd_dir, "submissions"), odd_dir)
    with_model_predictions(
        texts, load_models(spark, odd_dir), "submission_id"
    ).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(step)
        for step in ("look_up_tokens(", "weigh_terms(", "explain(", "Exchange")
    ] == [1, 1, 2, 0]


def test_saved_forest_agrees_with_default_model_on_confident_predictions(
    spark, data_dir, tmp_path
):
    analyses = training.analyze_with_saved_forest(spark, data_dir, tmp_path)
    assert Path(
        require_version(spark, tmp_path / "models"),
        "saved_trees.parquet/slug=tfidf_random_forest",
    ).is_dir()
    assert analyses.where("top_terms IS NOT NULL OR token_preview IS NULL").isEmpty()

    forest_predictions = dict(
        collect_sorted_rows(analyses.select("submission_id", "prediction"))
    )
    baseline_rows = scoring.analyze_submissions(spark, data_dir).collect()
    assert analyses.count() == len(forest_predictions) == len(baseline_rows)
    agreements = [
        forest_predictions[row.submission_id] == row.prediction
        for row in baseline_rows
        if row.confidence >= 0.8
    ]
    assert sum(agreements) >= 0.85 * len(agreements)


def test_forest_term_usage_counts_every_split(spark, odd_dir, tmp_path):
    term_usage = training.train_random_forest(spark, odd_dir, tmp_path).collect()
    nodes = read_table(
        spark, require_version(spark, tmp_path / "models"), "saved_trees"
    )
    assert (
        sum(row.split_count for row in term_usage)
        == nodes.where("feature >= 0").count()
        > 0
    )
    assert all(1 <= row.tree_count <= min(row.split_count, 200) for row in term_usage)
