"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from reelmood.operators.preprocessing import preprocess
from reelmood.operators.sampling import stratified_split
from reelmood.plans import (
    evaluation,
    preprocessing,
    profiling,
    reports,
    scoring,
    training,
    tuning,
)
from reelmood.sources.model_store import load_models
from reelmood.sources.tables import read_table, spread


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        preprocessing.preprocess_corpus,
        preprocessing.preprocess_with_default_lists,
        preprocessing.review_words,
        preprocessing.preprocessing_losses,
        evaluation.confident_mistakes,
        evaluation.accuracy_by_length,
        scoring.score_with_saved_models,
        scoring.film_key_terms,
        profiling.word_counts,
        profiling.approx_distinct_terms,
    ],
)
def test_texts_are_cleaned_and_weighted_once(spark, odd_dir, plan_of, job):
    plan = plan_of(job(spark, odd_dir))
    assert plan.count("lower(") == 1 and plan.count("weigh_terms(") <= 1
    assert not any(
        node in plan
        for node in ("BatchEvalPython", "CartesianProduct", "NestedLoopJoin")
    )


def test_splitting_scoring_and_explaining_do_not_shuffle(
    spark, odd_dir, plan_of, word_lists, analyzer
):
    reviews = stratified_split(read_table(spark, odd_dir, "reviews"))
    assert "Exchange" not in plan_of(analyzer.analyze(reviews))
    assert "Exchange" not in plan_of(
        load_models(spark, odd_dir).score(preprocess(reviews, word_lists), "split")
    )


@pytest.mark.parametrize(
    "job",
    [
        training.calibrated_svm_holdout,
        training.word_vector_svm_holdout,
        tuning.cross_validate_logistic_regression,
    ],
)
def test_k_fold_jobs_do_not_shuffle_or_sort_tokens_or_features(spark, odd_dir, job):
    def get_executed_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        runs = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            run.executionId(): run.physicalPlanDescription()
            for run in map(runs.apply, range(runs.size()))
        }

    previous_plans = get_executed_plans()
    job(spark, odd_dir).collect()
    plans = "".join(
        plan
        for execution_id, plan in get_executed_plans().items()
        if execution_id not in previous_plans
    )
    operator_inputs = re.findall(
        r"\(\d+\) (?:Exchange|Sort|Window)\b.*\nInput \[\d+\]: (.*)", plans
    )
    assert any("digest#" in columns for columns in operator_inputs)
    assert not [
        columns
        for columns in operator_inputs
        if re.search(r"\b(tokens|tfidf|w2v)#", columns)
    ]


def test_repartitions_only_inputs_with_few_partitions(spark, plan_of):
    assert "Exchange" in plan_of(spread(spark.range(100, numPartitions=1)))
    assert "Exchange" not in plan_of(spread(spark.range(100, numPartitions=64)))


def test_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(evaluation.film_confusion_matrices(spark, odd_dir))
    assert "In(label, [0,1])" in plan and "IsNotNull(film_id)" in plan
    assert "ReadSchema: struct<film_id:bigint,text:string,label:int>" in plan
    assert "ReadSchema: struct<run_id:bigint,profile_json:string>" in plan_of(
        reports.report_word_views(spark, odd_dir)
    )
