"""Check jobs against their reference SQL on realistic and edge-case tables, and test empty inputs."""

import importlib
from datetime import UTC, datetime

import pytest

from reelmood.cli import BATCH_MODULES, discover_jobs
from reelmood.operators import clouds
from reelmood.plans import (
    evaluation,
    increments,
    profiling,
    profiling_sql,
    reports,
    scoring,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted_rows

JOBS_WITH_SQL = [
    pytest.param(job, sql, id=job.__name__)
    for module in BATCH_MODULES
    for job in discover_jobs(module)
    if (
        sql := getattr(
            importlib.import_module(f"{module.__name__}_sql"),
            job.__name__.upper(),
            None,
        )
    )
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(folder, reviews=[], submissions=[], run_reports=[])
    return str(folder)


@pytest.fixture(scope="module")
def wordless_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("wordless")
    submission = (1, None, None, None, datetime(2025, 3, 1, tzinfo=UTC), "9/10")
    write_edge_case_tables(
        folder,
        reviews=[(1, None, "train", None, 1), (2, None, "test", "?", 0)],
        submissions=[submission],
    )
    return str(folder)


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, job, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_empty_corpus_returns_all_summary_rows(spark, empty_dir):
    assert collect_sorted_rows(profiling.class_distribution(spark, empty_dir)) == [
        (sentiment, 0, 0.0) for sentiment in ("negative", "positive", "unlabelled")
    ]
    summary = {
        row.name: row.value
        for row in profiling.profile_corpus(spark, empty_dir).collect()
    }
    assert list(summary.values()) == [0, 0, 0, None, None, None]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            profiling.approx_distinct_terms(spark, empty_dir)
        )
    ] == [(0, 0)] * 6


def test_metrics_are_zero_and_first_model_is_best_without_labelled_reviews(
    spark, empty_dir
):
    metrics = (
        evaluation.evaluate_saved_models(spark, empty_dir)
        .orderBy("model_order")
        .collect()
    )
    assert [(row.tp, row.f1_score, row.is_best) for row in metrics] == [
        (0, 0.0, True)
    ] + [(0, 0.0, False)] * 4


def test_agreement_is_null_without_submissions(spark, empty_dir):
    assert [
        row[2:]
        for row in collect_sorted_rows(scoring.model_agreement(spark, empty_dir))
    ] == [(0, 0, 0, 0, None)] * 10


@pytest.mark.parametrize(
    "job",
    [
        scoring.analyze_submissions,
        increments.score_in_increments,
        profiling.word_cloud_terms,
        profiling.approx_top_terms,
        reports.publish_report_views,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_collocations_match_sql_when_most_word_counts_are_shuffled(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(clouds, "HOT_WORDS", 100)
    assert_matches_sql(
        profiling.class_collocations(spark, data_dir),
        profiling_sql.CLASS_COLLOCATIONS,
        data_dir,
    )
