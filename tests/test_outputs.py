"""Tests for the CLI and the job outputs consumed by dashboards and later runs."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from reelmood import cli
from reelmood.operators.report_views import get_report_status
from reelmood.plans import (
    evaluation,
    profiling,
    profiling_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
)
from reelmood.sources.folders import read_published, require_version
from reelmood.sources.json_reports import BEST_MODEL, PROFILE
from reelmood.sources.tables import read_table, table_path
from tests.odd_tables import write_edge_case_tables, write_table
from tests.support import assert_matches_sql, read_json, collect_sorted_rows


def test_report_status_is_ok_only_for_single_json_object(spark):
    # Truncate a synthetic report at every position, with and without trailing characters.
    valid_json = json.dumps(
        {"a + b": {"f1_score": 0.5, "matrix": [[1, 2], []], 'odd "}]': {}}, "n": None},
        indent=2,
    )
    suffixes = ("", "]", "}", ",", " x", ", {}", "\n")
    texts = [
        valid_json[:length] + suffix
        for length in range(len(valid_json) + 1)
        for suffix in suffixes
    ]
    texts += [
        "[]",
        "[{}]",
        "1",
        "null",
        '"{}"',
        "{'a': 1}",
        "{}{}",
        "{}]]",
        "{} // note",
        '{"a": 1,}',
    ]

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    statuses = spark.createDataFrame(list(zip(texts)), "text string").select(
        "text", get_report_status(col("text"))
    )
    assert dict(statuses.collect()) == {
        text: "ok" if is_json_object(text) else "broken" for text in texts
    }


def test_published_views_match_reference_sql(spark, odd_dir, tmp_path):
    reports.publish_report_views(spark, odd_dir, tmp_path)
    folder = require_version(spark, tmp_path / "views")
    for name in reports.PUBLISHED_VIEWS.keys() - {"runs", "unusable_reports"}:
        assert_matches_sql(
            spark.read.parquet(table_path(folder, name)),
            getattr(reports_sql, name.upper()),
            odd_dir,
        )
    assert collect_sorted_rows(
        spark.read.parquet(table_path(folder, "unusable_reports"))
    )[:4] == [
        (1, "evaluation", "missing"),
        (2, "profile", "missing"),
        (3, "evaluation", "broken"),
        (3, "profile", "broken"),
    ]


def test_latest_evaluation_is_published_and_history_is_retained(
    spark, odd_dir, data_dir, tmp_path
):
    runs = [
        evaluation.evaluate_saved_models(spark, folder, tmp_path)
        for folder in (odd_dir, data_dir)
    ]
    best_models = [
        metrics.where("is_best").select("model", "f1_score", "accuracy").first()
        for metrics in runs
    ]
    assert (
        tuple(
            read_json(
                require_version(spark, tmp_path / "evaluation"), BEST_MODEL
            ).values()
        )
        == best_models[1]
    )
    history = reports.report_best_model(
        spark, odd_dir, reports_dir=tmp_path / "evaluation"
    )
    assert collect_sorted_rows(history) == [(1, *best_models[0]), (2, *best_models[1])]


def test_score_with_best_model_records_selected_model(spark, odd_dir, tmp_path):
    (selected_model,) = {
        row.model
        for row in scoring.score_with_best_model(spark, odd_dir, tmp_path).collect()
    }
    assert (
        read_json(require_version(spark, tmp_path / "evaluation"), BEST_MODEL)[
            "best_model"
        ]
        == selected_model
    )


def test_profile_report_lists_words_in_rank_order(spark, data_dir, tmp_path):
    profiling.profile_corpus(spark, data_dir, tmp_path)
    profile = read_json(require_version(spark, tmp_path / "profile"), PROFILE)
    assert [type(value) for value in profile.values()] == [int] * 3 + [float] * 3 + [
        dict
    ] * 3
    for section, size in [
        ("top_positive_words", 30),
        ("top_negative_words", 30),
        ("top_all_words", 50),
    ]:
        words = list(profile[section].items())
        assert len(words) == size and words == sorted(
            words, key=lambda entry: (-entry[1], entry[0])
        )


@pytest.mark.parametrize(
    "job", [scoring.validate_submissions, scoring.analyze_submissions]
)
def test_rejected_submissions_are_quarantined_with_reason(
    spark, odd_dir, tmp_path, job
):
    job(spark, odd_dir, tmp_path)
    validation_sql = scoring_sql.VALIDATE_SUBMISSIONS
    expected_sql = f"SELECT * RENAME (status AS reason) FROM ({validation_sql}) WHERE status <> 'accepted'"
    assert_matches_sql(
        read_published(spark, tmp_path / "refused"), expected_sql, odd_dir
    )


def test_missing_classifier_writes_no_output(spark, tmp_path):
    write_edge_case_tables(tmp_path, saved_models=[])
    with pytest.raises(FileNotFoundError, match="no classifier named"):
        scoring.analyze_submissions(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def run_command(spark, *argv):
    args = cli.build_parser().parse_args(list(map(str, argv)))
    return args.run(spark, args)


def test_cli_publishes_batch_result(spark, odd_dir, tmp_path):
    run_command(
        spark, "class_distribution", "--data-dir", odd_dir, "--output-dir", tmp_path
    )
    published_df = read_published(spark, tmp_path / "results" / "class_distribution")
    assert_matches_sql(published_df, profiling_sql.CLASS_DISTRIBUTION, odd_dir)


def test_cli_runs_streaming_job(spark, odd_dir, tmp_path):
    reviews = read_table(spark, odd_dir, "reviews")
    reviews.write.parquet(str(tmp_path / "inbox"))
    dir_args = [
        "--data-dir",
        odd_dir,
        "--inbox",
        tmp_path / "inbox",
        "--output-dir",
        tmp_path / "out",
    ]
    assert (
        run_command(spark, "stream_corpus_statistics", *dir_args).first().total_reviews
        == reviews.count()
    )


def test_default_word_lists_are_opt_in(spark, tmp_path):
    write_table(
        tmp_path,
        "reviews",
        [
            (
                1,
                None,
                "train",
                "The children would not watch these movies, or zebras!",
                0,
            )
        ],
    )
    with pytest.raises(AnalysisException, match="stop_words"):
        run_command(spark, "preprocess_corpus", "--data-dir", tmp_path)
    result = run_command(
        spark, "preprocess_corpus", "--data-dir", tmp_path, "--default-word-lists"
    )
    assert collect_sorted_rows(result) == [(1, 0, "child would watch movie zebras", 5)]


def test_cli_lists_jobs_but_not_helpers():
    help_text = cli.build_parser().format_help()
    assert "train_and_compare_models" in help_text and "stream_top_words" in help_text
    assert "daily_totals" not in help_text and "store_sample" not in help_text
