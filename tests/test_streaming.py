"""Tests that streaming and incremental jobs match batch results, including after failures between or within batches."""

import inspect
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error

from reelmood.functions.labels import DEFAULT_MODEL
from reelmood.operators.explanation import SentimentAnalyzer
from reelmood.operators.preprocessing import preprocess, with_text_lengths
from reelmood.operators.profile import compute_corpus_stats
from reelmood.operators.submissions import filter_non_blank
from reelmood.operators.word_vectors import WordVectors
from reelmood.plans import (
    evaluation_sql,
    increments,
    increments_sql,
    inputs,
    scoring_sql,
)
from reelmood.sources.model_store import load_models
from reelmood.sources.tables import read_table
from reelmood.sources.upserts import UpsertTable
from reelmood.streaming import reviews, submissions
from reelmood.streaming.runner import STATE_SETTINGS, StreamTarget, read_input_stream
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


def run_with_restart(
    spark, folder, odd_dir, table_name, job, *dependencies, order=None
):
    """Run the job on the first 50 rows, delete its commit log to simulate a crash, then add the rest and restart."""
    rows = pq.read_table(Path(odd_dir, f"{table_name}.parquet"))
    rows = rows.sort_by(order) if order else rows
    input_dir = folder / "inbox"
    target = StreamTarget(str(folder / "output"))
    input_dir.mkdir()

    pq.write_table(rows[:50], input_dir / "first.parquet")
    job(read_input_stream(spark, str(input_dir), table_name, 1), target, *dependencies)
    for commit in list(Path(target.folder).glob("*checkpoint/commits/*")):
        commit.unlink()
    pq.write_table(rows[50:], input_dir / "second.parquet")
    return job(
        read_input_stream(spark, str(input_dir), table_name, 1), target, *dependencies
    )


@pytest.fixture(scope="module")
def analyses(spark, odd_dir, analyzer):
    valid_df = filter_non_blank(read_table(spark, odd_dir, "submissions")).distinct()
    return analyzer.analyze(valid_df).toArrow().to_pylist()


def test_each_submission_is_analyzed_or_rejected_exactly_once(
    spark, tmp_path, odd_dir, analyzer
):
    result_df = run_with_restart(
        spark,
        tmp_path,
        odd_dir,
        "submissions",
        submissions.analyze_submission_stream,
        analyzer,
    )
    assert_matches_sql(result_df, scoring_sql.ANALYZE_SUBMISSIONS, odd_dir)
    statuses_df = spark.read.parquet(str(tmp_path / "output" / "table")).select(
        "submission_id", "status"
    )
    assert_matches_sql(
        statuses_df,
        f"SELECT submission_id, status FROM ({scoring_sql.VALIDATE_SUBMISSIONS})",
        odd_dir,
    )
    assert list((tmp_path / "output" / "checkpoint").rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_dictionary_join_fallback_produces_same_analyses(
    spark, tmp_path, odd_dir, word_lists
):
    join_analyzer = SentimentAnalyzer(
        replace(word_lists, max_broadcast_nouns=0),
        load_models(spark, odd_dir, DEFAULT_MODEL),
    )
    result_df = run_with_restart(
        spark,
        tmp_path,
        odd_dir,
        "submissions",
        submissions.analyze_submission_stream,
        join_analyzer,
    )
    assert_matches_sql(result_df, scoring_sql.ANALYZE_SUBMISSIONS, odd_dir)
    assert len(list((tmp_path / "output" / "prepared").glob("batch-*"))) == 2


@pytest.mark.parametrize(
    "job",
    [
        submissions.stream_film_sentiment_hourly,
        submissions.stream_session_verdicts,
        submissions.stream_top_words,
        reviews.stream_corpus_statistics,
        reviews.stream_naive_bayes_update,
    ],
)
def test_dictionary_join_fallback_matches_broadcast_results(
    spark, tmp_path, odd_dir, word_lists, job
):
    table_name = job.__module__.rpartition(".")[2]
    classifier = load_models(spark, odd_dir, DEFAULT_MODEL)
    read_table(spark, odd_dir, table_name).write.parquet(str(tmp_path / "inbox"))

    def run_job(lists):
        dependencies = {
            "analyzer": SentimentAnalyzer(lists, classifier),
            "word_lists": lists,
            "vocabulary": classifier.vocabulary,
        }
        target = StreamTarget(
            str(tmp_path / f"joined-{lists.needs_join}"), state_partitions=2
        )
        job_kwargs = {
            name: value
            for name, value in dependencies.items()
            if name in inspect.signature(job).parameters
        }
        return job(
            read_input_stream(spark, str(tmp_path / "inbox"), table_name),
            target,
            **job_kwargs,
        ).toArrow()

    assert_same_rows(
        run_job(replace(word_lists, max_broadcast_nouns=0)), run_job(word_lists)
    )


def test_upstream_query_failure_propagates_to_running_job(spark, tmp_path, odd_dir):
    read_table(spark, odd_dir, "reviews").write.parquet(str(tmp_path / "inbox"))
    stream_df = read_input_stream(spark, str(tmp_path / "inbox"), "reviews")

    def inject_failure(batch_df):
        return batch_df.where(raise_error("made-up failure").isNull())

    prepared_df, target = StreamTarget(str(tmp_path / "out"), "1 second").prepare(
        stream_df, inject_failure, needs_join=True
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        target.append(prepared_df, "label")
    assert not spark.streams.active


def test_existing_checkpoint_rejects_switch_to_join_fallback(spark, tmp_path):
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(ValueError, match="use a new folder"):
        StreamTarget(str(tmp_path)).prepare(
            spark.range(1), lambda df: df, needs_join=True
        )


def test_hourly_windows_count_early_and_late_events_once(
    spark, tmp_path, odd_dir, analyzer, analyses
):
    rows_by_film_hour = defaultdict(list)
    for row in analyses:
        if row["film_id"] and row["submitted_at"]:
            rows_by_film_hour[
                row["film_id"], row["submitted_at"].replace(minute=0)
            ].append(row)
    job = submissions.stream_film_sentiment_hourly
    result_df = run_with_restart(spark, tmp_path, odd_dir, "submissions", job, analyzer)
    assert collect_sorted_rows(result_df) == [
        (
            *key,
            len(rows),
            sum(row["prediction"] for row in rows),
            pytest.approx(mean(row["confidence"] for row in rows)),
        )
        for key, rows in sorted(rows_by_film_hour.items())
    ]


def get_latest_predictions(analyses):
    sorted_rows = sorted(
        analyses,
        key=lambda row: (
            row["submitted_at"] or row["received_at"],
            row["submission_id"],
        ),
    )
    latest_by_session = {
        row["session_id"]: row for row in sorted_rows if row["session_id"]
    }
    return [
        (session_id, row["submission_id"], row["prediction"], row["confidence"])
        for session_id, row in sorted(latest_by_session.items())
    ]


def test_late_event_does_not_overwrite_newer_session_prediction(
    spark, tmp_path, odd_dir, analyzer, analyses
):
    job = submissions.stream_session_verdicts
    newest_first = [("submitted_at", "descending")]
    result_df = run_with_restart(
        spark, tmp_path, odd_dir, "submissions", job, analyzer, order=newest_first
    )
    assert collect_sorted_rows(result_df) == get_latest_predictions(analyses)


def test_batch_is_replayed_after_failed_upsert(
    spark, tmp_path, odd_dir, analyzer, analyses, monkeypatch
):
    read_table(spark, odd_dir, "submissions").write.parquet(str(tmp_path / "inbox"))
    stream_df = read_input_stream(spark, str(tmp_path / "inbox"), "submissions")
    target = StreamTarget(str(tmp_path / "out"))

    def update_state_then_fail(_table, batch_df):
        batch_df.count()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", update_state_then_fail)
        submissions.stream_session_verdicts(stream_df, target, analyzer)
    assert collect_sorted_rows(
        submissions.stream_session_verdicts(stream_df, target, analyzer)
    ) == get_latest_predictions(analyses)


def test_word_can_enter_top_k_in_later_batch(
    spark, tmp_path, odd_dir, analyzer, analyses, monkeypatch
):
    monkeypatch.setattr(submissions, "CLOUD_WORDS", 8)
    expected = []
    for sentiment in ("negative", "positive"):
        counts = Counter(
            sorted(
                token
                for row in analyses
                if row["sentiment"] == sentiment
                for token in row["tokens"]
            )
        )
        top_words = counts.most_common(8)
        expected += [
            (sentiment, rank, word, count, count / top_words[0][1])
            for rank, (word, count) in enumerate(top_words, 1)
        ]
    result_df = run_with_restart(
        spark, tmp_path, odd_dir, "submissions", submissions.stream_top_words, analyzer
    )
    assert collect_sorted_rows(result_df) == expected


def test_corpus_statistics(spark, tmp_path, odd_dir, word_lists):
    result_df = run_with_restart(
        spark,
        tmp_path,
        odd_dir,
        "reviews",
        reviews.stream_corpus_statistics,
        word_lists,
    )
    assert_same_rows(
        result_df.toArrow(),
        compute_corpus_stats(
            with_text_lengths(inputs.read_tokenized_reviews(spark, odd_dir))
        ).toArrow(),
    )


@pytest.mark.parametrize("word_tables", ["broadcast", "joined"])
def test_model_accuracy(spark, tmp_path, odd_dir, word_lists, word_tables):
    models = load_models(spark, odd_dir)
    if word_tables == "joined":
        vectors = WordVectors(
            read_table(spark, odd_dir, "saved_word_vectors"), max_broadcast_values=0
        )
        models = replace(models, features=[models.vocabulary, vectors])
        word_lists = replace(word_lists, max_broadcast_nouns=0)
    result_df = run_with_restart(
        spark,
        tmp_path,
        odd_dir,
        "reviews",
        reviews.stream_model_accuracy,
        word_lists,
        models,
    )
    columns = "model, tn, fp, fn, tp, (tn + tp) / (tn + fp + fn + tp) AS accuracy"
    assert_matches_sql(
        result_df,
        f"SELECT {columns} FROM ({evaluation_sql.EVALUATE_SAVED_MODELS})",
        odd_dir,
    )


def test_incremental_scoring_is_resumable_and_idempotent(
    spark, tmp_path, odd_dir, analyzer, monkeypatch
):
    store_path = f"{tmp_path}/scored"
    partial_df = read_table(spark, odd_dir, "submissions").where(
        col("submission_id") < 45
    )
    increments.score_week(partial_df, date(2025, 2, 24), analyzer, store_path)

    def raise_interrupted(_results_df):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(increments, "_sum_by_day", raise_interrupted)
        increments.score_in_increments(spark, odd_dir, tmp_path)

    totals_df = increments.score_in_increments(spark, odd_dir, tmp_path)
    assert_matches_sql(totals_df, increments_sql.SCORE_IN_INCREMENTS, odd_dir)
    files_before_rerun = sorted(tmp_path.rglob("*"))
    assert collect_sorted_rows(
        increments.score_in_increments(spark, odd_dir, tmp_path)
    ) == collect_sorted_rows(totals_df)
    assert sorted(tmp_path.rglob("*")) == files_before_rerun
    stored_df = increments.read_stored_results(spark, store_path).drop(
        "submitted_day", "received_day"
    )
    assert_matches_sql(stored_df, scoring_sql.ANALYZE_SUBMISSIONS, odd_dir)
