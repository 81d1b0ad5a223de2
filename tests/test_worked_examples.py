"""Tests that check jobs against hand-calculated results on small synthetic tables."""

import json
from datetime import UTC, datetime
from math import log, sqrt

import pytest
from pytest import approx

from reelmood.plans import evaluation, preprocessing, profiling, reports
from tests.odd_tables import write_edge_case_tables
from tests.support import collect_sorted_rows

BAYES = "TF-IDF + Naive Bayes"
LOGISTIC = "TF-IDF + Logistic Regression"


def make_review_rows(*labelled_texts):
    return [
        (review_id, None, "train", text, label)
        for review_id, (text, label) in enumerate(labelled_texts)
    ]


def make_submission_row(submission_id, day, text):
    return submission_id, None, None, None, datetime(2025, 3, day, tzinfo=UTC), text


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write the example tables and return their directory.

    Logistic regression predicts a positive-class probability of 26.9% for 'dull', 88.1% for 'superb' and 67.0% for
    both words together. Naive Bayes predicts 11.9% for every text.
    """
    correct_metrics = {
        "accuracy": 0.75,
        "precision": 0.8333,
        "recall": 0.75,
        "f1_score": 0.7333,
    }
    correct_metrics["confusion_matrix"] = [[4, 0], [2, 2]]
    folder = tmp_path_factory.mktemp("worked")
    write_edge_case_tables(
        folder,
        reviews=make_review_rows(
            *[("superb", 1)] * 8,
            ("superb dull", 0),
            ("dull", 0),
            ("dull", 0),
            ("dull", 1)
        ),
        submissions=[
            make_submission_row(1, 2, "zany zany dull"),
            make_submission_row(2, 5, "zany plot"),
            make_submission_row(2, 5, "zany plot"),
        ],
        saved_terms=[("dull", 0, 1.0), ("superb", 1, 1.0)],
        saved_models=[
            (BAYES, 0, 1, "tfidf", -2.0, [0.0, 0.0], None, None),
            (LOGISTIC, 0, 2, "tfidf", 0.0, [-1.0, 2.0], None, None),
        ],
        run_reports=[
            (
                1,
                json.dumps(
                    {
                        BAYES: correct_metrics,
                        LOGISTIC: correct_metrics | {"f1_score": 0.9333},
                    }
                ),
                None,
            ),
            (
                2,
                json.dumps({BAYES: {"f1_score": 0.5}}),
                json.dumps({"positive_reviews": 25000, "negative_reviews": 7}),
            ),
        ],
    )
    return str(folder)


def test_decision_thresholds(spark, tables):
    threshold_metrics = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(evaluation.decision_thresholds(spark, tables))
    }
    assert len(threshold_metrics) == 2 * 19
    assert threshold_metrics[LOGISTIC, 25] == approx((0, 3, 0, 9, 9 / 12, 1, 9 / 12))
    assert (
        threshold_metrics[LOGISTIC, 30]
        == threshold_metrics[LOGISTIC, 65]
        == approx((2, 1, 1, 8, 8 / 9, 8 / 9, 10 / 12))
    )
    assert threshold_metrics[LOGISTIC, 70] == approx((3, 0, 1, 8, 1, 8 / 9, 11 / 12))
    assert (
        threshold_metrics[LOGISTIC, 90]
        == threshold_metrics[BAYES, 15]
        == approx((3, 0, 9, 0, 0, 0, 3 / 12))
    )


def test_model_significance(spark, tables):
    # McNemar's statistic is (|1 - 8| - 1) ** 2 / 9.
    assert collect_sorted_rows(evaluation.model_significance(spark, tables)) == [
        (BAYES, LOGISTIC, 2, 1, 1, 8, 4.0, True)
    ]


def test_influential_terms(spark, tables):
    assert collect_sorted_rows(evaluation.influential_terms(spark, tables)) == [
        ("negative", 1, "dull", -1.0, approx(-3 - sqrt(0.5)), 4, 0.25),
        ("positive", 1, "superb", 2.0, approx(16 + sqrt(2)), 9, approx(8 / 9)),
    ]


def test_report_class_distribution(spark, tables):
    expected = [(2, "Negative", 7, "7"), (2, "Positive", 25000, "25,000")]
    assert (
        collect_sorted_rows(reports.report_class_distribution(spark, tables))
        == expected
    )


def test_report_score_audit(spark, tables):
    expected = [(1, LOGISTIC, 8, approx(0.2), False), (1, BAYES, 8, approx(0), True)]
    assert collect_sorted_rows(reports.report_score_audit(spark, tables)) == expected


def test_report_model_leaderboard(spark, tables):
    assert collect_sorted_rows(reports.report_model_leaderboard(spark, tables)) == [
        (LOGISTIC, 1, 1, 0.9333, 0.9333, 0.9333),
        (BAYES, 2, 1, 0.5, approx(0.61665), 0.7333),
    ]


def test_cleaning_effects(spark, tmp_path):
    write_edge_case_tables(
        tmp_path,
        reviews=make_review_rows(
            ("<b>Fine</b> http://x film!", 1), ("a<br>b 12", 0), (None, 1)
        ),
    )
    assert collect_sorted_rows(preprocessing.cleaning_effects(spark, tmp_path)) == [
        ("letters_only", 2, 3, 2),
        ("squeeze_spaces", 2, 2, 1),
        ("strip_html", 2, 11, 7),
        ("strip_urls", 1, 8, 8),
    ]


def test_collocations_and_cloud_terms(spark, tmp_path):
    texts = ["special effects"] * 20 + ["plot"] * 30 + ["plots"] * 10
    write_edge_case_tables(
        tmp_path,
        reviews=make_review_rows(
            *((text, 1) for text in texts), ("dull film also", 0), ("dull", 0)
        ),
    )
    # Each word of the bigram accounts for a quarter of the class's 80 tokens, and the two always co-occur.
    expected_score = -2 * (20 * log(1 / 4) + 60 * log(3 / 4))
    assert collect_sorted_rows(profiling.class_collocations(spark, tmp_path)) == [
        (1, "special effects", 20, approx(expected_score))
    ]
    assert collect_sorted_rows(profiling.word_cloud_terms(spark, tmp_path)) == [
        (0, 1, "dull", 2, 1.0),
        (0, 2, "film", 1, 0.5),
        (1, 1, "plot", 40, 1.0),
        (1, 2, "special effects", 20, 0.5),
    ]
