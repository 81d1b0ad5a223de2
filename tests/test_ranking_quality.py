"""Check ROC AUC and average precision against their definitions."""

import random
from statistics import mean

import pytest

from reelmood.operators.ranking_quality import compute_ranking_metrics
from reelmood.plans.evaluation import model_ranking_quality
from tests.odd_tables import write_edge_case_tables
from tests.support import collect_sorted_rows

SCHEMA = "model string, label int, probability double"


def test_ranking_metrics_match_known_values(spark):
    cases = {
        "all tied": [(1, 0.5), (0, 0.5), (0, 0.5000000001), (0, 0.4999999999)],
        "apart at nine decimals": [(1, 0.500000001), (0, 0.5)],
        "mixed": [(1, 1.0), (0, 0.8), (1, 0.4), (0, 0.4), (0, 0.0)],
        "no negative": [(1, 0.2), (1, 0.9)],
        "no positive": [(0, 0.2)],
    }
    scored_df = spark.createDataFrame(
        [(name, *row) for name, rows in cases.items() for row in rows], SCHEMA
    )
    assert collect_sorted_rows(compute_ranking_metrics(scored_df)) == [
        ("all tied", 1, 3, 0.5, 0.25),
        ("apart at nine decimals", 1, 1, 1.0, 1.0),
        ("mixed", 2, 3, 4.5 / 6, (1 + 2 / 4) / 2),
        ("no negative", 2, 0, None, 1.0),
        ("no positive", 0, 1, None, None),
    ]


def test_metrics_match_brute_force_within_and_across_score_buckets(spark):
    rng = random.Random(5)
    scores = [
        rng.choice(
            [0.5, round(rng.random(), 9), round(0.5 + rng.randint(-40, 40) / 1e6, 9)]
        )
        for _ in range(600)
    ]
    rows = [(int(rng.random() < score), score) for score in scores]
    positives, negatives = (
        [score for label, score in rows if label == target_label]
        for target_label in (1, 0)
    )
    roc_auc = mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    avg_precision = mean(
        mean(label for label, score in rows if score >= threshold)
        for threshold in positives
    )

    (actual,) = collect_sorted_rows(
        compute_ranking_metrics(
            spark.createDataFrame([("model", *row) for row in rows], SCHEMA)
        )
    )
    assert actual[1:] == pytest.approx(
        (len(positives), len(negatives), roc_auc, avg_precision), abs=1e-12
    )


def test_returns_one_row_per_model_without_labelled_reviews(spark, tmp_path):
    write_edge_case_tables(tmp_path, reviews=[])
    assert [
        row[1:]
        for row in collect_sorted_rows(model_ranking_quality(spark, str(tmp_path)))
    ] == [(0, 0, None, None)] * 5
