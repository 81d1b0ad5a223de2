"""Tests for confusion matrix metrics, rankings and evaluation reports."""

import pytest
from pyspark.sql.functions import col

from reelmood.operators.metrics import (
    build_classification_report,
    flag_best_model,
    with_weighted_metrics,
)
from reelmood.operators.ranking import top_k_per_group
from reelmood.sources.json_reports import BEST_MODEL, EVALUATION, write_evaluation
from tests.support import read_json, collect_sorted_rows

COUNTS_SCHEMA = (
    "model string, model_order int, tn bigint, fp bigint, fn bigint, tp bigint"
)

# (tn, fp, fn, tp) paired with the expected (accuracy, weighted precision, weighted F1).
KNOWN_SCORES = [
    ((4289, 711, 587, 4413), (0.8702, 0.8704, 0.8702)),
    ((4420, 580, 473, 4527), (0.8947, 0.8949, 0.8947)),
    ((4446, 554, 504, 4496), (0.8942, 0.8942, 0.8942)),
    ((4169, 831, 650, 4350), (0.8519, 0.8524, 0.8519)),
    ((4369, 631, 544, 4456), (0.8825, 0.8826, 0.8825)),
    ((4390, 610, 544, 4456), (0.8846, 0.8847, 0.8846)),
    ((4135, 865, 686, 4314), (0.8449, 0.8453, 0.8449)),
    ((68, 2, 6, 4), (0.9, 0.8874, 0.8889)),
    ((0, 12, 0, 68), (0.85, 0.7225, 0.7811)),
    ((0, 0, 0, 0), (0.0, 0.0, 0.0)),
]


def ranked(spark, *confusion_counts):
    rows = [
        (f"model {order}", order, *counts)
        for order, counts in enumerate(confusion_counts, 1)
    ]
    return flag_best_model(
        with_weighted_metrics(spark.createDataFrame(rows[::-1], COUNTS_SCHEMA))
    )


def test_weighted_metrics(spark):
    metrics = (
        ranked(spark, *(counts for counts, _ in KNOWN_SCORES))
        .orderBy("model_order")
        .collect()
    )
    actual = [(row.accuracy, row.weighted_precision, row.f1_score) for row in metrics]
    assert actual == [expected for _, expected in KNOWN_SCORES]
    assert all(row.weighted_recall == row.accuracy for row in metrics)
    assert [row.model_order for row in metrics if row.is_best] == [2]


def test_metrics_round_half_to_even(spark):
    metrics = ranked(spark, (1, 31, 0, 0), (3, 29, 0, 0), (697, 103, 0, 0)).orderBy(
        "model_order"
    )
    assert [row.accuracy for row in metrics.collect()] == [0.0312, 0.0938, 0.8712]


def test_model_order_breaks_ties_after_rounding(spark):
    metrics = ranked(
        spark,
        (1, 9, 9, 1),
        (90_000, 10_000, 10_000, 90_000),
        (90_001, 9_999, 10_000, 90_000),
    )
    assert [row.model_order for row in metrics.where("is_best").collect()] == [2]


def test_macro_and_weighted_averages_differ_on_imbalanced_classes(spark):
    report = {
        row.row_name: row
        for row in build_classification_report(
            ranked(spark, (68, 2, 6, 4)).drop("f1_score")
        ).collect()
    }
    assert report["1"][1:] == pytest.approx((4 / 6, 0.4, 0.5, 10))
    assert report["macro avg"].f1_score == pytest.approx(0.722222, abs=1e-6)
    assert report["weighted avg"].f1_score == pytest.approx(0.888889, abs=1e-6)
    assert report["accuracy"][1:] == (0.9, 0.9, 0.9, 80)


def test_evaluation_reports(spark, tmp_path):
    write_evaluation(ranked(spark, *[(1, 1, 1, 1)] * 10, (3, 1, 0, 4)), tmp_path)
    evaluation = read_json(tmp_path, EVALUATION)
    assert list(evaluation) == [f"model {order}" for order in range(1, 12)]
    expected_metrics = {"precision": 0.5, "recall": 0.5, "f1-score": 0.5}
    assert evaluation["model 1"]["classification_report"] == {
        "0": expected_metrics | {"support": 2.0},
        "1": expected_metrics | {"support": 2.0},
        "accuracy": 0.5,
        "macro avg": expected_metrics | {"support": 4.0},
        "weighted avg": expected_metrics | {"support": 4.0},
    }
    assert list(evaluation["model 11"].values())[:5] == [
        0.875,
        0.9,
        0.875,
        0.873,
        [[3, 1], [0, 4]],
    ]
    assert read_json(tmp_path, BEST_MODEL) == {
        "best_model": "model 11",
        "f1_score": 0.873,
        "accuracy": 0.875,
    }


def test_top_k_breaks_ties_by_key_in_skewed_group(spark):
    df = spark.range(3000).select(
        (col("id") < 2).alias("rare"), "id", (col("id") % 1000).alias("score")
    )
    top_k_df = top_k_per_group(df, ["rare"], col("score"), "id", 4)
    assert collect_sorted_rows(top_k_df.select("rare", "rank", "id")) == [
        (False, 1, 999),
        (False, 2, 1999),
        (False, 3, 2999),
        (False, 4, 998),
        (True, 1, 1),
        (True, 2, 0),
    ]
