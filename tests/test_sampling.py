"""Tests for train/test splits, fold assignment and sampling."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from reelmood.operators import sampling
from reelmood.operators.sampling import (
    assign_folds,
    sample_rows,
    stratified_sample,
    stratified_split,
    with_folds,
)
from reelmood.sources.tables import read_table
from tests.support import collect_sorted_rows


def make_reviews_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "review_id bigint, label int")


@pytest.mark.parametrize(
    ("negatives", "positives", "range_digits"),
    [(0, 2, 4), (3, 7, 4), (8, 1, 4), (333, 1502, 1)],
)
def test_split_and_folds_follow_hash_order(
    spark, monkeypatch, negatives, positives, range_digits
):
    monkeypatch.setattr(sampling, "RANGE_DIGITS", range_digits)
    labels = [0] * negatives + [1] * positives + [None, -1]
    test_ids, expected_folds = set(), {}
    for label in (0, 1):
        review_ids = [
            review_id
            for review_id, review_label in enumerate(labels)
            if review_label == label
        ]
        review_ids.sort(
            key=lambda review_id: hashlib.md5(f"42:{review_id}".encode()).hexdigest()
        )
        test_size = round(len(review_ids) / 5)
        test_ids |= set(review_ids[:test_size])
        expected_folds |= {
            review_id: index % 3
            for index, review_id in enumerate(review_ids[test_size:])
        }

    reviews = make_reviews_df(spark, labels).repartition(5)
    for split_df in (stratified_split(reviews), assign_folds(reviews)):
        assert {
            row.review_id for row in split_df.where("split = 'test'").collect()
        } == test_ids
    assignments = with_folds(reviews).collect()
    assert {row.review_id: row.fold for row in assignments} == dict.fromkeys(
        range(len(labels))
    ) | expected_folds
    assert {row.review_id for row in assignments if row.split == "train"} == set(
        expected_folds
    )


@pytest.mark.parametrize(
    ("negatives", "expected"), [(300, {0: 30, 1: 70}), (2, {0: 1, 1: 99})]
)
def test_stratified_sample_preserves_class_proportions_regardless_of_partitioning(
    spark, negatives, expected
):
    reviews = make_reviews_df(spark, [0] * negatives + [1] * (1000 - negatives))
    sampled = collect_sorted_rows(stratified_sample(reviews, 100, 1000))
    assert Counter(label for _, label in sampled) == expected
    assert sampled == collect_sorted_rows(
        stratified_sample(reviews.repartition(7), 100, 1000)
    )


def test_sample_is_fixed_size_uniform_and_independent_of_partitioning_and_split(spark):
    reviews = spark.range(50_000).select(
        col("id").alias("review_id"), lit(1).alias("label")
    )
    sampled = collect_sorted_rows(sample_rows(reviews))
    assert len(set(sampled)) == 500
    assert sampled == collect_sorted_rows(sample_rows(reviews.repartition(7)))
    assert all(
        70 <= count <= 130
        for count in Counter(review_id // 10_000 for review_id, _ in sampled).values()
    )
    holdout_count = (
        stratified_split(reviews)
        .where("split = 'test'")
        .join(sample_rows(reviews), "review_id")
        .count()
    )
    assert 70 <= holdout_count <= 130


def test_sample_returns_all_rows_of_small_table(spark):
    assert sample_rows(make_reviews_df(spark, [0, 1, None])).count() == 3
