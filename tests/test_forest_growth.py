"""Tests for training random forest trees inside Spark tasks, using synthetic data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode
from reelmood.operators.forest import fit_random_forest
from reelmood.operators.sampling import assign_covering_samples
from reelmood.operators.training_set import TrainingSet


def test_bounded_samples_cover_all_reviews(spark):
    reviews = spark.range(103).select(
        col("id").alias("review_id"), (col("id") < 31).cast("int").alias("label")
    )
    assignments, num_samples = assign_covering_samples(
        reviews, {0: 72, 1: 31}, 20, 2, 200
    )
    assignments = assignments.join(reviews, "review_id").select(
        "review_id", "label", explode("samples").alias("sample")
    )
    assert assignments.select("review_id").distinct().count() == 103
    sample_counts = (
        assignments.groupBy("sample").agg(count("*"), F.sum("label")).collect()
    )
    assert sorted(map(tuple, sample_counts)) == [
        (sample_id, 19, 6) for sample_id in range(num_samples)
    ]


def test_spark_job_count_does_not_scale_with_tree_depth(spark):
    rng = np.random.default_rng(5)
    rows = [
        (review_id, review_id % 2, rng.random(4).tolist()) for review_id in range(600)
    ]
    train_df = spark.createDataFrame(
        rows, "review_id bigint, label int, w2v array<double>"
    )
    sc, job_counts = spark.sparkContext, {}
    for depth in (1, 30):
        sc.setLocalProperty("spark.jobGroup.id", f"depth-{depth}")
        fit_random_forest(TrainingSet(train_df, "w2v", 4, {0: 300, 1: 300}), 3, depth)
        job_counts[depth] = len(sc.statusTracker().getJobIdsForGroup(f"depth-{depth}"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[30] <= job_counts[1] + 2
