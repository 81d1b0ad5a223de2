"""Incremental scoring of submissions in weekly batches, with stored results and daily totals.

Each run commits its new results and the updated totals atomically as one version of the store,
so they stay consistent and an interrupted run exposes no partial output.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from reelmood.functions.labels import POSITIVE
from reelmood.functions.times import to_utc_date, utc_day_start, utc_week_start
from reelmood.operators.explanation import ANALYSIS_COLUMNS, SentimentAnalyzer
from reelmood.operators.submissions import deduplicate_deliveries, filter_non_blank
from reelmood.plans.inputs import load_analyzer
from reelmood.sources.folders import (
    list_complete_versions,
    current_version,
    exists,
    new_version,
)
from reelmood.sources.scratch import resolve_output_folder
from reelmood.sources.tables import read_table

SUMS = ("submission_count", "positive_count", "late_count", "confidence_sum")
TOTALS_SCHEMA = "submitted_day date, submission_count bigint, positive_count bigint, late_count bigint, confidence_sum double"


def score_in_increments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score submissions not yet in ``<output_dir>/scored``, oldest week first, and return the daily totals."""
    analyzer = load_analyzer(spark, data_dir, model_dir)
    store = f"{resolve_output_folder(spark, output_dir)}/scored"
    submissions = read_table(spark, data_dir, "submissions")
    for (week_start,) in sorted(
        submissions.select(utc_week_start(col("received_at"))).distinct().collect()
    ):
        score_week(submissions, week_start, analyzer, store)
    return daily_totals(spark, store)


def score_week(
    submissions: DataFrame, week_start: date, analyzer: SentimentAnalyzer, store: str
) -> None:
    """Score and store the unprocessed submissions received in the week beginning on ``week_start`` (a Monday).

    Duplicate deliveries share their first arrival time, so deduplication only checks that week's stored IDs.
    """
    spark = submissions.sparkSession
    received = col("received_at")
    in_week = (received >= utc_day_start(week_start)) & (
        received < utc_day_start(week_start + timedelta(weeks=1))
    )
    pending = filter_non_blank(submissions.where(in_week))
    week_dir = f"results/{week_start.isoformat()}"
    paths = [
        f"{version_dir}/{week_dir}"
        for version_dir in list_complete_versions(spark, store)
    ]
    if paths := [path for path in paths if exists(spark, path)]:
        pending = pending.join(
            spark.read.schema("submission_id bigint").parquet(*paths),
            "submission_id",
            "left_anti",
        )
        if pending.isEmpty():
            return

    results = deduplicate_deliveries(
        analyzer.analyze(pending),
        to_utc_date(coalesce("submitted_at", received)).alias("submitted_day"),
        to_utc_date(received).alias("received_day"),
        *ANALYSIS_COLUMNS,
    )
    totals = _read_stored_totals(spark, store)
    with new_version(spark, store) as version_dir:
        results.write.parquet(f"{version_dir}/{week_dir}")
        deltas = _sum_by_day(
            spark.read.schema(results.schema).parquet(f"{version_dir}/{week_dir}")
        )
        updated = (
            totals.unionByName(deltas)
            .groupBy("submitted_day")
            .agg(*(F.sum(name).alias(name) for name in SUMS))
        )
        updated.write.parquet(f"{version_dir}/totals")


def read_stored_results(spark: SparkSession, store: str) -> DataFrame:
    """Read the results of all completed runs, one row per submission."""
    paths = (
        f"{version_dir}/results" for version_dir in list_complete_versions(spark, store)
    )
    return spark.read.parquet(*paths, recursiveFileLookup=True)


def daily_totals(spark: SparkSession, store: str) -> DataFrame:
    """Return the total, positive and late-arriving counts and the mean confidence per submission day."""
    mean_confidence = col("confidence_sum") / col("submission_count")
    return (
        _read_stored_totals(spark, store)
        .withColumn("mean_confidence", mean_confidence)
        .drop("confidence_sum")
    )


def _read_stored_totals(spark: SparkSession, store: str) -> DataFrame:
    version_dir = current_version(spark, store)
    if version_dir is None:
        return spark.createDataFrame([], TOTALS_SCHEMA).limit(0)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{version_dir}/totals")


def _sum_by_day(results: DataFrame) -> DataFrame:
    agg_exprs = (
        count("*"),
        count_if(col("prediction") == POSITIVE),
        count_if(col("received_day") > col("submitted_day")),
        F.sum("confidence"),
    )
    return results.groupBy("submitted_day").agg(
        *(expr.alias(name) for name, expr in zip(SUMS, agg_exprs))
    )
