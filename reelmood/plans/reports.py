"""Jobs that build dashboard tables from the stored reports of previous training runs.

Reports are read from the ``run_reports`` table, or from the training runs' ``reports`` folder when passed as
``reports_dir``. A report that is missing or is not a single valid JSON object yields no rows and does not fail the job.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmood.operators import report_views as views
from reelmood.operators.concurrency import map_concurrently
from reelmood.sources.folders import new_version
from reelmood.sources.json_reports import read_run_reports
from reelmood.sources.scratch import materialize, resolve_output_folder
from reelmood.sources.tables import read_table, table_path

PUBLISHED_VIEWS = {
    "runs": views.run_overview,
    "unusable_reports": views.unusable_reports,
    "report_metrics_table": views.metrics_table,
    "report_metrics_long": views.metrics_long,
    "report_best_model": views.best_model,
    "report_best_class_scores": views.best_class_scores,
    "report_confusion_matrices": views.confusion_matrices,
    "report_corpus_summary": views.corpus_summary,
    "report_word_views": views.word_views,
}


def publish_report_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Validate each run's reports and atomically replace all dashboard tables in ``<output_dir>/views``."""
    parsed = materialize(_load_parsed_reports(spark, data_dir, reports_dir), "reports")
    with new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/views"
    ) as folder:
        map_concurrently(
            spark,
            lambda name: PUBLISHED_VIEWS[name](parsed).write.parquet(
                table_path(folder, name)
            ),
            PUBLISHED_VIEWS,
        )
    return spark.read.parquet(table_path(folder, "runs"))


def report_metrics_table(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Return each run's models with their file slugs and accuracy, precision, recall and F1, formatted for display."""
    return views.metrics_table(_load_parsed_reports(spark, data_dir, reports_dir))


def report_metrics_long(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Return one row per run, model and metric for the comparison chart."""
    return views.metrics_long(_load_parsed_reports(spark, data_dir, reports_dir))


def report_best_model(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Return the model with the highest F1 score in each run."""
    return views.best_model(_load_parsed_reports(spark, data_dir, reports_dir))


def report_best_class_scores(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Return the classification report of each run's best model as a flat table."""
    return views.best_class_scores(_load_parsed_reports(spark, data_dir, reports_dir))


def report_confusion_matrices(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Return each run's confusion matrices for the TF-IDF logistic regression and Naive Bayes models."""
    return views.confusion_matrices(_load_parsed_reports(spark, data_dir, reports_dir))


def report_corpus_summary(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Return class counts and mean review lengths from each run's profile, without scanning the corpus."""
    return views.corpus_summary(_load_parsed_reports(spark, data_dir, reports_dir))


def report_word_views(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Return each run's weighted word counts for the two per-class word clouds and the top 20 words chart."""
    return views.word_views(_load_parsed_reports(spark, data_dir, reports_dir))


def report_class_distribution(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Return each run's positive and negative review counts for the class distribution bar chart."""
    return views.build_class_chart(_load_parsed_reports(spark, data_dir, reports_dir))


def report_score_audit(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Reconcile each run's stored metrics with its confusion matrices to detect edited or mismatched reports."""
    return views.audit_scores(_load_parsed_reports(spark, data_dir, reports_dir))


def report_model_leaderboard(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Return how often each model ranked first, with its minimum, mean and maximum F1 across all runs."""
    return views.build_leaderboard(_load_parsed_reports(spark, data_dir, reports_dir))


def _load_parsed_reports(
    spark: SparkSession, data_dir: str, reports_dir: str | None
) -> DataFrame:
    reports = (
        read_run_reports(spark, reports_dir)
        if reports_dir
        else read_table(spark, data_dir, "run_reports")
    )
    return views.parse_reports(reports)
