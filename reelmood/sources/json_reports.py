"""Read and write a run's JSON reports: evaluation, best model and corpus profile.

Each report is a folder containing a single pretty-printed JSON object.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    lit,
    map_entries,
    map_from_entries,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from reelmood.operators.metrics import build_report_rows
from reelmood.operators.profile import (
    CLASS_COUNT_COLUMNS,
    MEAN_LENGTH_COLUMNS,
    WORD_SECTIONS,
)
from reelmood.operators.report_views import (
    CLASS_SCORE_KEYS,
    OK,
    PROFILE_SCHEMA,
    get_report_status,
)
from reelmood.sources.folders import (
    VERSION_PREFIX,
    list_complete_versions,
    exists,
    require_version,
)

EVALUATION = "evaluation.json"
BEST_MODEL = "best_model.json"
PROFILE = "profile.json"
SCORES_TABLE = "scores.parquet"


def write_evaluation(scores_df: DataFrame, folder: str) -> DataFrame:
    """Write ranked models as a table, an evaluation report and a best-model report; return the stored table."""
    scores_df.write.parquet(f"{folder}/{SCORES_TABLE}")
    stored_df = scores_df.sparkSession.read.schema(scores_df.schema).parquet(
        f"{folder}/{SCORES_TABLE}"
    )

    entry = struct(
        "model_order", struct("model", _model_report_struct()).alias("entry")
    )
    reports_by_model = map_from_entries(sort_array(collect_list("report"))["entry"])
    _write_report(
        stored_df.select(entry.alias("report")),
        reports_by_model,
        f"{folder}/{EVALUATION}",
    )

    best_model = struct(col("model").alias("best_model"), "f1_score", "accuracy")
    _write_report(stored_df.where("is_best"), best_model, f"{folder}/{BEST_MODEL}")
    return stored_df


def write_profile(profile_df: DataFrame, folder: str) -> None:
    """Write a single-row corpus profile as a JSON report."""
    _write_report(profile_df, struct(*profile_df.columns), f"{folder}/{PROFILE}")


def read_run_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the reports of all complete runs at ``path`` into the ``run_reports`` schema. Missing reports are null."""
    require_version(spark, path)
    run_folders = list(list_complete_versions(spark, path))
    files_df = spark.read.text(
        run_folders, wholetext=True, pathGlobFilter="*.txt", recursiveFileLookup=True
    )
    path_pattern = rf"/{VERSION_PREFIX}(\d+)/([^/]+)/[^/]+$"
    run_id, report_name = (
        regexp_extract("_metadata.file_path", path_pattern, group) for group in (1, 2)
    )
    return files_df.groupBy(run_id.cast("bigint").alias("run_id")).agg(
        F.max(when(report_name == EVALUATION, col("value"))).alias("evaluation_json"),
        F.max(when(report_name == PROFILE, col("value"))).alias("profile_json"),
    )


def read_class_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Read the total, positive and negative review counts from a profile. Raise if it is missing or incomplete."""
    path = f"{folder}/{PROFILE}"
    report = _parse_profile(spark, folder).first() if exists(spark, path) else None
    if (
        report is None
        or report.status != OK
        or any(report.profile[name] is None for name in CLASS_COUNT_COLUMNS)
    ):
        raise FileNotFoundError(
            f"{path} is missing or unfinished; run the job that writes it first"
        )
    return {name: report.profile[name] for name in CLASS_COUNT_COLUMNS}


def read_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stored profile in long format, with columns ``section``, ``name``, ``rank`` and ``value``."""
    profile = col("profile")

    def build_row(section: str, name: Column, rank: Column, value: Column) -> Column:
        row_schema = "struct<section: string, name: string, rank: int, value: double>"
        return struct(lit(section), name, rank, value).cast(row_schema)

    def build_word_rows(section: str) -> Column:
        entries = map_entries(profile[section])
        return transform(
            entries,
            lambda entry, index: build_row(section, entry.key, index + 1, entry.value),
        )

    summary = [
        build_row("summary", lit(name), lit(None), profile[name])
        for name in (*CLASS_COUNT_COLUMNS, *MEAN_LENGTH_COLUMNS)
    ]
    return _parse_profile(spark, folder).select(
        inline(concat(array(*summary), *map(build_word_rows, WORD_SECTIONS)))
    )


def _parse_profile(spark: SparkSession, folder: str) -> DataFrame:
    raw_df = spark.read.text(f"{folder}/{PROFILE}", wholetext=True)
    text = col("value")
    return raw_df.select(
        get_report_status(text).alias("status"),
        from_json(text, PROFILE_SCHEMA).alias("profile"),
    )


def _model_report_struct() -> Column:
    report_fields = (
        (
            row.f1_score.alias(name)
            if name == "accuracy"
            else struct(
                *(
                    value.cast("double").alias(key)
                    for key, value in zip(CLASS_SCORE_KEYS, row)
                )
            ).alias(name)
        )
        for name, row in build_report_rows().items()
    )
    return struct(
        "accuracy",
        col("weighted_precision").alias("precision"),
        col("weighted_recall").alias("recall"),
        "f1_score",
        array(array("tn", "fp"), array("fn", "tp")).alias("confusion_matrix"),
        struct(*report_fields).alias("classification_report"),
    )


def _write_report(df: DataFrame, content: Column, path: str) -> None:
    json_text = to_json(content, {"pretty": "true", "ignoreNullFields": "false"})
    df.select(json_text).coalesce(1).write.text(path)
