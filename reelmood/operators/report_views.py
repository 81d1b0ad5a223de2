"""Parse stored evaluation and profile reports and transform them into dashboard tables.

Every view except the leaderboard is derived from a single row per run and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    avg,
    col,
    concat,
    count,
    count_if,
    format_number,
    from_json,
    get,
    greatest,
    inline,
    lit,
    map_entries,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from reelmood.functions.labels import (
    CLASS_NAMES,
    DEFAULT_MODEL,
    NAIVE_BAYES,
    TFIDF,
    format_model_name,
    slugify_model_name,
    format_score,
    shorten_model_name,
)
from reelmood.operators.frames import explode_structs
from reelmood.operators.metrics import (
    CONFUSION_CELLS,
    REPORT_ROWS,
    METRIC_COLUMNS,
    ReportRow,
    report_rows_to_array,
    total_count,
    with_weighted_metrics,
)
from reelmood.operators.profile import (
    CLASS_COUNT_COLUMNS,
    MEAN_LENGTH_COLUMNS,
    WORD_SECTIONS,
)

OK, BROKEN, MISSING = "ok", "broken", "missing"

# Schemas of the evaluation and profile reports.
CLASS_SCORE_KEYS = ("precision", "recall", "f1-score", "support")
CLASS_SCORES_SCHEMA = (
    f"struct<{', '.join(f'`{key}`: double' for key in CLASS_SCORE_KEYS)}>"
)
EVALUATION_SCHEMA = f"""map<string, struct<
    accuracy: double, precision: double, recall: double, f1_score: double,
    confusion_matrix: array<array<bigint>>,
    classification_report: struct<
        `0`: {CLASS_SCORES_SCHEMA}, `1`: {CLASS_SCORES_SCHEMA}, accuracy: double,
        `macro avg`: {CLASS_SCORES_SCHEMA}, `weighted avg`: {CLASS_SCORES_SCHEMA}
    >
>>"""
PROFILE_SCHEMA = ", ".join(
    [f"{name} bigint" for name in CLASS_COUNT_COLUMNS]
    + [f"{name} double" for name in MEAN_LENGTH_COLUMNS]
    + [f"{name} map<string, bigint>" for name in WORD_SECTIONS]
)

# (report key, comparison chart title, metrics table column) for each metric.
METRICS = (
    ("accuracy", "Accuracy", "accuracy_text"),
    ("precision", "Precision", "precision_text"),
    ("recall", "Recall", "recall_text"),
    ("f1_score", "F1-Score", "f1_text"),
)
CONFUSION_MATRIX_MODELS = (DEFAULT_MODEL, format_model_name(TFIDF, NAIVE_BAYES))
NUM_CHART_WORDS = 20

# Valid rounding modes can differ by one in the fourth decimal place on an exact tie.
ROUNDING_TOLERANCE = 0.00015


def get_report_status(report: Column) -> Column:
    """Return ``ok`` if the text is exactly one complete JSON object, ``missing`` if null, else ``broken``.

    Spark's parser returns partial results for truncated JSON and ignores anything after the first value.
    To detect both, the text is parsed as the first element of an array and must be followed directly by a sentinel.
    """
    wrapped_json = concat(lit("["), report, lit(', {"end of report": true}]'))
    elements = from_json(
        wrapped_json,
        "array<struct<`end of report`: boolean>>",
        {"allowSingleQuotes": "false"},
    )
    expected = array(
        *(
            struct(lit(flag).cast("boolean").alias("end of report"))
            for flag in (None, True)
        )
    )
    return (
        when(report.isNull(), MISSING).when(elements == expected, OK).otherwise(BROKEN)
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """Return each run's report statuses, ``models`` in file order and ``profile``; unusable reports parse to null."""
    with_status = reports.withColumns(
        {
            f"{kind}_status": get_report_status(col(f"{kind}_json"))
            for kind in ("evaluation", "profile")
        }
    )
    models = transform(
        map_entries(from_json("evaluation_json", EVALUATION_SCHEMA)),
        lambda entry, i: struct(
            entry.key.alias("model"),
            (i + 1).alias("model_order"),
            entry.value.alias("scores"),
        ),
    )
    return with_status.select(
        "run_id",
        "evaluation_status",
        "profile_status",
        when(col("evaluation_status") == OK, models).alias("models"),
        when(
            col("profile_status") == OK, from_json("profile_json", PROFILE_SCHEMA)
        ).alias("profile"),
    )


def run_overview(parsed: DataFrame) -> DataFrame:
    """Return each run's report statuses, model count, and whether both reports can be charted."""
    both_ok = (col("evaluation_status") == OK) & (col("profile_status") == OK)
    return parsed.select(
        "run_id",
        "evaluation_status",
        "profile_status",
        array_size("models").alias("model_count"),
        both_ok.alias("charts_ready"),
    )


def unusable_reports(parsed: DataFrame) -> DataFrame:
    """Return one row per missing or malformed report."""
    statuses = [col(f"{kind}_status").alias(kind) for kind in ("evaluation", "profile")]
    return parsed.unpivot("run_id", statuses, "report", "status").where(
        col("status") != OK
    )


def metrics_table(parsed: DataFrame) -> DataFrame:
    """Return one row per run and model, with the model's slug and its scores formatted as text."""
    scores = (
        format_score(col("scores")[key]).alias(column) for key, _, column in METRICS
    )
    return _explode_models(parsed).select(
        "run_id",
        "model",
        "model_order",
        slugify_model_name(col("model")).alias("slug"),
        *scores,
    )


def metrics_long(parsed: DataFrame) -> DataFrame:
    """Unpivot the scores to one row per run, model and metric."""
    scores = [col("scores")[key].alias(title) for key, title, _ in METRICS]
    by_metric = (
        _explode_models(parsed)
        .select("run_id", "model", *scores)
        .unpivot(["run_id", "model"], None, "metric", "score")
    )
    return by_metric.select(
        "run_id",
        "model",
        "metric",
        shorten_model_name(col("model")).alias("short_name"),
        "score",
    )


def best_model(parsed: DataFrame) -> DataFrame:
    """Return the model with the highest F1 in each run, breaking ties by file order."""
    return _select_best_models(parsed).select(
        "run_id", col("model").alias("best_model"), "scores.f1_score", "scores.accuracy"
    )


def best_class_scores(parsed: DataFrame) -> DataFrame:
    """Return the five classification report rows for each run's best model."""
    report = col("scores.classification_report")

    def extract_row(name: str) -> ReportRow:
        if name == "accuracy":
            return ReportRow(
                report[name],
                report[name],
                report[name],
                extract_row("weighted avg").support,
            )
        *scores, support = (report[name][key] for key in CLASS_SCORE_KEYS)
        return ReportRow(*scores, support.try_cast("bigint"))

    report_rows = report_rows_to_array(
        {name: extract_row(name) for name in REPORT_ROWS}
    )
    exploded = _select_best_models(parsed).select(
        "run_id", "model", inline(report_rows)
    )
    return exploded.select("run_id", "row_name", "model", *ReportRow._fields)


def confusion_matrices(
    parsed: DataFrame, models: tuple[str, ...] = CONFUSION_MATRIX_MODELS
) -> DataFrame:
    """Return the stored confusion matrices of the given models, one row per actual class."""
    matrix = col("scores.confusion_matrix")
    matrix_rows = (
        struct(
            lit(actual.capitalize()).alias("actual"),
            *(
                get(get(matrix, row), column).alias(f"predicted_{name}")
                for column, name in CLASS_NAMES.items()
            ),
        )
        for row, actual in CLASS_NAMES.items()
    )
    selected_models = _explode_models(parsed).where(
        col("model").isin(*models) & matrix.isNotNull()
    )
    return selected_models.select("run_id", "model", inline(array(*matrix_rows)))


def corpus_summary(parsed: DataFrame) -> DataFrame:
    """Return the class counts and mean lengths from each valid profile."""
    return explode_structs(parsed, array("profile"), "run_id").select(
        "run_id", *CLASS_COUNT_COLUMNS, *MEAN_LENGTH_COLUMNS
    )


def word_views(parsed: DataFrame) -> DataFrame:
    """Return the words for the class word clouds and overall chart, in file order, with max-normalized weights."""
    profile = col("profile")
    scopes = {
        "positive": map_entries(profile.top_positive_words),
        "negative": map_entries(profile.top_negative_words),
        "all": F.slice(map_entries(profile.top_all_words), 1, NUM_CHART_WORDS),
    }
    word_lists = array(
        *(
            struct(lit(scope).alias("scope"), words.alias("words"))
            for scope, words in scopes.items()
        )
    )
    return (
        parsed.select("run_id", inline(word_lists))
        .withColumn("largest", array_max("words.value"))
        .select(
            "run_id", "scope", "largest", posexplode("words").alias("position", "entry")
        )
        .select(
            "run_id",
            "scope",
            (col("position") + 1).alias("rank"),
            col("entry.key").alias("word"),
            col("entry.value").alias("occurrences"),
            try_divide("entry.value", "largest").alias("weight"),
        )
    )


def build_class_chart(parsed: DataFrame) -> DataFrame:
    """Return each valid profile's review count per class, as a number and as text with thousands separators."""
    count_cols = [
        col(f"{name}_reviews").alias(name.capitalize()) for name in CLASS_NAMES.values()
    ]
    counts = corpus_summary(parsed).unpivot(
        "run_id", count_cols, "sentiment", "review_count"
    )
    return counts.withColumn("count_text", format_number("review_count", 0))


def audit_scores(parsed: DataFrame) -> DataFrame:
    """Recompute the metrics from each confusion matrix and return the largest difference from the stored scores."""
    matrix = col("scores.confusion_matrix")
    cells = {
        cell: get(get(matrix, label), prediction)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    }
    recomputed = with_weighted_metrics(
        _explode_models(parsed).where(matrix.isNotNull()).withColumns(cells)
    )
    max_diff = greatest(
        *(
            F.abs(col("scores")[key] - col(metric))
            for (key, _, _), metric in zip(METRICS, METRIC_COLUMNS)
        )
    )
    audited = recomputed.select(
        "run_id",
        "model",
        total_count().alias("test_rows"),
        max_diff.alias("largest_gap"),
    )
    return audited.withColumn("consistent", col("largest_gap") < ROUNDING_TOLERANCE)


def build_leaderboard(parsed: DataFrame) -> DataFrame:
    """Return each model's run count, win count and min, mean and max F1, ignoring runs where its F1 is null."""
    f1_score = col("scores.f1_score")
    model_runs = explode_structs(
        parsed.withColumn("winner", _best_model_position()), col("models"), "winner"
    )
    return (
        model_runs.where(f1_score.isNotNull())
        .groupBy("model")
        .agg(
            count("*").alias("run_count"),
            count_if(col("model_order") == col("winner")).alias("wins"),
            F.min(f1_score).alias("lowest_f1"),
            avg(f1_score).alias("mean_f1"),
            F.max(f1_score).alias("highest_f1"),
        )
    )


def _explode_models(parsed: DataFrame) -> DataFrame:
    return explode_structs(parsed, col("models"), "run_id")


def _select_best_models(parsed: DataFrame) -> DataFrame:
    return explode_structs(
        parsed, F.slice("models", _best_model_position(), 1), "run_id"
    )


def _best_model_position() -> Column:
    f1_scores = col("models.scores.f1_score")
    return array_position(f1_scores, array_max(f1_scores)).cast("int")
