"""Classification metrics, derived from four confusion counts per model computed in a single aggregation."""

from collections.abc import Sequence
from itertools import combinations, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reelmood.functions.labels import NEGATIVE, POSITIVE
from reelmood.functions.scores import safe_divide, round_score
from reelmood.operators.ranking import with_row_position

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {
    "tn": (NEGATIVE, NEGATIVE),
    "fp": (NEGATIVE, POSITIVE),
    "fn": (POSITIVE, NEGATIVE),
    "tp": (POSITIVE, POSITIVE),
}
METRIC_COLUMNS = ("accuracy", "weighted_precision", "weighted_recall", "f1_score")
MODEL_KEYS = ("model", "model_order")
REPORT_ROWS = ("0", "1", "accuracy", "macro avg", "weighted avg")

# Chi-squared critical value for one degree of freedom at the 5% significance level.
CHI_SQUARED_95 = 3.841


class ReportRow(NamedTuple):
    """One row of a classification report."""

    precision_score: Column
    recall_score: Column
    f1_score: Column
    support: Column


def compute_confusion_counts(
    scored_df: DataFrame, *keys: str, weight: Column | int = 1
) -> DataFrame:
    """Count the ``CONFUSION_CELLS`` by ``keys`` from ``label`` and ``prediction``, weighting rows by ``weight``."""

    def count_outcome(label: int, prediction: int) -> Column:
        return F.sum(
            when(
                (col("label") == label) & (col("prediction") == prediction), weight
            ).otherwise(0)
        )

    return scored_df.groupBy(*keys).agg(
        *(
            count_outcome(*outcome).alias(cell)
            for cell, outcome in CONFUSION_CELLS.items()
        )
    )


def fill_missing_counts(counts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a row of zeros for each key in ``keys_df`` that is missing from ``counts_df``."""
    padded_df = counts_df.unionByName(
        keys_df.withColumns(dict.fromkeys(CONFUSION_CELLS, lit(0)))
    )
    return padded_df.groupBy(keys_df.columns).agg(
        *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
    )


def confusion_matrix(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot each row of confusion counts into four rows of ``label``, ``prediction`` and ``review_count``."""
    cells = (
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(cell).alias("review_count"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    return counts_df.select(*keys, inline(array(*cells)))


def total_count() -> Column:
    return sum(map(col, CONFUSION_CELLS))


def correct_count() -> Column:
    return col("tn") + col("tp")


def accuracy() -> Column:
    return safe_divide(correct_count(), total_count())


def build_report_rows() -> dict[str, ReportRow]:
    """Build the unrounded ``REPORT_ROWS`` as expressions over the ``CONFUSION_CELLS``. Undefined ratios are 0."""
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    negative = _build_class_row(tn, false_alarms=fn, misses=fp)
    positive = _build_class_row(tp, false_alarms=fp, misses=fn)
    total = total_count()
    metric_pairs = list(zip(negative[:3], positive[:3]))
    macro = ((neg + pos) / 2 for neg, pos in metric_pairs)
    weighted = (
        safe_divide(neg * negative.support + pos * positive.support, total)
        for neg, pos in metric_pairs
    )
    overall = ReportRow(accuracy(), accuracy(), accuracy(), total)
    return dict(
        zip(
            REPORT_ROWS,
            (
                negative,
                positive,
                overall,
                ReportRow(*macro, total),
                ReportRow(*weighted, total),
            ),
        )
    )


def report_rows_to_array(rows: dict[str, ReportRow]) -> Column:
    """Convert a classification report to an array of structs with ``row_name`` and the ``ReportRow`` fields."""
    row_structs = (
        struct(
            lit(name).alias("row_name"),
            *(value.alias(field) for field, value in row._asdict().items()),
        )
        for name, row in rows.items()
    )
    return array(*row_structs)


def build_classification_report(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Build a five-row classification report for each row of confusion counts."""
    return counts_df.select(*keys, inline(report_rows_to_array(build_report_rows())))


def with_weighted_metrics(counts_df: DataFrame) -> DataFrame:
    """Add the support-weighted ``METRIC_COLUMNS``, rounded to four decimals. Weighted recall equals accuracy."""
    weighted = build_report_rows()["weighted avg"]
    metrics = (accuracy(), weighted.precision_score, accuracy(), weighted.f1_score)
    return counts_df.withColumns(dict(zip(METRIC_COLUMNS, map(round_score, metrics))))


def flag_best_model(metrics_df: DataFrame) -> DataFrame:
    """Given one row per model, flag the highest ``f1_score`` as ``is_best``, breaking ties by lowest ``model_order``."""
    ranked_df = with_row_position(metrics_df, -col("f1_score"), col("model_order"))
    return ranked_df.withColumn("is_best", col("position") == 0).drop("position")


def count_pairwise_outcomes(
    df: DataFrame, flags: dict[str, Column], outcomes: Sequence[str]
) -> DataFrame:
    """Return one row of contingency counts per model pair, from a single aggregation over one flag per model.

    ``outcomes`` names the four counts, in order: both flags true, neither, only the first and only the second.
    """

    def count_pair(model_a: str, model_b: str) -> Column:
        a, b = flags[model_a], flags[model_b]
        return struct(
            lit(model_a), lit(model_b), *map(count_if, (a & b, ~(a | b), a > b, a < b))
        )

    fields = ", ".join(
        [
            "model_a: string",
            "model_b: string",
            *(f"{outcome}: bigint" for outcome in outcomes),
        ]
    )
    pair_counts = array(*starmap(count_pair, combinations(flags, 2))).cast(
        f"array<struct<{fields}>>"
    )
    return df.agg(pair_counts.alias("tallies")).select(inline("tallies"))


def agreement(df: DataFrame, predictions: dict[str, Column]) -> DataFrame:
    """Compute the prediction agreement rate for each pair of models. The rate is null for empty input."""
    outcomes = ("both_positive", "both_negative", "only_a_positive", "only_b_positive")
    pairs_df = count_pairwise_outcomes(
        df,
        {name: prediction == POSITIVE for name, prediction in predictions.items()},
        outcomes,
    )
    agreement_count = col("both_positive") + col("both_negative")
    return pairs_df.withColumn(
        "agreement", try_divide(agreement_count, sum(map(col, outcomes)))
    )


def run_mcnemar_test(df: DataFrame, predictions: dict[str, Column]) -> DataFrame:
    """Test whether each pair of models differs in accuracy, using McNemar's test with continuity correction."""
    is_correct = {
        name: prediction == col("label") for name, prediction in predictions.items()
    }
    pairs_df = count_pairwise_outcomes(
        df,
        is_correct,
        ("both_correct", "both_wrong", "only_a_correct", "only_b_correct"),
    )
    only_a = col("only_a_correct")
    only_b = col("only_b_correct")
    statistic = safe_divide(
        greatest(F.abs(only_a - only_b) - 1, lit(0)) ** 2, only_a + only_b
    )
    return pairs_df.withColumns(
        {"chi_squared": statistic, "significant": statistic > CHI_SQUARED_95}
    )


def compute_confusion_by_threshold(scored_df: DataFrame, step: int) -> DataFrame:
    """Count each model's ``CONFUSION_CELLS`` at every ``threshold`` that is a multiple of ``step`` percent.

    A review is predicted positive if its probability is above the threshold.
    """
    bucket_upper_bound = (ceil(col("probability") * (100 / step)) * step).alias(
        "band_to"
    )
    bucket_counts_df = scored_df.groupBy("model", "label", bucket_upper_bound).count()
    predictions_df = bucket_counts_df.withColumn(
        "threshold", explode(lit(list(range(step, 100, step))))
    ).withColumn("prediction", (col("band_to") > col("threshold")).cast("int"))
    return compute_confusion_counts(
        predictions_df, "model", "threshold", weight=col("count")
    )


def _build_class_row(tp: Column, false_alarms: Column, misses: Column) -> ReportRow:
    predicted = tp + false_alarms
    support = tp + misses
    return ReportRow(
        safe_divide(tp, predicted),
        safe_divide(tp, support),
        safe_divide(2 * tp, predicted + support),
        support,
    )
