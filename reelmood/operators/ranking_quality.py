"""Threshold-independent ranking metrics: ROC AUC and average precision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, floor, try_divide

from reelmood.functions.labels import NEGATIVE, POSITIVE
from reelmood.sources.scratch import materialize

SCORE_DECIMALS = 9
# Roughly the square root of the number of possible scores, which balances buckets per model and scores per bucket.
NUM_SCORE_BUCKETS = 1 << 15


def compute_ranking_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute class counts, ``roc_auc`` and ``average_precision`` per ``model`` from ``label`` and ``probability``.

    Probabilities are rounded to nine decimals, with no further approximation. ``roc_auc`` is the fraction of
    positive-negative review pairs ranked correctly, with ties counting half; it is null if either class is absent.
    ``average_precision`` is the precision at each positive review's score (inclusive), averaged over the positive
    reviews; it is null if there are none.
    """
    label = col("label")
    counts_df = scored_df.groupBy(
        "model", F.round("probability", SCORE_DECIMALS).alias("score")
    ).agg(
        count_if(label == POSITIVE).alias("positives"),
        count_if(label == NEGATIVE).alias("negatives"),
    )
    positives = col("positives")
    negatives = col("negatives")
    tp = col("positives_so_far")
    fp = col("negatives_so_far")
    # Count pairs as doubles, since a few billion reviews would overflow a long.
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    precision_sum = F.sum(positives * try_divide(tp, tp + fp))
    curve_df = _with_running_totals(
        materialize(counts_df, "score-counts"), "positives", "negatives"
    )
    return curve_df.groupBy("model").agg(
        F.sum(positives).alias("positive_count"),
        F.sum(negatives).alias("negative_count"),
        try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
        try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
    )


def _with_running_totals(counts_df: DataFrame, *count_cols: str) -> DataFrame:
    """Add ``<name>_so_far`` for each of ``count_cols``: the model's cumulative sum at this ``score`` and above.

    Sums are computed within score buckets and then across them, which limits each window partition to about
    ``NUM_SCORE_BUCKETS`` rows.
    """
    bucketed_df = counts_df.withColumn("band", floor(col("score") * NUM_SCORE_BUCKETS))
    model_window = Window.partitionBy("model").orderBy(desc("band"))
    bucket_totals_df = bucketed_df.groupBy("model", "band").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    bucket_offsets = (
        (F.sum(name).over(model_window) - col(name)).alias(f"{name}_above")
        for name in count_cols
    )
    bucket_window = Window.partitionBy("model", "band").orderBy(desc("score"))
    return bucketed_df.join(
        bucket_totals_df.select("model", "band", *bucket_offsets), ["model", "band"]
    ).withColumns(
        {
            f"{name}_so_far": col(f"{name}_above") + F.sum(name).over(bucket_window)
            for name in count_cols
        }
    )
