"""Jobs that evaluate the saved models on all labelled reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    length,
    lit,
    size,
    when,
)

from reelmood.functions.labels import DEFAULT_MODEL, label_to_sentiment
from reelmood.functions.scores import margin_to_prediction
from reelmood.operators.comparison import count_outcomes, evaluate
from reelmood.operators.frames import with_udf_barrier
from reelmood.operators.metrics import (
    CONFUSION_CELLS,
    accuracy,
    build_classification_report,
    compute_confusion_counts,
    confusion_matrix,
    compute_confusion_by_threshold,
    build_report_rows,
    run_mcnemar_test,
)
from reelmood.operators.ranking import top_k_per_group
from reelmood.operators.ranking_quality import compute_ranking_metrics
from reelmood.operators.scoring import ModelSet
from reelmood.plans.inputs import read_labelled_reviews, load_analyzer, tokenize_texts
from reelmood.sources.folders import new_version
from reelmood.sources.json_reports import write_evaluation
from reelmood.sources.model_store import load_models, read_coefficients
from reelmood.sources.scratch import resolve_output_folder

BAND_WIDTH = 5
MISTAKES_PER_CLASS = 100
TERMS_PER_DIRECTION = 50


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate every saved model, flag the best, and write the reports to ``<output_dir>/evaluation``."""
    model_set = load_models(spark, model_dir or data_dir)
    return publish_evaluation(
        model_set,
        tokenize_texts(read_labelled_reviews(spark, data_dir), data_dir),
        output_dir,
    )


def publish_evaluation(
    model_set: ModelSet, labelled_reviews: DataFrame, output_dir: str | None
) -> DataFrame:
    """Evaluate models on tokenized reviews, replace the stored reports and return the metrics."""
    spark = labelled_reviews.sparkSession
    with new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/evaluation"
    ) as version_dir:
        return write_evaluation(evaluate(model_set, labelled_reviews), version_dir)


def class_reports(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each saved model's precision, recall, F1 and support per class, and their averages."""
    model_set = load_models(spark, model_dir or data_dir)
    return build_classification_report(
        count_outcomes(
            model_set, tokenize_texts(read_labelled_reviews(spark, data_dir), data_dir)
        ),
        "model",
    )


def film_confusion_matrices(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute a confusion matrix per film, to find films whose reviews the default model misclassifies."""
    reviews = read_labelled_reviews(spark, data_dir).where(col("film_id").isNotNull())
    classified = load_analyzer(spark, data_dir, model_dir).classify(reviews)
    return confusion_matrix(compute_confusion_counts(classified, "film_id"), "film_id")


def confidence_reliability(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure each saved model's calibration: mean confidence versus accuracy, in bins of five percentage points."""
    model_set = load_models(spark, model_dir or data_dir)
    scored = model_set.score(
        tokenize_texts(read_labelled_reviews(spark, data_dir), data_dir), "label"
    )
    bin_start = least(
        floor(col("confidence") * (100 // BAND_WIDTH)) * BAND_WIDTH,
        lit(100 - BAND_WIDTH),
    )
    return scored.groupBy("model", bin_start.cast("int").alias("band_from")).agg(
        count("*").alias("review_count"),
        avg("confidence").alias("mean_confidence"),
        (count_if(col("prediction") == col("label")) / count("*")).alias("accuracy"),
    )


def confident_mistakes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the default model's 100 highest-confidence misclassifications per class, with their top terms."""
    analyzed = load_analyzer(spark, data_dir, model_dir).analyze(
        read_labelled_reviews(spark, data_dir)
    )
    misclassified = analyzed.where(col("prediction") != col("label"))
    ranked = top_k_per_group(
        misclassified,
        ["label"],
        F.round(F.abs("margin"), 6),
        "review_id",
        MISTAKES_PER_CLASS,
    )
    return ranked.select("label", "rank", "review_id", "confidence", "top_terms")


def accuracy_by_length(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each saved model's accuracy by review token count, binned by powers of two."""
    token_count = size("tokens")
    bin_start = when(token_count == 0, 0).otherwise(
        F.pow(2, length(F.bin(token_count)) - 1).cast("int")
    )
    reviews = with_udf_barrier(
        tokenize_texts(read_labelled_reviews(spark, data_dir), data_dir), "tokens"
    )
    model_set = load_models(spark, model_dir or data_dir)
    scored = model_set.score(
        reviews.withColumn("min_tokens", bin_start), "label", "min_tokens"
    )
    num_correct = count_if(col("prediction") == col("label"))
    return scored.groupBy("model", "min_tokens").agg(
        count("*").alias("review_count"),
        num_correct.alias("correct"),
        (num_correct / count("*")).alias("accuracy"),
    )


def decision_thresholds(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each saved model's precision-recall trade-off at positive-class thresholds from 5% to 95%."""
    model_set = load_models(spark, model_dir or data_dir)
    scored = model_set.score(
        tokenize_texts(read_labelled_reviews(spark, data_dir), data_dir), "label"
    )
    positive_metrics = build_report_rows()["1"]
    return compute_confusion_by_threshold(scored, BAND_WIDTH).select(
        "model",
        "threshold",
        *CONFUSION_CELLS,
        positive_metrics.precision_score.alias("precision_score"),
        positive_metrics.recall_score.alias("recall_score"),
        accuracy().alias("accuracy"),
    )


def model_ranking_quality(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each saved model's threshold-independent metrics: exact ROC AUC and average precision."""
    model_set = load_models(spark, model_dir or data_dir)
    scored = model_set.score(
        tokenize_texts(read_labelled_reviews(spark, data_dir), data_dir), "label"
    )
    model_metrics = (
        model_set.names(spark)
        .select("model")
        .join(compute_ranking_metrics(scored), "model", "left")
    )
    return model_metrics.fillna(0, ["positive_count", "negative_count"])


def model_significance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Run McNemar's test on each pair of saved models to check for a significant difference in accuracy."""
    model_set = load_models(spark, model_dir or data_dir)
    scored = model_set.with_probabilities(
        tokenize_texts(read_labelled_reviews(spark, data_dir), data_dir), "label"
    )
    return run_mcnemar_test(scored, model_set.predictions())


def influential_terms(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the top 50 terms per class by total contribution to the default model's margins across the corpus.

    ``positive_share`` is the positive rate of reviews containing the term, to check the model against the labels.
    """
    vocabulary = load_models(spark, model_dir or data_dir, DEFAULT_MODEL).vocabulary
    weights = vocabulary.term_weights(
        tokenize_texts(read_labelled_reviews(spark, data_dir), data_dir), "label"
    )
    term_stats = weights.groupBy("term").agg(
        count("*").alias("review_count"),
        avg("label").alias("positive_share"),
        F.sum("weight").alias("weight"),
    )
    coefficient = col("coefficient")
    coefficients = read_coefficients(spark, model_dir or data_dir).where(
        col("model") == DEFAULT_MODEL
    )
    contributions = term_stats.join(
        coefficients.where(coefficient != 0), "term"
    ).withColumns(
        {
            "direction": label_to_sentiment(margin_to_prediction(coefficient)),
            "total_pull": col("weight") * coefficient,
        }
    )
    ranked = top_k_per_group(
        contributions,
        ["direction"],
        F.round(F.abs("total_pull"), 6),
        "term",
        TERMS_PER_DIRECTION,
    )
    return ranked.select(
        "direction",
        "rank",
        "term",
        "coefficient",
        "total_pull",
        "review_count",
        "positive_share",
    )
