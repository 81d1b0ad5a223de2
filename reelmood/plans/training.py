"""Jobs that fit classifiers on the training reviews, save them and evaluate them on the held-out reviews.

Each job saves its classifier and features to ``<output_dir>/models``, which scoring jobs accept as ``model_dir``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from reelmood.functions.labels import RANDOM_FOREST, TFIDF, W2V, format_model_name
from reelmood.operators.comparison import evaluate, fit_contenders
from reelmood.operators.concurrency import run_concurrently
from reelmood.operators.forest import MAX_TRAINING_ROWS, fit_random_forest
from reelmood.operators.logistic import fit_logistic_regression
from reelmood.operators.metrics import (
    CONFUSION_CELLS,
    MODEL_KEYS,
    METRIC_COLUMNS,
    total_count,
)
from reelmood.operators.naive_bayes import ClassSums, fit_naive_bayes
from reelmood.operators.preprocessing import preprocess, with_text_lengths
from reelmood.operators.profile import corpus_profile
from reelmood.operators.sampling import TEST, TRAIN, with_folds
from reelmood.operators.scoring import Model, ModelSet
from reelmood.operators.submissions import deduplicate_deliveries
from reelmood.operators.svm import fit_calibrated_svm, fit_linear_svm
from reelmood.operators.tfidf import Vocabulary
from reelmood.operators.training_set import TrainingSet
from reelmood.operators.word2vec import MIN_COUNT, PARTITIONS
from reelmood.operators.word_vectors import WordVectors
from reelmood.plans.corpus import ingest_corpus, store_sample
from reelmood.plans.inputs import (
    read_accepted_deliveries,
    load_analyzer,
    load_word_lists,
    read_train_test_reviews,
    read_training_reviews,
)
from reelmood.plans.scoring import analyze_with_any_model
from reelmood.sources.folders import new_version
from reelmood.sources.json_reports import write_evaluation, write_profile
from reelmood.sources.model_store import load_features, read_coefficients, save_models
from reelmood.sources.scratch import materialize, resolve_output_folder
from reelmood.sources.tables import spread

FitFunction = Callable[[TrainingSet], Model]


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    output_dir: str | None = None,
    source_format: str = "parquet",
    default_word_lists: bool = False,
    min_count: int = MIN_COUNT,
    vector_partitions: int = PARTITIONS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Run the full training pipeline: ingest the source splits, then fit, rank and save seven models.

    Writes ``corpus``, ``sample``, ``models`` and ``reports`` to ``output_dir``. After an interruption, a rerun with
    the same ``output_dir`` resumes from the stored corpus. The profile is also computed from the stored corpus, so
    empty texts, which are stored as nulls, are excluded from its mean lengths.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    word_lists = load_word_lists(spark, data_dir, default_word_lists)
    corpus = ingest_corpus(spark, source_dir, output_dir, source_format)

    def fit_and_report() -> DataFrame:
        reviews = preprocess(spread(with_folds(corpus), corpus), word_lists)
        tokenized = materialize(
            with_text_lengths(reviews).drop("text", "clean_text"), "tokens"
        )
        train_df, test_df = (
            tokenized.where(col("split") == split) for split in (TRAIN, TEST)
        )
        model_set, profile = run_concurrently(
            spark,
            lambda: fit_contenders(
                train_df, min_count, vector_partitions, max_training_rows
            ),
            lambda: corpus_profile(tokenized),
        )
        # Commit the new reports version only after the models have also been saved.
        with new_version(spark, f"{output_dir}/reports") as folder:
            metrics, *_ = run_concurrently(
                spark,
                lambda: write_evaluation(evaluate(model_set, test_df), folder),
                lambda: save_models(model_set, f"{output_dir}/models"),
                lambda: write_profile(profile, folder),
            )
        return metrics

    export_sample = partial(store_sample, corpus, word_lists, f"{output_dir}/sample")
    _, metrics = run_concurrently(spark, export_sample, fit_and_report)
    return metrics.select(
        *MODEL_KEYS,
        total_count().alias("test_rows"),
        *CONFUSION_CELLS,
        *METRIC_COLUMNS,
        "is_best",
    )


def train_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Naive Bayes on TF-IDF features and return each class's log prior and term log probabilities."""
    train_df = materialize(read_training_reviews(spark, data_dir), "tokens")
    vocabulary = Vocabulary.fit(train_df)
    class_sums = ClassSums.of(TrainingSet.of(train_df, vocabulary))
    save_models(
        ModelSet([class_sums.model()], [vocabulary]), _model_path(spark, output_dir)
    )
    return class_sums.table(vocabulary)


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the default classifier, logistic regression on TF-IDF features, and return its coefficients."""
    return _fit_coefficients(spark, data_dir, output_dir, fit_logistic_regression)


def train_linear_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear SVM on TF-IDF features and return its coefficients."""
    return _fit_coefficients(spark, data_dir, output_dir, fit_linear_svm)


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a random forest on TF-IDF features and return the split and tree counts for each term it splits on."""
    train_df = materialize(read_training_reviews(spark, data_dir), "tokens")
    fit = partial(fit_random_forest, max_training_rows=max_training_rows)
    classifier = _fit_and_save(train_df, _model_path(spark, output_dir), fit)
    splits_by_term = classifier.models[0].nodes.groupBy(
        col("feature").alias("term_idx")
    )
    term_usage = splits_by_term.agg(
        count("*").alias("split_count"), count_distinct("tree").alias("tree_count")
    )
    return term_usage.join(classifier.vocabulary.table, "term_idx").select(
        "term", "split_count", "tree_count"
    )


def train_save_and_analyze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the default classifier, then reload it from storage to analyze the submissions."""
    output_dir = resolve_output_folder(spark, output_dir)
    train_logistic_regression(spark, data_dir, output_dir)
    analyzer = load_analyzer(spark, data_dir, _model_path(spark, output_dir))
    analyzed = analyzer.analyze(read_accepted_deliveries(spark, data_dir))
    return deduplicate_deliveries(
        analyzed, "known_terms", "prediction", "confidence", "top_terms"
    )


def analyze_with_saved_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train and save a random forest on TF-IDF features, then reload it from storage to analyze the submissions."""
    output_dir = resolve_output_folder(spark, output_dir)
    train_random_forest(spark, data_dir, output_dir, max_training_rows)
    model_name = format_model_name(TFIDF, RANDOM_FOREST)
    return analyze_with_any_model(
        spark, data_dir, output_dir, _model_path(spark, output_dir), [model_name]
    ).drop("model")


def naive_bayes_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the held-out reviews with Naive Bayes on TF-IDF features."""
    return _classify_held_out(spark, data_dir, output_dir, fit_naive_bayes)


def logistic_regression_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the held-out reviews with logistic regression on TF-IDF features."""
    return _classify_held_out(spark, data_dir, output_dir, fit_logistic_regression)


def calibrated_svm_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the held-out reviews with a calibrated SVM on TF-IDF features."""
    return _classify_held_out(spark, data_dir, output_dir, fit_calibrated_svm)


def random_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Classify the held-out reviews with a random forest on TF-IDF features."""
    fit = partial(fit_random_forest, max_training_rows=max_training_rows)
    return _classify_held_out(spark, data_dir, output_dir, fit)


def word_vector_logistic_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify the held-out reviews with logistic regression on mean-pooled saved word vectors."""
    vectors = load_features(spark, model_dir or data_dir, W2V)
    return _classify_held_out(
        spark, data_dir, output_dir, fit_logistic_regression, vectors
    )


def word_vector_svm_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify the held-out reviews with a calibrated SVM on mean-pooled saved word vectors."""
    vectors = load_features(spark, model_dir or data_dir, W2V)
    return _classify_held_out(spark, data_dir, output_dir, fit_calibrated_svm, vectors)


def word_vector_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Classify the held-out reviews with a random forest on mean-pooled saved word vectors."""
    vectors = load_features(spark, model_dir or data_dir, W2V)
    fit = partial(fit_random_forest, max_training_rows=max_training_rows)
    return _classify_held_out(spark, data_dir, output_dir, fit, vectors)


def _model_path(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/models"


def _fit_and_save(
    train_df: DataFrame,
    path: str,
    fit: FitFunction,
    word_vectors: WordVectors | None = None,
) -> ModelSet:
    """Fit and save a classifier using ``word_vectors`` if given, otherwise TF-IDF with a newly fitted vocabulary."""
    featurizer = word_vectors or Vocabulary.fit(train_df)
    classifier = ModelSet([fit(TrainingSet.of(train_df, featurizer))], [featurizer])
    save_models(classifier, path)
    return classifier


def _fit_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None, fit: FitFunction
) -> DataFrame:
    train_df = materialize(read_training_reviews(spark, data_dir), "tokens")
    path = _model_path(spark, output_dir)
    _fit_and_save(train_df, path, fit)
    return read_coefficients(spark, path).select("term", "coefficient")


def _classify_held_out(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    fit: FitFunction,
    word_vectors: WordVectors | None = None,
) -> DataFrame:
    train_df, test_df = read_train_test_reviews(
        spark, data_dir, folds=fit is fit_calibrated_svm
    )
    classifier = _fit_and_save(
        train_df, _model_path(spark, output_dir), fit, word_vectors
    )
    return classifier.score(test_df, "review_id", "label").select(
        "review_id", "label", "prediction", "confidence"
    )
