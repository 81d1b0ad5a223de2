"""Jobs that tune hyperparameters and decide whether a retrained model replaces the saved one."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from reelmood.functions.labels import DEFAULT_MODEL
from reelmood.functions.terms import term_words
from reelmood.operators.comparison import count_outcomes, evaluate
from reelmood.operators.concurrency import map_concurrently
from reelmood.operators.logistic import fit_logistic_regression
from reelmood.operators.metrics import (
    CONFUSION_CELLS,
    accuracy,
    correct_count,
    flag_best_model,
    total_count,
    with_weighted_metrics,
)
from reelmood.operators.naive_bayes import ClassSums, fit_naive_bayes_under_each
from reelmood.operators.sampling import FOLDS
from reelmood.operators.scoring import ModelSet
from reelmood.operators.tfidf import Vocabulary
from reelmood.operators.training_set import TrainingSet
from reelmood.operators.vocabulary import (
    MIN_DF,
    select_top_terms,
    build_out_of_fold_vocabularies,
    term_statistics,
)
from reelmood.plans.inputs import read_train_test_reviews, read_training_reviews
from reelmood.sources.model_store import load_models, save_models
from reelmood.sources.scratch import materialize, resolve_output_folder

SMOOTHING_STRENGTHS = (0.01, 0.1, 0.5, 1.0, 10.0)
VOCABULARY_SIZES = (1_000, 10_000, 100_000)
TERM_LENGTHS = (1, 2)
C_VALUES = (0.1, 1.0, 10.0)

# Each running fit caches its rows, so large folds run sequentially to avoid evicting each other's cached data.
MAX_ROWS_FITTED_AT_ONCE = 2_000_000


def tune_naive_bayes_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Naive Bayes with five smoothing strengths, sharing one training pass and one test pass."""
    train_df, test_df = read_train_test_reviews(spark, data_dir)
    vocabulary = Vocabulary.fit(train_df)
    class_sums = ClassSums.of(TrainingSet.of(train_df, vocabulary))
    metrics = evaluate(
        ModelSet.numbered(map(class_sums.model, SMOOTHING_STRENGTHS), [vocabulary]),
        test_df,
    )
    alpha = element_at(lit(list(SMOOTHING_STRENGTHS)), col("model_order"))
    return metrics.select(
        col("model_order").alias("setting"),
        alpha.alias("alpha"),
        *CONFUSION_CELLS,
        "f1_score",
        "is_best",
    )


def tune_vocabulary_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of bigrams and vocabulary size on held-out accuracy.

    Term statistics are computed once, and all parameter combinations share one training pass.
    """
    train_df, test_df = read_train_test_reviews(spark, data_dir)
    term_stats = materialize(
        term_statistics(train_df).where(col("df") >= MIN_DF), "term-statistics"
    )
    training_size = train_df.count()

    def build_vocabulary(params: tuple[int, int]) -> Vocabulary:
        max_terms, max_words = params
        eligible_terms = term_stats.where(term_words(col("term")) <= max_words)
        return Vocabulary(select_top_terms(eligible_terms, training_size, max_terms))

    param_grid = list(product(VOCABULARY_SIZES, TERM_LENGTHS))
    vocabularies = map_concurrently(spark, build_vocabulary, param_grid)
    models = fit_naive_bayes_under_each(train_df, vocabularies)

    def evaluate_params(index: int) -> DataFrame:
        (max_terms, max_words), vocabulary = param_grid[index], vocabularies[index]
        classifier = ModelSet([models[index]], [vocabulary])
        return count_outcomes(classifier, test_df).select(
            lit(max_terms).alias("max_terms"),
            lit(max_words).alias("max_words"),
            lit(vocabulary.width).alias("vocabulary_size"),
            total_count().alias("test_rows"),
            correct_count().alias("correct"),
            accuracy().alias("accuracy"),
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, evaluate_params, range(len(param_grid))),
    )


def cross_validate_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three regularisation strengths by three-fold cross-validation on the training reviews.

    A separate vocabulary is fitted for each fold to prevent data leakage from its validation reviews.
    """
    reviews_with_folds = materialize(
        read_training_reviews(spark, data_dir, folds=True), "tokens"
    )
    terms_by_fold = build_out_of_fold_vocabularies(reviews_with_folds, FOLDS)

    def evaluate_fold(fold: int) -> DataFrame:
        train_df = reviews_with_folds.where(col("fold") != fold)
        validation_df = reviews_with_folds.where(col("fold") == fold)
        vocabulary = Vocabulary(terms_by_fold[fold])
        training_set = TrainingSet.of(train_df, vocabulary)
        models = ModelSet.numbered(
            (fit_logistic_regression(training_set, c) for c in C_VALUES), [vocabulary]
        )
        return count_outcomes(models, validation_df).select(
            col("model_order").alias("setting"),
            lit(fold).alias("fold"),
            element_at(lit(list(C_VALUES)), col("model_order")).alias("c_value"),
            lit(vocabulary.width).alias("vocabulary_size"),
            total_count().alias("fold_rows"),
            correct_count().alias("correct"),
        )

    max_concurrency = max(
        1, MAX_ROWS_FITTED_AT_ONCE // max(reviews_with_folds.count(), 1)
    )
    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, evaluate_fold, range(FOLDS), max_concurrency),
    )


def retrain_against_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Retrain the default classifier, compare it with the saved model on the same test set and publish the better one.

    The selected model is written to ``<output_dir>/models`` with its own vocabulary. On a tie, the saved model is kept.
    """
    saved_model = load_models(spark, model_dir or data_dir, DEFAULT_MODEL)
    train_df, test_df = read_train_test_reviews(spark, data_dir)
    vocabulary = Vocabulary.fit(train_df)
    retrained_model = ModelSet(
        [fit_logistic_regression(TrainingSet.of(train_df, vocabulary))], [vocabulary]
    )

    candidates = {"saved": saved_model, "retrained": retrained_model}
    confusion_counts = (
        count_outcomes(classifier, test_df).withColumns(
            {"candidate": lit(name), "model_order": lit(order)}
        )
        for order, (name, classifier) in enumerate(candidates.items())
    )
    metrics = materialize(
        flag_best_model(
            with_weighted_metrics(reduce(DataFrame.unionByName, confusion_counts))
        ),
        "candidates",
    )
    save_models(
        candidates[metrics.where("is_best").first().candidate],
        f"{resolve_output_folder(spark, output_dir)}/models",
    )
    return metrics.select(
        "candidate",
        total_count().alias("test_rows"),
        *CONFUSION_CELLS,
        "f1_score",
        "is_best",
    )
