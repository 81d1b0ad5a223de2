"""Input readers and loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmood.functions.labels import DEFAULT_MODEL, is_labelled
from reelmood.operators.explanation import SentimentAnalyzer
from reelmood.operators.preprocessing import WordLists, preprocess
from reelmood.operators.sampling import TEST, TRAIN, stratified_split, with_folds
from reelmood.operators.submissions import filter_non_blank
from reelmood.sources.model_store import load_models
from reelmood.sources.scratch import materialize
from reelmood.sources.tables import read_table, read_texts, spread


def tokenize_texts(texts: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize texts using the word lists in ``data_dir``."""
    return preprocess(texts, WordLists.read(texts.sparkSession, data_dir))


def read_tokenized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_texts(read_texts(spark, data_dir, "reviews"), data_dir)


def read_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "reviews").where(is_labelled(col("label")))


def read_split_reviews(
    spark: SparkSession, data_dir: str, folds: bool = False
) -> DataFrame:
    """Read labelled reviews with columns ``review_id``, ``label``, ``split``, ``tokens`` and optionally ``fold``."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "label", "text"
    )
    split_reviews = (
        with_folds(reviews).where(is_labelled(col("label")))
        if folds
        else stratified_split(reviews)
    )
    return tokenize_texts(spread(split_reviews, reviews), data_dir).drop(
        "text", "clean_text"
    )


def read_training_reviews(
    spark: SparkSession, data_dir: str, folds: bool = False
) -> DataFrame:
    return read_split_reviews(spark, data_dir, folds).where(col("split") == TRAIN)


def read_train_test_reviews(
    spark: SparkSession, data_dir: str, folds: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets, tokenized once and materialized for reuse."""
    materialized = materialize(read_split_reviews(spark, data_dir, folds), "tokens")
    return materialized.where(col("split") == TRAIN), materialized.where(
        col("split") == TEST
    )


def read_accepted_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read non-blank submissions, including duplicate deliveries."""
    return filter_non_blank(read_texts(spark, data_dir, "submissions"))


def load_word_lists(
    spark: SparkSession, data_dir: str, default_word_lists: bool = False
) -> WordLists:
    """Load the word lists from ``data_dir``, or the built-in ones if requested. Missing tables have no fallback."""
    return (
        WordLists.default(spark)
        if default_word_lists
        else WordLists.read(spark, data_dir)
    )


def load_analyzer(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model: str = DEFAULT_MODEL,
    default_word_lists: bool = False,
) -> SentimentAnalyzer:
    """Load a saved model as an analyzer that scores raw texts and explains its predictions."""
    word_lists = load_word_lists(spark, data_dir, default_word_lists)
    return SentimentAnalyzer(
        word_lists, load_models(spark, model_dir or data_dir, model)
    )
