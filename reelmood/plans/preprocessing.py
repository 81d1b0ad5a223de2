"""Jobs that expose each preprocessing stage, from raw review text to tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    size,
)

from reelmood.functions.labels import UNLABELLED, label_to_sentiment
from reelmood.functions.text import (
    CLEANING_STEPS,
    MIN_WORD_LENGTH,
    normalize_text,
    clean_text,
    lowercase,
    raw_word_count,
    remove_stopwords,
    squeeze_spaces,
    tokenize,
)
from reelmood.operators.lemmas import lemmatize
from reelmood.operators.preprocessing import (
    WordLists,
    kept_words,
    preprocess,
    with_text_lengths,
)
from reelmood.plans.inputs import load_word_lists, read_tokenized_reviews
from reelmood.sources.tables import read_texts


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase every review and remove HTML tags, URLs, digits and punctuation."""
    return read_texts(spark, data_dir, "reviews").select(
        "review_id", clean_text(col("text")).alias("cleaned")
    )


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each review's words before and after stop words and very short words are removed."""
    return _with_words(
        read_texts(spark, data_dir, "reviews"), WordLists.read(spark, data_dir)
    ).select(
        "review_id",
        array_join("words", " ").alias("words"),
        size("words").alias("word_count"),
        array_join("kept", " ").alias("kept_words"),
        size("kept").alias("kept_count"),
    )


def word_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every corpus word that remains after filtering to its noun lemma."""
    word_lists = WordLists.read(spark, data_dir)
    word = explode(kept_words(normalize_text(col("text")), word_lists)).alias("word")
    words = read_texts(spark, data_dir, "reviews").select(word)
    counts = words.groupBy("word").agg(count("*").alias("occurrences"))
    return lemmatize(counts, word_lists.lexicon, word_lists.exceptions).select(
        "word", "lemma", "occurrences"
    )


def preprocess_corpus(
    spark: SparkSession, data_dir: str, default_word_lists: bool = False
) -> DataFrame:
    """Preprocess every review into the clean text used for all features and word counts."""
    reviews = preprocess(
        read_texts(spark, data_dir, "reviews"),
        load_word_lists(spark, data_dir, default_word_lists),
    )
    return reviews.select(
        "review_id", "label", "clean_text", size("tokens").alias("token_count")
    )


def preprocess_with_default_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's filtered words and lemmas using the built-in word lists. Only ``reviews`` is read."""
    word_lists = WordLists.default(spark)
    reviews = preprocess(
        _with_words(read_texts(spark, data_dir, "reviews"), word_lists),
        word_lists,
        col("letters"),
    )
    filtered_words = array_join("kept", " ").alias("kept_words")
    return reviews.select(
        "review_id",
        "label",
        filtered_words,
        "clean_text",
        size("tokens").alias("token_count"),
    )


def review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters, raw words and tokens in each review."""
    lengths = with_text_lengths(read_tokenized_reviews(spark, data_dir))
    return lengths.select(
        "review_id", "char_count", "raw_word_count", "clean_word_count"
    )


def cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of reviews shortened and the total and maximum characters removed per cleaning step.

    A high maximum suggests that an unmatched '<' caused review text to be stripped as HTML.
    """
    steps = (*CLEANING_STEPS, squeeze_spaces)
    reviews = read_texts(spark, data_dir, "reviews").select(
        lowercase(col("text")).alias("before")
    )
    for step in steps:
        reviews = reviews.withColumn("after", step(col("before"))).withColumns(
            {step.__name__: length("before") - length("after"), "before": col("after")}
        )
    removed_counts = reviews.unpivot(
        [], [step.__name__ for step in steps], "step", "removed"
    )
    return removed_counts.groupBy("step").agg(
        count_if(col("removed") > 0).alias("reviews_shortened"),
        F.sum("removed").alias("characters_removed"),
        F.max("removed").alias("largest_loss"),
    )


def preprocessing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each class, count the words that each step removes or changes and the reviews left with no tokens."""
    word_lists = WordLists.read(spark, data_dir)
    reviews = preprocess(
        _with_words(read_texts(spark, data_dir, "reviews"), word_lists),
        word_lists,
        col("letters"),
    )
    review_metrics = {
        "raw_words": coalesce(raw_word_count(col("text")), lit(0)),
        "cleaned_words": size("words"),
        "dropped_short": size(
            F.filter("words", lambda word: length(word) < MIN_WORD_LENGTH)
        ),
        "kept_words": size("kept"),
        "changed_tokens": size(
            F.filter("kept", lambda word, idx: word != col("tokens")[idx])
        ),
        "empty_reviews": (size("tokens") == 0).cast("int"),
    }
    totals = (
        reviews.withColumns(review_metrics)
        .groupBy(label_to_sentiment(col("label"), UNLABELLED).alias("sentiment"))
        .agg(
            count("*").alias("review_count"),
            *(F.sum(name).alias(name) for name in review_metrics)
        )
    )
    stop_word_count = col("cleaned_words") - col("dropped_short") - col("kept_words")
    return totals.select(
        "sentiment",
        "review_count",
        "raw_words",
        "cleaned_words",
        "dropped_short",
        stop_word_count.alias("dropped_stop"),
        col("kept_words").alias("tokens"),
        "changed_tokens",
        "empty_reviews",
    )


def _with_words(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    words = reviews.withColumn("letters", normalize_text(col("text"))).withColumn(
        "words", tokenize(col("letters"))
    )
    return words.withColumn(
        "kept", remove_stopwords(col("words"), word_lists.stop_list())
    )
