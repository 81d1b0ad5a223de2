"""Corpus profiling: class counts, text lengths and most frequent words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
    when,
)

from reelmood.functions.labels import (
    CLASS_NAMES,
    NEGATIVE,
    POSITIVE,
    UNLABELLED,
    label_to_sentiment,
)
from reelmood.operators.frames import explode_tokens
from reelmood.operators.ranking import top_k_per_group
from reelmood.sources.scratch import materialize

CLASS_COUNT_COLUMNS = ("total_reviews", "positive_reviews", "negative_reviews")

# Maps each output column to the length column it averages.
MEAN_LENGTH_COLUMNS = {
    "avg_review_length": "char_count",
    "avg_word_count": "raw_word_count",
    "avg_clean_word_count": "clean_word_count",
}

# Maps each top-words section to (count column to rank by, number of words).
WORD_SECTIONS = {
    "top_positive_words": ("positive_count", 30),
    "top_negative_words": ("negative_count", 30),
    "top_all_words": ("total_count", 50),
}


def compute_class_distribution(reviews_df: DataFrame) -> DataFrame:
    """Return ``review_count`` and ``share`` for negative, positive and unlabelled reviews, including empty classes."""
    sentiment = label_to_sentiment(col("label"), UNLABELLED)

    def build_class_row(name: str) -> Column:
        count = count_if(sentiment == name)
        share = count / greatest(F.count("*"), lit(1))
        return struct(
            lit(name).alias("sentiment"),
            count.alias("review_count"),
            share.alias("share"),
        )

    class_rows = array(*map(build_class_row, [*CLASS_NAMES.values(), UNLABELLED]))
    return reviews_df.agg(class_rows.alias("lines")).select(inline("lines"))


def compute_corpus_stats(reviews_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate reviews into one row of ``CLASS_COUNT_COLUMNS``, ``MEAN_LENGTH_COLUMNS`` and ``extra_aggs``.

    ``reviews_df`` must already have its text length columns.
    """
    class_counts = (
        count.alias(name)
        for name, count in zip(CLASS_COUNT_COLUMNS, _class_count_exprs())
    )
    return reviews_df.agg(
        *class_counts,
        *(
            avg(length_col).alias(name)
            for name, length_col in MEAN_LENGTH_COLUMNS.items()
        ),
        *extra_aggs
    )


def count_words(tokenized_df: DataFrame) -> DataFrame:
    """Count each token's occurrences in positive, negative and all reviews."""
    total, positive, negative = _class_count_exprs()
    return (
        explode_tokens(tokenized_df, "label")
        .groupBy("word")
        .agg(
            positive.alias("positive_count"),
            negative.alias("negative_count"),
            total.alias("total_count"),
        )
    )


def get_top_words(word_counts_df: DataFrame) -> DataFrame:
    """Return the top words for all ``WORD_SECTIONS`` as rows of ``section``, ``rank``, ``word`` and ``occurrences``."""
    count_cols = [
        col(count_col).alias(section)
        for section, (count_col, _) in WORD_SECTIONS.items()
    ]
    limits = {section: limit for section, (_, limit) in WORD_SECTIONS.items()}
    unpivoted_df = word_counts_df.unpivot(
        "word", count_cols, "section", "occurrences"
    ).where(col("occurrences") > 0)
    ranked_df = top_k_per_group(
        unpivoted_df, ["section"], col("occurrences"), "word", max(limits.values())
    )
    section_limit = coalesce(
        *(when(col("section") == section, limit) for section, limit in limits.items())
    )
    return ranked_df.where(col("rank") <= section_limit).select(
        "section", "rank", "word", "occurrences"
    )


def corpus_profile(reviews_df: DataFrame) -> DataFrame:
    """Return one row with the corpus statistics and a rank-ordered word-to-count map for each word section.

    The mean token count is derived from the word counts, so the texts are tokenized only once.
    """
    word_counts_df = materialize(count_words(reviews_df), "word-counts")
    mean_tokens = try_divide(
        word_counts_df.agg(coalesce(F.sum("total_count"), lit(0))).scalar(),
        col("texts"),
    )

    def build_word_map(section: str) -> Column:
        entry = struct("rank", struct("word", "occurrences").alias("entry"))
        sorted_entries = sort_array(
            collect_list(when(col("section") == section, entry))
        )
        return map_from_entries(sorted_entries["entry"]).alias(section)

    sections_df = get_top_words(word_counts_df).agg(
        struct(*map(build_word_map, WORD_SECTIONS))
    )
    stats_df = compute_corpus_stats(reviews_df, F.count("char_count").alias("texts"))
    summary_df = stats_df.withColumn("avg_clean_word_count", mean_tokens).drop("texts")
    return summary_df.withColumn("sections", sections_df.scalar()).select(
        *summary_df.columns, "sections.*"
    )


def _class_count_exprs() -> tuple[Column, Column, Column]:
    return (
        F.count("*"),
        count_if(col("label") == POSITIVE),
        count_if(col("label") == NEGATIVE),
    )
