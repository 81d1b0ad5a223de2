"""Jobs that profile the corpus: class distribution, review lengths, word frequencies and word clouds."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.operators.clouds import (
    get_word_cloud_terms,
    find_collocations,
    folded_counts,
)
from reelmood.operators.preprocessing import WordLists, preprocess, with_text_lengths
from reelmood.operators.profile import (
    compute_class_distribution,
    corpus_profile,
    count_words,
)
from reelmood.operators.sketches import (
    distinct_terms,
    approx_frequent_terms,
    length_quantiles,
)
from reelmood.plans.inputs import read_tokenized_reviews
from reelmood.sources.folders import new_version
from reelmood.sources.json_reports import read_profile, write_profile
from reelmood.sources.scratch import resolve_output_folder
from reelmood.sources.tables import read_table, read_texts


def profile_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write class sizes, mean lengths and the most frequent words as JSON to ``<output_dir>/profile``."""
    profile = corpus_profile(with_text_lengths(read_tokenized_reviews(spark, data_dir)))
    with new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/profile"
    ) as version_dir:
        write_profile(profile, version_dir)
    return read_profile(spark, version_dir)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative, positive and unlabelled reviews."""
    return compute_class_distribution(read_table(spark, data_dir, "reviews"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in the corpus, per class and overall."""
    return count_words(read_tokenized_reviews(spark, data_dir))


def class_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each class's collocations: bigrams that occur more often than expected by chance."""
    return find_collocations(_compute_word_cloud_counts(spark, data_dir)).select(
        "label", "pair", "occurrences", "score"
    )


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 words and collocations for each class's word cloud, with relative weights."""
    return get_word_cloud_terms(_compute_word_cloud_counts(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 most frequent unigrams and bigrams without building the full frequency table."""
    return approx_frequent_terms(read_tokenized_reviews(spark, data_dir))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct unigrams and bigrams, to size vocabularies and word-vector tables."""
    return distinct_terms(read_tokenized_reviews(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of review length per class."""
    return length_quantiles(with_text_lengths(read_tokenized_reviews(spark, data_dir)))


def _compute_word_cloud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    word_lists = WordLists.read(spark, data_dir)
    return folded_counts(
        preprocess(read_texts(spark, data_dir, "reviews"), word_lists),
        word_lists.stop_list("cloud"),
    )
