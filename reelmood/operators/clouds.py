"""Compute word counts and collocations for per-class word clouds."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    bool_and,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    log,
    nvl2,
    struct,
    try_divide,
    when,
)

from reelmood.functions.labels import NEGATIVE, POSITIVE, is_labelled
from reelmood.operators.ranking import with_word_cloud_weights, top_k_per_group
from reelmood.operators.word_joins import HOT_WORDS
from reelmood.sources.scratch import materialize

COLLOCATION_THRESHOLD = 30
CLOUD_SIZE = 200
SMALLEST_PROBABILITY = 1e-10


def folded_counts(tokenized_df: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Count unigrams and bigrams per class, excluding ``stop_words`` and merging plurals with their singulars.

    ``first`` holds the first word of a bigram and is null for unigrams. Forms of the last word that differ
    only by a plural 's' are grouped under one ``stem``; ``last`` is the shortest observed form.
    """
    tokens, previous, last = map(col, ("tokens", "previous", "last"))
    stop_list = sorted(stop_words)
    null_word = lit(None).cast("string")

    def is_content_word(word: Column) -> Column:
        return word.isNotNull() & ~word.isin(stop_list)

    bigrams = arrays_zip(
        array_prepend(tokens, null_word).alias("previous"), tokens.alias("last")
    )
    first_words = when(is_content_word(previous), array(null_word, previous)).otherwise(
        array(null_word)
    )
    ngrams_df = (
        tokenized_df.where(is_labelled(col("label")))
        .select("label", inline(bigrams))
        .where(is_content_word(last))
        .withColumn("stem", _stem(last))
        .withColumn("first", explode(first_words))
    )
    is_plural_only = bool_and(last != col("stem"))
    counts_df = ngrams_df.groupBy("label", "first", "stem").agg(
        concat("stem", when(is_plural_only, "s").otherwise("")).alias("last"),
        count("*").alias("occurrences"),
    )
    return materialize(counts_df, "folded-counts")


def find_collocations(
    counts_df: DataFrame, threshold: float = COLLOCATION_THRESHOLD
) -> DataFrame:
    """Return the bigrams from ``folded_counts`` whose log-likelihood ratio (Dunning, 1993) exceeds ``threshold``."""
    words_df = materialize(
        counts_df.where(col("first").isNull()).select("label", "stem", "occurrences"),
        "cloud-words",
    )
    class_totals = dict(words_df.groupBy("label").sum("occurrences").collect())
    total = lit([class_totals.get(label, 0) for label in (NEGATIVE, POSITIVE)]).cast(
        "array<bigint>"
    )[col("label")]
    bigrams_df = counts_df.where(col("first").isNotNull()).select(
        "label",
        concat_ws(" ", "first", "last").alias("pair"),
        "occurrences",
        _stem(col("first")).alias("first_stem"),
        col("stem").alias("second_stem"),
    )
    # Fewer than HOT_WORDS words per class can have a relative frequency above 1 / HOT_WORDS.
    hot_words_df = words_df.where(col("occurrences") > total / HOT_WORDS)
    for side in ("first", "second"):
        bigrams_df = _with_word_count(bigrams_df, words_df, hot_words_df, side)
    n_bigram, n_first, n_second = map(col, ("occurrences", "first", "second"))
    log_ratio = (
        _log_likelihood(n_bigram, n_first)
        + _log_likelihood(n_second - n_bigram, total - n_first)
        - _log_likelihood(n_second, total)
    )
    score = when((n_first == total) | (n_second == total), 0.0).otherwise(2 * log_ratio)
    scored_df = bigrams_df.select(
        "label",
        "pair",
        "occurrences",
        score.alias("score"),
        "first_stem",
        "second_stem",
    )
    return scored_df.where(col("score") > threshold)


def get_word_cloud_terms(
    counts_df: DataFrame,
    size: int = CLOUD_SIZE,
    threshold: float = COLLOCATION_THRESHOLD,
) -> DataFrame:
    """Return the top terms per class with relative weights. Collocation counts are subtracted from their words' counts."""

    def build_delta(key_col: str, term: Column, delta: Column) -> Column:
        return struct(
            col(key_col).alias("key"), term.alias("term"), delta.alias("change")
        )

    occurrences = col("occurrences")
    null_term = lit(None).cast("string")
    word_deltas = array(build_delta("stem", col("last"), occurrences))
    words_df = counts_df.where(col("first").isNull()).select(
        "label", inline(word_deltas)
    )
    collocation_deltas = array(
        build_delta("pair", col("pair"), occurrences),
        build_delta("first_stem", null_term, -occurrences),
        build_delta("second_stem", null_term, -occurrences),
    )
    adjusted_counts_df = (
        words_df.unionByName(
            find_collocations(counts_df, threshold).select(
                "label", inline(collocation_deltas)
            )
        )
        .groupBy("label", "key")
        .agg(F.max("term").alias("term"), F.sum("change").alias("occurrences"))
        .where(occurrences > 0)
    )
    top_terms_df = top_k_per_group(
        adjusted_counts_df, ["label"], occurrences, "term", size
    )
    return with_word_cloud_weights(
        top_terms_df.select("label", "rank", "term", "occurrences"), ["label"]
    )


def _with_word_count(
    bigrams_df: DataFrame, words_df: DataFrame, hot_words_df: DataFrame, side: str
) -> DataFrame:
    """Add the count of each bigram's first or second word in the column named by ``side``.

    Frequent words can appear in a large share of bigrams and skew the join. Their counts are broadcast instead,
    and their bigrams use the full bigram text as the shuffle join key, which never matches a word.
    """
    occurrences = col("occurrences")
    return (
        bigrams_df.withColumn("stem", col(f"{side}_stem"))
        .join(
            broadcast(
                hot_words_df.select("label", "stem", occurrences.alias("if_hot"))
            ),
            ["label", "stem"],
            "left",
        )
        .withColumn("stem", nvl2("if_hot", "pair", "stem"))
        .join(
            words_df.select("label", "stem", occurrences.alias("if_rare")),
            ["label", "stem"],
            "left",
        )
        .select(*bigrams_df.columns, coalesce("if_hot", "if_rare").alias(side))
    )


def _stem(word: Column) -> Column:
    is_plural = word.endswith("s") & ~word.endswith("ss")
    return when(is_plural, left(word, length(word) - 1)).otherwise(word)


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the binomial log-likelihood at the observed success rate."""
    rate = try_divide(successes, trials)
    epsilon = lit(SMALLEST_PROBABILITY)
    return successes * log(greatest(rate, epsilon)) + (trials - successes) * log(
        greatest(1 - rate, epsilon)
    )
