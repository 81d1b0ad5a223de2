"""Approximate corpus statistics using fixed-size sketches, for corpora where exact counts are too expensive."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
)

from reelmood.functions.labels import CLASS_NAMES, UNLABELLED, label_to_sentiment
from reelmood.functions.terms import batch_terms, term_words
from reelmood.operators.profile import MEAN_LENGTH_COLUMNS
from reelmood.operators.ranking import top_k_per_group
from reelmood.operators.vocabulary import (
    MAX_TERMS,
    MIN_DF,
    select_top_terms,
    compute_partial_statistics,
    merge_partial_statistics,
    with_terms,
)

TERM_KINDS = (1, 2)

# Maximum undercount of a term, as a fraction of all occurrences of the same n-gram size.
COUNT_ERROR = 0.0001

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Per vocabulary term: the number of hash counters, and of candidate counters whose terms are counted exactly.
COUNTERS_PER_TERM = 100
CANDIDATE_COUNTERS_PER_TERM = 4

PERCENTILES = (5, 25, 50, 75, 95, 99)


def approx_frequent_terms(
    tokenized: DataFrame, k: int = 50, error: float = COUNT_ERROR
) -> DataFrame:
    """Return the top ``k`` unigrams and top ``k`` bigrams by frequency, each with a count ``estimate``.

    Each batch is summarised by its ``1 / error`` most frequent terms per n-gram size. A dropped term accounts
    for less than ``error`` of that batch's occurrences, so the merged summaries keep the same error bound.
    Unlike ``approx_top_k``, this returns a full list even when there are no heavy hitters.
    """
    summary_size = max(k, math.ceil(1 / error))

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, _ = batch_terms(batch["tokens"])
            counts = pa.record_batch(terms.value_counts().flatten(), ["term", "count"])
            is_bigram = pc.match_substring(counts["term"], " ")
            for ngram_counts in (
                counts.filter(pc.invert(is_bigram)),
                counts.filter(is_bigram),
            ):
                yield ngram_counts.sort_by([("count", "descending")])[:summary_size]

    summaries = tokenized.select("tokens").mapInArrow(
        summarize_batches, "term string, count bigint"
    )
    estimates = summaries.groupBy(
        term_words(col("term")).alias("term_words"), "term"
    ).agg(F.sum("count").alias("estimate"))
    ranked = top_k_per_group(estimates, ["term_words"], col("estimate"), "term", k)
    return ranked.select("term_words", "rank", "term", "estimate")


def sketch_vocabulary(
    tokenized: DataFrame, max_terms: int = MAX_TERMS, min_df: int = MIN_DF
) -> DataFrame:
    """Build a vocabulary table without shuffling the long tail of rare terms (Park, Chen and Yu, 1995).

    The first pass hashes terms into a fixed number of counters. Each counter is an upper bound on the counts
    of its terms, so the second pass only counts terms in the largest counters. Those counts are exact;
    a term is missed only if hash collisions push its counter out of the candidate set.
    """
    counter_idx = pmod(F.hash("term"), lit(COUNTERS_PER_TERM * max_terms))
    partial_stats = compute_partial_statistics(tokenized).withColumn(
        "counter", counter_idx
    )
    top_counters = (
        merge_partial_statistics(partial_stats, "counter")
        .where(col("df") >= min_df)
        .orderBy(desc("cf"), "counter")
        .limit(CANDIDATE_COUNTERS_PER_TERM * max_terms)
    )
    candidates = partial_stats.join(
        broadcast(top_counters.select("counter")), "counter", "left_semi"
    )
    return select_top_terms(
        merge_partial_statistics(candidates), tokenized.count(), max_terms, min_df
    )


def distinct_terms(tokenized: DataFrame) -> DataFrame:
    """Return exact ``occurrences`` and a HyperLogLog ``distinct_estimate`` by n-gram size, per class and overall."""
    sketches = (
        with_terms(tokenized)
        .select(
            label_to_sentiment(col("label")).alias("sentiment"),
            explode_outer("terms").alias("term"),
        )
        .groupBy("sentiment", term_words(col("term")).alias("term_words"))
        .agg(
            count("term").alias("occurrences"),
            hll_sketch_agg("term", HLL_PRECISION).alias("sketch"),
        )
    )

    def summarize_scope(scope: str, ngram_size: int) -> Column:
        in_scope = (col("term_words") == ngram_size) & (
            (col("sentiment") == scope) | lit(scope == "all")
        )
        return struct(
            lit(scope).alias("scope"),
            lit(ngram_size).alias("term_words"),
            coalesce(F.sum(when(in_scope, col("occurrences"))), lit(0)).alias(
                "occurrences"
            ),
            hll_sketch_estimate(hll_union_agg(when(in_scope, col("sketch")))).alias(
                "distinct_estimate"
            ),
        )

    summaries = array(
        *(
            summarize_scope(scope, n)
            for scope in (*CLASS_NAMES.values(), "all")
            for n in TERM_KINDS
        )
    )
    return sketches.agg(summaries.alias("lines")).select(inline("lines"))


def length_quantiles(
    review_lengths: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return an ``estimate`` per sentiment, length measure and percentile, with a rank error of at most 0.01%."""
    measures = list(MEAN_LENGTH_COLUMNS.values())
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        review_lengths.where(col("char_count").isNotNull())
        .groupBy(label_to_sentiment(col("label"), UNLABELLED).alias("sentiment"))
        .agg(
            count("*").alias("review_count"),
            *(percentile_approx(name, fractions).alias(name) for name in measures)
        )
        .unpivot(["sentiment", "review_count"], measures, "measure", "estimate")
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            "sentiment",
            "measure",
            "review_count",
            inline(arrays_zip("percentile", "estimate")),
        )
        .select("sentiment", "measure", "percentile", "review_count", "estimate")
    )
