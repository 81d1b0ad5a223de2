"""Compute term statistics and select the feature vocabulary."""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    count_if,
    desc,
    lit,
    log,
    when,
)

from reelmood.functions.batches import (
    count_codes,
    group_into_lists,
    iter_row_slices,
    to_struct_array,
)
from reelmood.functions.terms import batch_terms, ngrams, filter_short_tokens
from reelmood.operators.frames import explode_structs
from reelmood.operators.ranking import with_row_position
from reelmood.sources.scratch import materialize

MAX_TERMS = 10_000
MIN_DF = 5
MAX_DF_SHARE = 0.95

# Tokens per partial aggregation. Larger values leave fewer partial counts to merge but use more memory.
TOKENS_PER_COUNT = 200_000


def with_terms(tokenized: DataFrame) -> DataFrame:
    """Add ``terms``: the unigrams and bigrams of each row's ``tokens``, including duplicates."""
    unigrams = tokenized.withColumn("terms", filter_short_tokens(col("tokens")))
    return unigrams.withColumn("terms", ngrams(col("terms")))


def count_terms_per_text(tokenized: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per text and distinct term, with its term frequency ``tf`` and ``keep_cols``.

    Terms are counted map-side; grouping by text and term would shuffle the whole corpus.
    """

    @arrow_udf("array<struct<term: string, tf: bigint>>")
    def count_terms(token_lists: pa.Array) -> pa.Array:
        terms, term_rows = batch_terms(token_lists)
        encoded = terms.dictionary_encode()
        rows, codes, tf = count_codes(encoded.indices, term_rows)
        return group_into_lists(
            to_struct_array(term=encoded.dictionary.take(codes), tf=tf),
            rows,
            len(token_lists),
        )

    return explode_structs(tokenized, count_terms("tokens"), *keep_cols)


def compute_partial_statistics(tokenized: DataFrame) -> DataFrame:
    """Pre-aggregate ``cf`` and ``df`` by ``term`` within each slice of texts, leaving far fewer rows to sum."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (batch["tokens"] for batch in batches)
        for token_lists in (
            column[row_slice]
            for column in columns
            for row_slice in iter_row_slices(column, TOKENS_PER_COUNT)
        ):
            terms, term_rows = batch_terms(token_lists)
            encoded = terms.dictionary_encode()
            _, codes, _ = count_codes(encoded.indices, term_rows)
            cf = np.bincount(encoded.indices)
            df = np.bincount(codes)
            yield pa.record_batch({"term": encoded.dictionary, "cf": cf, "df": df})

    return tokenized.select("tokens").mapInArrow(
        summarize_batches, "term string, cf bigint, df bigint"
    )


def merge_partial_statistics(partial_stats: DataFrame, key: str = "term") -> DataFrame:
    """Sum partial statistics by ``key``."""
    return partial_stats.groupBy(key).agg(
        F.sum("cf").alias("cf"), F.sum("df").alias("df")
    )


def term_statistics(tokenized: DataFrame) -> DataFrame:
    """Compute each term's collection frequency ``cf`` and document frequency ``df``."""
    return merge_partial_statistics(compute_partial_statistics(tokenized))


def idf(df: Column, num_texts: int) -> Column:
    """Compute smoothed inverse document frequency. Unlike MLlib's, it is at least 1, so no term has zero weight."""
    return log((1 + num_texts) / (1 + df)) + 1


def select_top_terms(
    term_stats: DataFrame,
    num_texts: int,
    max_terms: int = MAX_TERMS,
    min_df: int = MIN_DF,
    max_df_share: float = MAX_DF_SHARE,
) -> DataFrame:
    """Select the ``max_terms`` most frequent terms within the document frequency limits.

    Ties are broken by term in byte order, and ``term_idx`` is also assigned in byte order.
    """
    max_df = int(Fraction(str(max_df_share)) * num_texts)
    top_terms = (
        term_stats.where(col("df").between(min_df, max_df))
        .orderBy(desc("cf"), "term")
        .limit(max_terms)
    )
    return with_row_position(top_terms, col("term")).select(
        "term",
        col("position").alias("term_idx"),
        "cf",
        "df",
        idf(col("df"), num_texts).alias("idf"),
    )


def build_vocabulary(tokenized: DataFrame, **limits) -> DataFrame:
    """Build the vocabulary table for the given texts; ``limits`` are passed to ``select_top_terms``."""
    return select_top_terms(term_statistics(tokenized), tokenized.count(), **limits)


def build_out_of_fold_vocabularies(
    tokenized: DataFrame, folds: int, min_df: int = MIN_DF, **limits
) -> list[DataFrame]:
    """For each ``fold``, return the ``build_vocabulary`` result for the other folds, counting each text only once."""
    fold, fold_ids = col("fold"), range(folds)
    partial_stats = (
        compute_partial_statistics(tokenized.where(fold == i)).withColumn(
            "fold", lit(i)
        )
        for i in fold_ids
    )
    by_term = reduce(DataFrame.unionByName, partial_stats).groupBy("term")
    out_of_fold_counts = {
        f"{name}{i}": when(fold != i, col(name))
        for i in fold_ids
        for name in ("cf", "df")
    }
    totals = by_term.agg(
        *(F.sum(count).alias(name) for name, count in out_of_fold_counts.items())
    )
    frequent_terms = totals.where(
        array_max(array(*(f"df{i}" for i in fold_ids))) >= min_df
    )
    materialized = materialize(frequent_terms, "term-statistics")
    train_sizes = tokenized.agg(*(count_if(fold != i) for i in fold_ids)).first()
    train_stats = (
        materialized.select("term", f"cf{i}", f"df{i}").toDF("term", "cf", "df")
        for i in fold_ids
    )
    return [
        select_top_terms(stats, size, min_df=min_df, **limits)
        for stats, size in zip(train_stats, train_sizes)
    ]
