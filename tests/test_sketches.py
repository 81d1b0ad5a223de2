"""Check that approximate statistics match the exact values within their error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, md5

from reelmood.operators.sketches import approx_frequent_terms, sketch_vocabulary
from reelmood.plans import features_sql, inputs, profiling
from reelmood.plans.inputs_sql import ALL_REVIEWS, SENTIMENT, build_token_query
from tests.support import query_tables


@pytest.fixture(scope="module", params=["odd_dir", "data_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def exact_term_counts(folder: str) -> dict[tuple[str, int], Counter]:
    sql = build_token_query(
        ALL_REVIEWS,
        select=f"SELECT {SENTIMENT} AS sentiment, term, tf FROM terms JOIN texts USING (id)",
    )
    counts = defaultdict(Counter)
    for row in query_tables(sql, folder).to_pylist():
        for scope in (row["sentiment"], "all"):
            counts[scope, len(row["term"].split())][row["term"]] += row["tf"]
    return counts


def assert_top_terms(estimates, counts, error=0.0001):
    rows = estimates.orderBy("rank").collect()
    for ngram_size in (1, 2):
        exact_counts, top_rows = counts["all", ngram_size], [
            row for row in rows if row.term_words == ngram_size
        ]
        assert [row.rank for row in top_rows] == list(
            range(1, min(50, len(exact_counts)) + 1)
        )
        assert top_rows == sorted(top_rows, key=lambda row: (-row.estimate, row.term))
        assert all(
            abs(row.estimate - exact_counts[row.term]) <= error * exact_counts.total()
            for row in top_rows
        )
        max_omitted_count = max(
            (
                exact_counts[term]
                for term in set(exact_counts) - {row.term for row in top_rows}
            ),
            default=0,
        )
        assert (
            max_omitted_count - min(exact_counts[row.term] for row in top_rows)
            <= 2 * error * exact_counts.total()
        )


def test_top_terms(spark, tables):
    assert_top_terms(
        profiling.approx_top_terms(spark, tables), exact_term_counts(tables)
    )


def test_top_terms_stay_within_error_bound_with_small_sketches(spark, data_dir):
    estimates = approx_frequent_terms(
        inputs.read_tokenized_reviews(spark, data_dir), error=0.005
    )
    assert_top_terms(estimates, exact_term_counts(data_dir), error=0.005)


def test_returns_full_top_k_when_all_terms_are_unique(spark):
    unique_terms = spark.range(100_000).select(
        array(md5(col("id").cast("string"))).alias("tokens")
    )
    assert [row.estimate for row in approx_frequent_terms(unique_terms).collect()] == [
        1
    ] * 50


def test_distinct_terms(spark, tables):
    counts = exact_term_counts(tables)
    rows = profiling.approx_distinct_terms(spark, tables).collect()
    assert len({row[:2] for row in rows}) == 6
    for scope, ngram_size, occurrences, estimate in rows:
        assert occurrences == counts[scope, ngram_size].total()
        assert estimate == pytest.approx(len(counts[scope, ngram_size]), rel=0.05)


def test_length_quantiles(spark, tables):
    sql = build_token_query(
        ALL_REVIEWS,
        select=f"SELECT {SENTIMENT} AS sentiment, * FROM tokenized WHERE text IS NOT NULL",
    )
    exact_lengths = query_tables(sql, tables).to_pandas()
    rows = profiling.approx_length_quantiles(spark, tables).collect()
    assert len({row[:3] for row in rows}) == 3 * 3 * 6
    for row in rows:
        lengths = np.sort(
            exact_lengths[exact_lengths.sentiment == row.sentiment][row.measure]
        )
        ranks = np.flatnonzero(lengths == row.estimate) + 1
        assert row.review_count == len(lengths)
        assert (
            abs(ranks - len(lengths) * row.percentile / 100).min()
            <= 0.005 * len(lengths) + 1
        )


def test_sketched_vocabulary_with_far_more_terms_than_counters(spark, data_dir):
    exact_vocab = query_tables(
        f"FROM ({features_sql.FIT_VOCABULARY}) ORDER BY cf DESC, term LIMIT 200",
        data_dir,
    )
    approx_vocab = sketch_vocabulary(
        inputs.read_training_reviews(spark, data_dir), max_terms=200
    ).collect()
    assert len(approx_vocab) == 200
    exact_doc_freqs = {row["term"]: row["df"] for row in exact_vocab.to_pylist()}
    assert sum(row.df == exact_doc_freqs.get(row.term) for row in approx_vocab) >= 190
