"""Tests that tasks process batches in bounded slices regardless of text length. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from reelmood.functions import batches
from reelmood.operators import preprocessing, tfidf, vocabulary, word_vectors
from tests.support import collect_sorted_rows

TEXTS, WORDS = 60, 10_000


@pytest.fixture(scope="module")
def long_texts(spark):
    """Return a DataFrame containing a single batch of 600,000 tokens."""
    texts_df = spark.range(TEXTS, numPartitions=1).selectExpr(
        "id", f"trim(repeat('fine plot ', {WORDS // 2})) AS text"
    )
    return texts_df.selectExpr("*", "split(text, ' ') AS tokens")


@pytest.fixture
def refuse_whole_batch(monkeypatch):
    """Return a function that patches a module's helper to raise inside the task if it receives the whole batch."""

    def patch_helper(module, name: str) -> None:
        original_helper = getattr(module, name)

        def call_with_size_check(token_lists: pa.Array):
            if len(token_lists.flatten()) >= TEXTS * WORDS:
                raise MemoryError("A whole batch is worked on at once")
            return original_helper(token_lists)

        monkeypatch.setattr(module, name, call_with_size_check)

    return patch_helper


@pytest.mark.parametrize(
    "rows", [[], [None], ["abc", None, "", "abcdefghij", "a", "ab", "abcd", None]]
)
def test_slices_cover_every_row_once_in_order(rows):
    chunks = [
        rows[row_slice]
        for row_slice in batches.iter_row_slices(pa.array(rows, pa.string()), 4)
    ]
    assert [row for chunk in chunks for row in chunk] == rows
    assert all(sum(len(row or "") for row in chunk[:-1]) < 4 for chunk in chunks)


def test_texts_are_tokenized_in_slices(long_texts, word_lists, refuse_whole_batch):
    refuse_whole_batch(preprocessing, "row_numbers")
    tokenized_df = preprocessing.preprocess(long_texts.drop("tokens"), word_lists)
    assert collect_sorted_rows(
        tokenized_df.select("id", "tokens")
    ) == collect_sorted_rows(long_texts.select("id", "tokens"))


def test_tfidf_is_computed_in_slices(spark, long_texts, refuse_whole_batch):
    refuse_whole_batch(tfidf, "batch_terms")
    terms_df = spark.createDataFrame(
        [("fine", 0, 3.0), ("plot", 1, 4.0)], "term string, term_idx int, idf double"
    )
    weights = (
        tfidf.Vocabulary(terms_df).transform(long_texts).select("tfidf.*").collect()
    )
    assert list(map(tuple, weights)) == [([0, 1], pytest.approx([0.6, 0.8]))] * TEXTS


def test_terms_are_counted_in_slices(long_texts, refuse_whole_batch):
    refuse_whole_batch(vocabulary, "batch_terms")
    count_per_word = TEXTS * WORDS // 2
    expected_counts = {
        "fine": count_per_word,
        "fine plot": count_per_word,
        "plot": count_per_word,
        "plot fine": count_per_word - TEXTS,
    }
    assert collect_sorted_rows(vocabulary.term_statistics(long_texts)) == [
        (term, cf, TEXTS) for term, cf in expected_counts.items()
    ]


def test_word_vectors_are_pooled_in_slices(spark, long_texts, refuse_whole_batch):
    refuse_whole_batch(word_vectors, "row_numbers")
    vectors_df = spark.createDataFrame(
        [("fine", [1.0, 0.0]), ("plot", [0.0, 3.0])], "word string, vector array<float>"
    )
    pooled_df = (
        word_vectors.WordVectors(vectors_df)
        .transform(long_texts)
        .select("known_tokens", "w2v")
    )
    assert collect_sorted_rows(pooled_df) == [(WORDS, [0.5, 1.5])] * TEXTS
