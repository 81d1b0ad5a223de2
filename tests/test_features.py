"""Tests for vocabulary fitting, TF-IDF weights and word vectors."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from reelmood.functions.vectors import to_ml_vector
from reelmood.operators.preprocessing import preprocess
from reelmood.operators.scoring import ModelSet
from reelmood.operators.tfidf import Vocabulary
from reelmood.operators.word_joins import skew_join_on_word
from reelmood.operators.word_vectors import WordVectors
from reelmood.plans import inputs, training
from reelmood.sources.model_store import load_models, read_features
from reelmood.sources.tables import SCHEMAS, read_table
from tests.support import assert_same_rows, collect_sorted_rows


def make_tokens_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(map(str.split, texts))), "id int, tokens array<string>"
    )


def test_tfidf_weights_match_known_values(spark):
    texts = make_tokens_df(
        spark, ["good good film", "good plot", "bad film", "bad film plot"]
    )
    idf = {"bad": 1.510826, "film": 1.223144, "good": 1.510826, "plot": 1.510826}
    fitted_idf = dict(
        Vocabulary.fit(texts, min_df=2).table.select("term", "idf").collect()
    )
    assert fitted_idf == pytest.approx(idf | {"bad film": 1.510826}, abs=1e-6)

    terms = spark.createDataFrame(
        [(term, index, idf[term]) for index, term in enumerate(idf)],
        SCHEMAS["saved_terms"],
    )
    vectors = [
        row[0]
        for row in Vocabulary(terms)
        .transform(texts)
        .select(to_ml_vector("tfidf", 4))
        .collect()
    ]
    assert all(isinstance(vector, SparseVector) for vector in vectors)
    expected = [
        [0, 0.431378, 0.902172, 0],
        [0, 0, 0.707107, 0.707107],
        [0.777221, 0.629228, 0, 0],
        [0.613667, 0.496816, 0, 0.613667],
    ]
    np.testing.assert_allclose(
        [vector.toArray() for vector in vectors], expected, atol=1e-5
    )


def test_vocabulary_limits_are_inclusive_and_ties_break_alphabetically(spark):
    doc_freqs = {
        "everywhere": 20,
        "nearly": 19,
        "five": 5,
        "also": 5,
        "tied": 5,
        "four": 4,
    }
    texts = [
        " ".join(f"{word} gap{i}" for word, count in doc_freqs.items() if i < count)
        for i in range(20)
    ]
    selected_terms = Vocabulary.fit(
        make_tokens_df(spark, texts), max_terms=3
    ).table.select("term", "term_idx", "df")
    assert collect_sorted_rows(selected_terms) == [
        ("also", 0, 5),
        ("five", 1, 5),
        ("nearly", 2, 19),
    ]


def test_empty_vocabulary_raises(spark):
    with pytest.raises(ValueError, match="vocabulary is empty"):
        Vocabulary.fit(make_tokens_df(spark, ["too rare", ""]))


@pytest.mark.parametrize("max_broadcast_values", [100, 0], ids=["broadcast", "joined"])
def test_mean_vector_counts_duplicates_and_ignores_unknown_words(
    spark, max_broadcast_values
):
    embeddings = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [0.0, 3.0])], "word string, vector array<float>"
    )
    pooled = WordVectors(embeddings, max_broadcast_values).transform(
        make_tokens_df(spark, ["a a b unknown", "unknown", ""])
    )
    assert collect_sorted_rows(pooled.select("id", "known_tokens", "w2v")) == [
        (0, 3, pytest.approx([2 / 3, 1])),
        (1, 0, [0, 0]),
        (2, 0, [0, 0]),
    ]


def test_joined_vectors_match_broadcast_vectors(spark, odd_dir, word_lists):
    texts = preprocess(read_table(spark, odd_dir, "submissions"), word_lists).select(
        "submission_id", "tokens"
    )
    embeddings = read_table(spark, odd_dir, "saved_word_vectors")
    assert_same_rows(
        WordVectors(embeddings, 0).transform(texts).toArrow(),
        WordVectors(embeddings).transform(texts).toArrow(),
    )


def test_model_scores_match_for_joined_and_broadcast_vectors(spark, odd_dir):
    models = load_models(spark, odd_dir)
    reviews = inputs.read_tokenized_reviews(spark, odd_dir)
    join_models = ModelSet(
        models.models,
        [models.vocabulary, WordVectors(read_features(spark, odd_dir, "w2v"), 0)],
    )
    assert_same_rows(
        join_models.score(reviews, "review_id").toArrow(),
        models.score(reviews, "review_id").toArrow(),
    )


def test_skew_join_matches_regular_join(spark):
    occurrences = spark.createDataFrame(
        list(zip("aaaaaabbbcdez", range(13))), "word string, position int"
    )
    lookup = spark.createDataFrame(
        list(zip("acdey", range(5))), "word string, value int"
    )
    assert collect_sorted_rows(
        skew_join_on_word(occurrences, lookup, hot_words=2)
    ) == collect_sorted_rows(occurrences.join(lookup, "word"))
