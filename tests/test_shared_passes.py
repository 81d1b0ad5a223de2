"""Tests that hyperparameter tuning shares passes over the reviews across candidate settings."""

import numpy as np
import pytest
from reelmood.operators.tfidf import Vocabulary
from reelmood.operators.training_set import TrainingSet
from reelmood.operators.vocabulary import (
    build_vocabulary,
    build_out_of_fold_vocabularies,
)
from reelmood.plans import inputs
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def reviews(spark, odd_dir):
    return inputs.read_train_test_reviews(spark, odd_dir, folds=True)[0]


def test_out_of_fold_vocabularies_match_separate_builds(reviews):
    for fold, terms in enumerate(build_out_of_fold_vocabularies(reviews, 3)):
        assert collect_sorted_rows(terms) == collect_sorted_rows(
            build_vocabulary(reviews.where(reviews.fold != fold))
        )


def test_materialized_vectors_are_reused_without_python_udfs(reviews, capsys):
    training_set = TrainingSet.of(reviews, Vocabulary.fit(reviews))
    training_set.stored_for_mllib.explain()
    assert "Python" not in capsys.readouterr().out
    assert training_set.stored_for_mllib is training_set.stored_for_mllib
    assert sorted(map(str, training_set.stored_for_mllib.collect())) == sorted(
        map(str, training_set.for_mllib().collect())
    )
