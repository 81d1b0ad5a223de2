"""Streaming jobs over labelled reviews. State is a fixed number of running sums, regardless of input volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmood.functions.labels import is_labelled
from reelmood.operators.metrics import (
    CONFUSION_CELLS,
    MODEL_KEYS,
    accuracy,
    compute_confusion_counts,
    fill_missing_counts,
)
from reelmood.operators.naive_bayes import ClassSums, class_term_sums
from reelmood.operators.preprocessing import WordLists, preprocess, with_text_lengths
from reelmood.operators.profile import compute_corpus_stats
from reelmood.operators.scoring import ModelSet
from reelmood.operators.tfidf import Vocabulary
from reelmood.sources.model_store import save_models
from reelmood.streaming.runner import StreamTarget


def stream_corpus_statistics(
    arrivals: DataFrame, target: StreamTarget, word_lists: WordLists
) -> DataFrame:
    """Update the corpus size, class counts and mean lengths as reviews are ingested."""

    def compute_lengths(reviews: DataFrame) -> DataFrame:
        return with_text_lengths(preprocess(reviews, word_lists)).drop("tokens")

    lengths_df, target = target.prepare(
        arrivals, compute_lengths, word_lists.needs_join
    )
    return target.replace(compute_corpus_stats(lengths_df), "complete", lambda df: df)


def stream_model_accuracy(
    arrivals: DataFrame,
    target: StreamTarget,
    word_lists: WordLists,
    model_set: ModelSet,
) -> DataFrame:
    """Monitor each saved model's confusion counts and accuracy as labelled reviews arrive."""

    def score_reviews(reviews: DataFrame) -> DataFrame:
        return model_set.score(_tokenize_labelled_reviews(reviews, word_lists), "label")

    def with_accuracy(counts_df: DataFrame) -> DataFrame:
        all_counts_df = fill_missing_counts(
            counts_df, model_set.names(counts_df.sparkSession)
        )
        return all_counts_df.select(
            "model", *CONFUSION_CELLS, accuracy().alias("accuracy")
        )

    scored_df, target = target.prepare(
        arrivals, score_reviews, word_lists.needs_join or model_set.needs_join
    )
    return target.replace(
        compute_confusion_counts(scored_df, *MODEL_KEYS), "complete", with_accuracy
    )


def stream_naive_bayes_update(
    arrivals: DataFrame,
    target: StreamTarget,
    word_lists: WordLists,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Incrementally train a Naive Bayes model with a fixed vocabulary, without reprocessing earlier reviews.

    Once both classes have been seen, each batch also publishes the model to the target's ``models`` folder for scoring.
    """

    def compute_tfidf(reviews: DataFrame) -> DataFrame:
        return vocabulary.transform(
            _tokenize_labelled_reviews(reviews, word_lists)
        ).drop("tokens")

    def update_model(totals_df: DataFrame) -> DataFrame:
        class_sums = ClassSums.collect(totals_df, vocabulary.width)
        if class_sums.texts.all():
            save_models(
                ModelSet([class_sums.model()], [vocabulary]), f"{target.folder}/models"
            )
        return class_sums.table(vocabulary)

    tfidf_df, target = target.prepare(arrivals, compute_tfidf, word_lists.needs_join)
    return target.replace(class_term_sums(tfidf_df), "complete", update_model)


def _tokenize_labelled_reviews(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    return preprocess(reviews.where(is_labelled(col("label"))), word_lists)
