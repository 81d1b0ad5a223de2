"""Classify texts with one or more models and explain each prediction with its top terms."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    col,
    inline,
    lit,
    nullif,
    size,
    when,
)

from reelmood.functions.batches import group_into_lists, to_struct_array
from reelmood.functions.labels import TFIDF, format_percent, label_to_sentiment
from reelmood.functions.scores import (
    confidence,
    margin_to_confidence,
    margin_to_prediction,
    predict,
)
from reelmood.functions.text import token_preview
from reelmood.functions.vectors import SparseBatch
from reelmood.operators.frames import with_udf_barrier
from reelmood.operators.linear import Hyperplane, LinearModel, compute_margins
from reelmood.operators.preprocessing import WordLists, preprocess
from reelmood.operators.scoring import Model, ModelSet
from reelmood.operators.tfidf import Vocabulary

NUM_TOP_TERMS = 10
IMPACTS_SCHEMA = "array<struct<rank: int, term: string, impact: double>>"
ANALYSIS_COLUMNS = (
    "prediction",
    "sentiment",
    "confidence",
    "confidence_text",
    "top_terms",
    "token_preview",
)


class SentimentAnalyzer:
    """Scores and explains raw texts with a single model. Reusable across batch and streaming DataFrames.

    Explanations need one coefficient per term, so the model must be a single TF-IDF hyperplane, calibrated or
    not. For any other model, ``margin`` and ``known_terms`` are null and ``impacts`` is empty.
    """

    def __init__(
        self, word_lists: WordLists, model_set: ModelSet, top_terms: int = NUM_TOP_TERMS
    ):
        if len(model_set.models) != 1:
            raise ValueError("Texts are analyzed with one model at a time")
        self._plane = get_term_hyperplane(model_set.models[0])
        self._word_lists = word_lists
        self._classifier = model_set
        self._vocabulary = model_set.vocabulary
        self._top_terms = top_terms

    @property
    def needs_join(self) -> bool:
        """Whether the dictionary or the word vectors are too large to broadcast."""
        return self._word_lists.needs_join or self._classifier.needs_join

    def classify(self, texts: DataFrame) -> DataFrame:
        """Add ``margin``, ``prediction``, ``sentiment`` and ``confidence`` to a DataFrame with a ``text`` column.

        A text with no in-vocabulary terms is scored as a zero vector.
        """
        tokenized_df = preprocess(texts, self._word_lists)
        if self._plane is not None:
            return _with_margin_prediction(
                tokenized_df.withColumn("margin", self._margin), self._plane
            )
        scored_df = self._classifier.with_probabilities(
            with_udf_barrier(tokenized_df, "tokens"), *tokenized_df.columns
        )
        probability = col("probabilities")[0]
        predictions_df = _with_prediction(
            scored_df, predict(probability), confidence(probability)
        )
        return predictions_df.drop("probabilities").withColumn(
            "margin", lit(None).cast("double")
        )

    def analyze(self, texts: DataFrame) -> DataFrame:
        """Like ``classify``, but add all ``ANALYSIS_COLUMNS`` plus ``tokens``, ``known_terms`` and ``impacts``.

        ``impacts`` lists the ``rank``, ``term`` and ``impact`` of the in-vocabulary terms with the largest absolute
        coefficients. A text without impacts gets a token preview instead of top terms.
        """
        if self._plane is None:
            empty_explanation = {
                "known_terms": lit(None).cast("int"),
                "impacts": array().cast(IMPACTS_SCHEMA),
            }
            predictions_df = self.classify(texts).withColumns(empty_explanation)
        else:
            tokenized_df = with_udf_barrier(
                preprocess(texts, self._word_lists), "tokens"
            )
            explained_df = with_udf_barrier(
                tokenized_df.withColumn("explanation", self._explanation), "explanation"
            )
            predictions_df = _with_margin_prediction(
                explained_df.select(*tokenized_df.columns, "explanation.*"), self._plane
            )
        has_terms = size("impacts") > 0
        return predictions_df.withColumns(
            {
                "confidence_text": format_percent(col("confidence")),
                "top_terms": when(has_terms, array_join("impacts.term", ", ")),
                "token_preview": when(~has_terms, token_preview(col("tokens"))),
            }
        )

    @cached_property
    def _margin(self) -> Column:
        return compute_margins(
            self._vocabulary.spark,
            self._vocabulary.weights(col("tokens")),
            [self._plane],
        )[0]

    @cached_property
    def _explanation(self) -> Column:
        return _explain(
            self._vocabulary.weights(col("tokens")),
            self._vocabulary,
            self._plane,
            self._top_terms,
        )


def get_term_hyperplane(model: Model) -> Hyperplane | None:
    """Return the hyperplane of a single-member linear TF-IDF model, or None for any other model."""
    has_single_hyperplane = isinstance(model, LinearModel) and len(model.members) == 1
    return (
        model.members[0]
        if has_single_hyperplane and model.feature_set == TFIDF
        else None
    )


def with_model_predictions(
    tokenized_df: DataFrame, model_set: ModelSet, *keep_cols: str
) -> DataFrame:
    """Score with all models in one pass and return ``keep_cols``, a token ``preview`` and ``opinions``.

    ``opinions`` holds a struct of ``model``, ``probability`` and ``top_terms`` per model. ``top_terms`` is null
    if ``get_term_hyperplane`` returns None or the text has no in-vocabulary terms. Tokens and features are
    computed once for all models.
    """
    hyperplanes = [get_term_hyperplane(model) for model in model_set.models]
    features_df = model_set.with_features(
        with_udf_barrier(tokenized_df, "tokens"), *keep_cols
    )
    if any(hyperplane is not None for hyperplane in hyperplanes):
        features_df = with_udf_barrier(features_df, TFIDF)

    def format_top_terms(hyperplane: Hyperplane | None) -> Column:
        if hyperplane is None:
            return lit(None).cast("string")
        terms = _explain(col(TFIDF), model_set.vocabulary, hyperplane, NUM_TOP_TERMS)[
            "impacts"
        ]["term"]
        return nullif(array_join(terms, ", "), lit(""))

    predictions = arrays_zip(
        lit([model.name for model in model_set.models]).alias("model"),
        model_set.probabilities(features_df.sparkSession).alias("probability"),
        array(*map(format_top_terms, hyperplanes)).alias("top_terms"),
    )
    return features_df.select(
        *keep_cols,
        token_preview(col("tokens")).alias("preview"),
        predictions.alias("opinions"),
    )


def analyses_by_model(predictions_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``with_model_predictions`` output to one row per text and ``model``, with all ``ANALYSIS_COLUMNS``."""
    probability = col("probability")
    exploded_df = predictions_df.select(*keep_cols, "preview", inline("opinions"))
    analyses_df = _with_prediction(
        exploded_df, predict(probability), confidence(probability)
    ).withColumns(
        {
            "confidence_text": format_percent(col("confidence")),
            "token_preview": when(col("top_terms").isNull(), col("preview")),
        }
    )
    return analyses_df.select(*keep_cols, "model", *ANALYSIS_COLUMNS)


def _explain(
    weights: Column, vocabulary: Vocabulary, hyperplane: Hyperplane, k: int
) -> Column:
    """Return a struct of the ``margin``, the number of ``known_terms`` and the ``impacts`` of the top ``k`` terms."""
    intercept = hyperplane.intercept
    magnitudes = pa.table(
        {"term": vocabulary.terms, "strength": np.abs(hyperplane.coefficients)}
    )
    order = pc.sort_indices(
        magnitudes, [("strength", "descending"), ("term", "ascending")]
    ).to_numpy()
    model_bc = vocabulary.spark.sparkContext.broadcast(
        (vocabulary.terms, hyperplane.coefficients, order, np.argsort(order))
    )

    @arrow_udf(f"margin double, known_terms int, impacts {IMPACTS_SCHEMA}")
    def explain(vectors: pa.Array) -> pa.Array:
        terms, coefficients, sorted_indices, position_by_term = model_bc.value
        batch = SparseBatch(vectors, len(terms))
        positions = (
            np.sort(batch.rows * batch.width + position_by_term[batch.columns])
            % batch.width
        )
        ranks = (
            np.arange(len(positions)) - np.searchsorted(batch.rows, batch.rows) + 1
        ).astype(np.int32)
        is_top_k = ranks <= k
        top_indices = sorted_indices[positions[is_top_k]]
        impacts = to_struct_array(
            rank=ranks[is_top_k],
            term=terms.take(top_indices),
            impact=coefficients[top_indices],
        )
        return to_struct_array(
            margin=float(intercept) + batch.dot(coefficients),
            known_terms=vectors.field("indices").value_lengths(),
            impacts=group_into_lists(impacts, batch.rows[is_top_k], batch.height),
        )

    return explain(weights)


def _with_margin_prediction(df: DataFrame, hyperplane: Hyperplane) -> DataFrame:
    margin = col("margin")
    if hyperplane.sigmoid_slope is None and hyperplane.sigmoid_offset is None:
        return _with_prediction(
            df, margin_to_prediction(margin), margin_to_confidence(margin)
        )
    probability = hyperplane.probability(margin)
    return _with_prediction(df, predict(probability), confidence(probability))


def _with_prediction(
    df: DataFrame, prediction: Column, confidence_score: Column
) -> DataFrame:
    return df.withColumns(
        {
            "prediction": prediction,
            "sentiment": label_to_sentiment(prediction),
            "confidence": confidence_score,
        }
    )
