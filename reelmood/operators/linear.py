"""Linear classifiers. Naive Bayes, logistic regression and the SVM share this representation for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from reelmood.functions.batches import matrix_to_lists
from reelmood.functions.scores import sigmoid
from reelmood.functions.vectors import as_matrix

# 400 MB of doubles. The coefficient count scales with the number of features, not the corpus size.
MAX_BROADCAST_COEFFICIENTS = 50_000_000


@dataclass(frozen=True, eq=False)
class Hyperplane:
    """A linear decision function with optional sigmoid calibration of its margin."""

    intercept: float
    coefficients: np.ndarray
    fold: int = 0
    sigmoid_slope: float | None = None
    sigmoid_offset: float | None = None

    def probability(self, margin: Column) -> Column:
        slope = 1.0 if self.sigmoid_slope is None else self.sigmoid_slope
        return sigmoid(slope * margin + (self.sigmoid_offset or 0.0))


@dataclass(frozen=True)
class LinearModel:
    """A named classifier that averages its members' probabilities. ``order`` is its sort position in reports."""

    name: str
    feature_set: str
    members: tuple[Hyperplane, ...]
    order: int = 1

    @property
    def width(self) -> int:
        feature_counts = {len(member.coefficients) for member in self.members}
        if len(feature_counts) != 1:
            raise ValueError(
                f"The folds of model '{self.name}' differ in their number of coefficients"
            )
        return feature_counts.pop()


def compute_margins(
    spark: SparkSession, features: Column, hyperplanes: Sequence[Hyperplane]
) -> Column:
    """Return an array column with the feature vector's margin for each hyperplane."""
    if (
        sum(len(hyperplane.coefficients) for hyperplane in hyperplanes)
        > MAX_BROADCAST_COEFFICIENTS
    ):
        raise ValueError(
            "The models hold too many coefficients for one pass; score with fewer models at a time"
        )
    hyperplanes_bc = spark.sparkContext.broadcast(
        [(hyperplane.intercept, hyperplane.coefficients) for hyperplane in hyperplanes]
    )
    num_features = len(hyperplanes[0].coefficients)

    @arrow_udf("array<double>")
    def linear_margins(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, num_features)
        margins = [
            float(intercept) + matrix.dot(coefficients)
            for intercept, coefficients in hyperplanes_bc.value
        ]
        return matrix_to_lists(np.column_stack(margins))

    return linear_margins(features)


def predict_linear_probabilities(
    spark: SparkSession, features: Column, models: Sequence[LinearModel]
) -> dict[LinearModel, Column]:
    """Return each model's positive-class probability, computing all margins in one pass over the features."""
    hyperplanes = [member for model in models for member in model.members]
    margins = compute_margins(spark, features, hyperplanes)
    return {
        model: sum(
            member.probability(margins[hyperplanes.index(member)])
            for member in model.members
        )
        / len(model.members)
        for model in models
    }
