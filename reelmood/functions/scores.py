"""Column expressions for margins, probabilities and evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, exp, greatest, lit, try_divide


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + exp(-value))


def predict(probability: Column) -> Column:
    """Predict class 1 if its probability exceeds 0.5, otherwise class 0."""
    return (probability > 0.5).cast("int")


def confidence(probability: Column) -> Column:
    """Return the probability of the predicted class."""
    return greatest(probability, 1 - probability)


def margin_to_prediction(margin: Column) -> Column:
    """Predict class 1 for a positive margin, otherwise class 0."""
    return (margin > 0).cast("int")


def margin_to_confidence(margin: Column) -> Column:
    """Return a confidence between 0.5 and 1 for a classifier that outputs only a margin."""
    return sigmoid(F.abs(margin))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_score(score: Column) -> Column:
    """Round to four decimal places using half-even rounding."""
    # The first rounding removes floating-point error that would otherwise break an exact tie.
    return bround(F.round(score, 14), 4)
