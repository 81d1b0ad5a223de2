"""The featurized training data used to fit every classifier."""

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from reelmood.functions.labels import CLASS_NAMES, TFIDF
from reelmood.functions.vectors import to_ml_vector
from reelmood.operators.tfidf import Vocabulary
from reelmood.operators.word_vectors import WordVectors
from reelmood.sources.scratch import materialize

# Iterative fits launch one task per partition per iteration; with fewer rows, scheduling overhead dominates.
MIN_ROWS_PER_TASK = 10_000


def count_classes(labelled: DataFrame) -> dict[int, int]:
    """Count the training reviews per label, raising ``ValueError`` if either class is missing."""
    class_sizes = dict(labelled.groupBy("label").count().collect())
    for label, name in CLASS_NAMES.items():
        if label not in class_sizes:
            raise ValueError(
                f"Cannot train a classifier: there is no {name} training review (label {label})"
            )
    return class_sizes


@dataclass(frozen=True)
class TrainingSet:
    """Reviews with ``review_id``, ``label``, optional ``fold``, and ``width`` features in the column ``feature_set``."""

    rows: DataFrame
    feature_set: str
    width: int
    class_sizes: dict[int, int]
    is_stored: bool = False

    @classmethod
    def of(
        cls, tokenized: DataFrame, featurizer: Vocabulary | WordVectors
    ) -> "TrainingSet":
        """Featurize labelled reviews, raising ``ValueError`` if either class is missing."""
        class_sizes = count_classes(tokenized)
        keep_cols = [
            name for name in ("review_id", "label", "fold") if name in tokenized.columns
        ]
        rows = featurizer.transform(tokenized).select(
            *keep_cols, featurizer.feature_set
        )
        return cls(rows, featurizer.feature_set, featurizer.width, class_sizes)

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def useful_tasks(self) -> int:
        """The maximum useful parallelism for one pass over the rows."""
        return max(2, math.ceil(self.size / MIN_ROWS_PER_TASK))

    def stored(self) -> "TrainingSet":
        """Return the training set with its features materialized, for reuse across passes or fits."""
        return (
            self
            if self.is_stored
            else replace(self, rows=materialize(self.rows, "features"), is_stored=True)
        )

    def for_mllib(self) -> DataFrame:
        """Return the ``label`` and ``features`` columns that MLlib estimators expect."""
        return self.rows.select(
            "label", to_ml_vector(self.feature_set, self.width).alias("features")
        )

    @cached_property
    def stored_for_mllib(self) -> DataFrame:
        """The ``for_mllib`` output backed by materialized data, so repeated fits do not rerun Python UDFs."""
        return (
            materialize(self.for_mllib(), "vectors")
            if self.feature_set == TFIDF
            else self.stored().for_mllib()
        )
