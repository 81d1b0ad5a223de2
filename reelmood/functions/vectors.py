"""Feature vector helpers. Dense vectors are numeric arrays; sparse vectors are structs of indices and values."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, arrow_udf, col

from reelmood.functions.batches import row_numbers, to_struct_array
from reelmood.functions.labels import TFIDF

SPARSE_VECTOR_SCHEMA = "indices array<int>, values array<double>"


def to_sparse_entries(vector: Column) -> Column:
    """Convert a sparse vector to an array of ``(term_idx, weight)`` structs."""
    return arrays_zip(
        vector["indices"].alias("term_idx"), vector["values"].alias("weight")
    )


def mean_vector(vector: Column) -> Column:
    """Aggregate dense vectors into their element-wise mean."""
    return vector_to_array(Summarizer.mean(array_to_vector(vector)))


def to_ml_vector(feature_set: str, num_features: int) -> Column:
    """Convert a feature set's column to MLlib's vector type."""
    if feature_set != TFIDF:
        return array_to_vector(col(feature_set))

    @arrow_udf(VectorUDT())
    def as_sparse_vector(vectors: pa.Array) -> pa.Array:
        sparse_type = np.zeros(len(vectors), np.int8)
        size = np.full(len(vectors), num_features, np.int32)
        return to_struct_array(
            type=sparse_type,
            size=size,
            indices=vectors.field("indices"),
            values=vectors.field("values"),
        )

    return as_sparse_vector(feature_set)


class DenseBatch:
    """Executor-side matrix wrapper for an Arrow batch of dense vectors."""

    def __init__(self, vectors: pa.Array, num_features: int):
        self.matrix = vectors.flatten().to_numpy().reshape(len(vectors), num_features)

    def dot(self, coefficients: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, einsum gives identical results for identical rows regardless of batch position.
        return np.einsum("ij,j->i", self.matrix, coefficients)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        return np.einsum("i,ij->j", row_weights, self.matrix)


class SparseBatch:
    """Executor-side matrix wrapper for an Arrow batch of sparse vectors."""

    def __init__(self, vectors: pa.Array, num_features: int):
        self.height = len(vectors)
        self.width = num_features
        self.rows = row_numbers(vectors.field("indices"))
        self.columns = vectors.field("indices").flatten().to_numpy().astype(np.intp)
        self.values = vectors.field("values").flatten().to_numpy()

    @property
    def matrix(self) -> np.ndarray:
        dense = np.zeros((self.height, self.width))
        dense[self.rows, self.columns] = self.values
        return dense

    def dot(self, coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * coefficients[self.columns], self.height
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )


def as_matrix(vectors: pa.Array, num_features: int) -> DenseBatch | SparseBatch:
    return (SparseBatch if pa.types.is_struct(vectors.type) else DenseBatch)(
        vectors, num_features
    )
