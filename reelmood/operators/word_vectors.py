"""Embed texts by mean pooling the vectors of their in-vocabulary words."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
)

from reelmood.functions.batches import (
    count_codes,
    in_slices,
    matrix_to_lists,
    row_numbers,
)
from reelmood.functions.labels import W2V
from reelmood.functions.vectors import mean_vector
from reelmood.operators.word_joins import skew_join_on_word, with_row_keys

# 200 MB of floats. The word vector table grows with the corpus, so larger tables are joined instead of broadcast.
MAX_BROADCAST_VALUES = 50_000_000


class WordVectors:
    """An embedding table of ``word`` and ``vector``, where all vectors have the same dimension."""

    feature_set = W2V

    def __init__(
        self, table: DataFrame, max_broadcast_values: int = MAX_BROADCAST_VALUES
    ):
        self.table = table.select("word", "vector")
        vector_size = size("vector")
        num_words, min_width, self.width = self.table.agg(
            count("*"), F.min(vector_size), F.max(vector_size)
        ).first()
        if not num_words or min_width != self.width:
            raise ValueError("The word vectors are missing or differ in length")
        self.needs_join = num_words * self.width > max_broadcast_values

    def transform(self, tokenized: DataFrame) -> DataFrame:
        """Add ``known_tokens``, the number of in-vocabulary tokens, and their mean vector ``w2v``.

        Unlike in MLlib, out-of-vocabulary tokens are excluded from the mean. A text with no in-vocabulary
        tokens gets a zero vector.
        """
        return (
            self._pool_by_join(tokenized)
            if self.needs_join
            else self._pool_by_lookup(tokenized)
        )

    @cached_property
    def _broadcast(self):
        table = self.table.toArrow().sort_by("word")
        embeddings = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, self.width)
        return self.table.sparkSession.sparkContext.broadcast(
            (table["word"].combine_chunks(), embeddings)
        )

    def _pool_by_lookup(self, tokenized: DataFrame) -> DataFrame:
        broadcast_vectors = self._broadcast

        @arrow_udf("array<double>")
        @in_slices
        def pool_vectors(token_lists: pa.Array) -> pa.Array:
            words, embeddings = broadcast_vectors.value
            rows, codes, counts = count_codes(
                pc.index_in(token_lists.flatten(), words), row_numbers(token_lists)
            )
            weights = counts / np.bincount(rows, counts)[rows]
            offsets = np.searchsorted(rows, np.arange(len(token_lists) + 1))
            means = np.zeros((len(token_lists), embeddings.shape[1]))
            for row, (start, end) in enumerate(pairwise(offsets)):
                means[row] = weights[start:end] @ embeddings[codes[start:end]]
            return matrix_to_lists(means)

        @arrow_udf("int")
        @in_slices
        def count_known(token_lists: pa.Array) -> pa.Array:
            in_vocab = pc.is_in(
                token_lists.flatten(), broadcast_vectors.value[0]
            ).to_numpy(zero_copy_only=False)
            return pa.array(
                np.bincount(
                    row_numbers(token_lists)[in_vocab], minlength=len(token_lists)
                ),
                pa.int32(),
            )

        return tokenized.withColumns(
            {"known_tokens": count_known("tokens"), W2V: pool_vectors("tokens")}
        )

    def _pool_by_join(self, tokenized: DataFrame) -> DataFrame:
        keyed = with_row_keys(tokenized)
        pooled = (
            skew_join_on_word(
                keyed.select("row_key", explode("tokens").alias("word")), self.table
            )
            .groupBy("row_key")
            .agg(
                count("*").cast("int").alias("known_tokens"),
                mean_vector(col("vector")).alias(W2V),
            )
        )
        return keyed.join(pooled, "row_key", "left").select(
            *tokenized.columns,
            coalesce("known_tokens", lit(0)).alias("known_tokens"),
            coalesce(W2V, array_repeat(lit(0.0), self.width)).alias(W2V),
        )
