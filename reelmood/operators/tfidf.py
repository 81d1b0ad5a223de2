"""Compute TF-IDF weights using a fixed vocabulary."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, inline

from reelmood.functions.batches import (
    count_codes,
    group_into_lists,
    in_slices,
    to_struct_array,
)
from reelmood.functions.labels import TFIDF
from reelmood.functions.terms import batch_terms
from reelmood.functions.vectors import SPARSE_VECTOR_SCHEMA, to_sparse_entries
from reelmood.operators.frames import collect_if_small
from reelmood.operators.vocabulary import build_vocabulary

# Upper limit on the vocabulary size, which is configured and does not grow with the corpus.
MAX_VOCABULARY_SIZE = 2_000_000


def normalized_tfidf_weights(
    rows: np.ndarray, tf: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute ``(1 + ln tf) * idf``, L2-normalized per row index in ``rows``."""
    raw_weights = (1 + np.log(tf)) * idf
    return raw_weights / np.sqrt(np.bincount(rows, raw_weights * raw_weights))[rows]


class Vocabulary:
    """Feature terms and their ``idf``, collected once from a table and broadcast for TF-IDF weighting."""

    feature_set = TFIDF
    needs_join = False

    def __init__(self, terms: DataFrame):
        table = collect_if_small(terms, MAX_VOCABULARY_SIZE)
        if table is None:
            raise ValueError(
                f"A vocabulary may hold at most {MAX_VOCABULARY_SIZE} terms"
            )
        if table.num_rows == 0:
            raise ValueError(
                "The vocabulary is empty: no term was saved, or none meets the document frequency limits"
            )
        self.spark = terms.sparkSession
        self._table = table.sort_by("term_idx")
        self.width = table.num_rows
        self.terms = self._table["term"].combine_chunks()
        if not np.array_equal(self._table["term_idx"], np.arange(self.width)):
            raise ValueError(
                "term_idx must number the vocabulary's terms from 0, without gaps or repeats"
            )

    @classmethod
    def fit(cls, tokenized: DataFrame, **limits) -> "Vocabulary":
        """Fit a vocabulary on the ``tokens`` column."""
        return cls(build_vocabulary(tokenized, **limits))

    @cached_property
    def table(self) -> DataFrame:
        """The vocabulary table as a DataFrame."""
        return self.spark.createDataFrame(self._table)

    @property
    def idf(self) -> np.ndarray:
        return self._table["idf"].to_numpy()

    @cached_property
    def _broadcast(self):
        """Broadcast variable holding the terms and their IDF values, both in ``term_idx`` order."""
        return self.spark.sparkContext.broadcast((self.terms, self.idf))

    def weights(self, tokens: Column) -> Column:
        """Return an L2-normalized sparse vector of ``(1 + ln tf) * idf`` for a text's in-vocabulary terms."""
        broadcast_vocab = self._broadcast

        @arrow_udf(SPARSE_VECTOR_SCHEMA)
        @in_slices
        def compute_tfidf(token_lists: pa.Array) -> pa.Array:
            vocab_terms, idf = broadcast_vocab.value
            terms, term_rows = batch_terms(token_lists)
            rows, indices, tf = count_codes(pc.index_in(terms, vocab_terms), term_rows)
            values = normalized_tfidf_weights(rows, tf, idf[indices])
            return to_struct_array(
                indices=group_into_lists(
                    pa.array(indices, pa.int32()), rows, len(token_lists)
                ),
                values=group_into_lists(pa.array(values), rows, len(token_lists)),
            )

        return compute_tfidf(tokens)

    def coverage(self, tokens: Column) -> Column:
        """Count a text's total (``terms``) and in-vocabulary (``known``) terms, including duplicates."""
        broadcast_vocab = self._broadcast

        @arrow_udf("terms bigint, known bigint")
        @in_slices
        def count_known(token_lists: pa.Array) -> pa.Array:
            terms, rows = batch_terms(token_lists)
            in_vocab = pc.is_in(terms, broadcast_vocab.value[0]).to_numpy(
                zero_copy_only=False
            )
            num_texts = len(token_lists)
            return to_struct_array(
                terms=np.bincount(rows, minlength=num_texts),
                known=np.bincount(rows[in_vocab], minlength=num_texts),
            )

        return count_known(tokens)

    def transform(self, tokenized: DataFrame) -> DataFrame:
        """Add the ``tfidf`` column. A text with no in-vocabulary terms gets an empty vector."""
        return tokenized.withColumn(TFIDF, self.weights(col("tokens")))

    def term_weights(self, tokenized: DataFrame, *keep_cols: str) -> DataFrame:
        """Return one row per text and in-vocabulary term, with ``term``, ``term_idx``, ``weight`` and ``keep_cols``."""
        entries = self.transform(tokenized).select(
            *keep_cols, inline(to_sparse_entries(col(TFIDF)))
        )
        joined = entries.join(
            broadcast(self.table.select("term", "term_idx")), "term_idx"
        )
        return joined.select(*keep_cols, "term", "term_idx", "weight")
