"""Extract terms (unigrams and bigrams) from token lists.

The column expressions evaluate their argument several times, so pass a column reference rather than an expression.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, greatest, length, lit, size, when, zip_with

from reelmood.functions.batches import row_numbers

MIN_TERM_LENGTH = 2


def filter_short_tokens(tokens: Column) -> Column:
    """Drop tokens that are too short to form terms, i.e. single-letter lemmas."""
    return F.filter(tokens, lambda token: length(token) >= MIN_TERM_LENGTH)


def bigrams(words: Column) -> Column:
    """Build bigrams by joining adjacent words with a space."""
    count = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda left, right: concat(left, lit(" "), right),
    )


def ngrams(words: Column) -> Column:
    """Return the unigrams followed by the bigrams."""
    return concat(words, bigrams(words))


def term_words(term: Column) -> Column:
    """Return 1 for a unigram and 2 for a bigram."""
    return when(term.contains(" "), 2).otherwise(1)


def batch_terms(token_lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all unigrams and bigrams in an Arrow batch of token lists, along with their row indices."""
    tokens = token_lists.flatten()
    length_mask = pc.utf8_length(tokens).to_numpy() >= MIN_TERM_LENGTH
    words = tokens.filter(length_mask)
    row_indices = row_numbers(token_lists)[length_mask]
    same_row = row_indices[:-1] == row_indices[1:]
    bigram_terms = pc.binary_join_element_wise(
        words[:-1], words[1:], pa.scalar(" ", words.type)
    ).filter(same_row)
    return pa.concat_arrays([words, bigram_terms]), np.concatenate(
        [row_indices, row_indices[1:][same_row]]
    )
