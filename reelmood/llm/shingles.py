"""Build word shingles for a batch of texts, as hashes for sketching or integer ids for exact comparison.

Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size
yields a single shingle of all its words, and a text with no words yields none.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelmood.functions.batches import row_numbers
from reelmood.llm.chunks import expand_ranges, lengths_to_offsets, find_run_starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def build_hashed_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and the per-text offsets into it."""
    vocabulary, word_ids, starts, offsets = _build_shingle_windows(texts, shingle_size)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, [*word_bytes, b""]), np.uint64)[
        word_ids
    ]
    hashes = word_hashes
    for shift in range(1, shingle_size):
        hashes = mix64(hashes[:-1]) + word_hashes[shift:]
    return _deduplicate_per_text(hashes[starts], offsets)


def build_exact_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``build_hashed_shingle_sets``, but return compact, collision-free ids valid only within this batch."""
    vocabulary, word_ids, starts, offsets = _build_shingle_windows(texts, shingle_size)
    shingle_ids = word_ids[starts]
    for shift in range(1, shingle_size):
        shingle_ids, _ = pd.factorize(
            shingle_ids * (len(vocabulary) + 1) + word_ids[starts + shift]
        )
    return _deduplicate_per_text(shingle_ids, offsets)


def _build_shingle_windows(
    texts: pa.Array, shingle_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, dictionary-encoded words, shingle start positions and per-text shingle offsets.

    Short texts are padded to the shingle size with an out-of-vocabulary id.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        row_numbers(tokens)[is_word.to_numpy(zero_copy_only=False)],
        minlength=len(texts),
    )

    padded_lengths = np.maximum(word_counts, shingle_size)
    word_offsets = lengths_to_offsets(padded_lengths)
    word_ids = np.full(word_offsets[-1], len(encoded.dictionary))
    word_ids[expand_ranges(word_offsets[:-1], word_counts)] = encoded.indices.to_numpy()
    shingle_counts = np.where(word_counts > 0, padded_lengths - shingle_size + 1, 0)
    return (
        encoded.dictionary,
        word_ids,
        expand_ranges(word_offsets[:-1], shingle_counts),
        lengths_to_offsets(shingle_counts),
    )


def _deduplicate_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = np.zeros(len(values) + 1, bool)
    is_first_occurrence[find_run_starts(values)] = is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
