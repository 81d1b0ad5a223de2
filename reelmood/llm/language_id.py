"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, taken from lowercased, space-padded
words. Each document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from reelmood.functions.batches import to_struct_array
from reelmood.llm.chunks import (
    chunk_ranges,
    limit_arrow_batch_size,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
)
from reelmood.operators.frames import collect_if_small

UNDETERMINED_LANGUAGE = "und"
MAX_PROFILE_ENTRIES = 1_000_000
SPACE_CODE_POINT = ord(" ")
# N-grams are packed into integers at 16 bits per character, so shorter ones sort first. Letters above U+FFFF
# share the 2,048 surrogate code points, which never appear in valid text.
CHARACTER_BITS = 16
NGRAM_BITS = 3 * CHARACTER_BITS


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-grams, most frequent first. ``profile_size`` sets the penalty for a missing n-gram."""

    grams: Mapping[str, Sequence[int]]
    profile_size: int

    @classmethod
    def fit(cls, labelled_docs: DataFrame, profile_size: int = 1000) -> Self:
        """Fit profiles on the full ``text`` of every row that has a ``lang``. Other rows and columns are ignored.

        Frequency ties are broken by n-gram length and then by code points.
        """
        limit_arrow_batch_size(labelled_docs.sparkSession)
        texts = labelled_docs.select(
            col("text").cast("string"), col("lang").cast("string")
        ).dropna()
        counts = texts.mapInArrow(
            _count_ngrams_by_language, "lang string, gram bigint, count bigint"
        )
        totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("count"), "gram")
        )
        ranked = totals.withColumn("rank", rank).where(col("rank") <= profile_size)
        entries = collect_if_small(
            ranked.select("lang", "rank", "gram"), MAX_PROFILE_ENTRIES
        )
        if entries is None:
            raise ValueError(
                f"The profiles exceed {MAX_PROFILE_ENTRIES} entries; check lang or lower profile_size"
            )
        by_language = entries.to_pandas().sort_values("rank").groupby("lang")["gram"]
        return cls(
            {language: ngrams.tolist() for language, ngrams in by_language},
            profile_size,
        )

    def identify(self, text: Column, doc_profile_size: int = 300) -> Column:
        """Return a struct of the nearest ``lang`` and its ``score``, defined as 1 - distance / maximum distance.

        The distance sums the rank differences between the text's ``doc_profile_size`` most frequent n-grams
        and the language profile. Ties go to the language that sorts first. Text that is null or has no
        letters gets ``und`` and 0, as does all text if no profiles were fitted.
        """
        languages = sorted(self.grams)
        profiles = [np.array(self.grams[language], np.int64) for language in languages]
        penalty = max(self.profile_size, doc_profile_size)

        def identify_language(texts: pa.Array) -> pa.Array:
            sizes, distances = _compute_out_of_place_distances(
                texts, profiles, doc_profile_size, penalty
            )
            max_distances = np.maximum(sizes, 1) * penalty
            # Append a fallback row for "und", selected only when a text has no n-grams or there are no profiles.
            distances = np.vstack([*distances, np.where(sizes > 0, max_distances, -1)])
            score = np.where(sizes > 0, 1 - distances.min(axis=0) / max_distances, 0.0)
            return to_struct_array(
                lang=pa.array([*languages, UNDETERMINED_LANGUAGE]).take(
                    distances.argmin(axis=0)
                ),
                score=score,
            )

        return map_texts(identify_language, text, "lang string, score double")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.2) -> DataFrame:
        """Filter to rows whose language score exceeds ``min_score``. Texts without letters are dropped.

        If no profiles were fitted, every text that contains a letter is kept.
        """
        if not self.grams:
            return docs.where(col("text").rlike(r"\p{L}"))
        return docs.where(self.identify(col("text"))["score"] > min_score)


def count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct n-gram per group of texts, returning parallel arrays of group id, n-gram and count.

    Group ids must be below 2 ** 15. Within a group, n-grams are in ascending order.
    """
    padded = [f" {text.lower()} " for text in texts.fill_null("").to_pylist()]
    char_codes = _encode_letters(
        np.frombuffer(f"{''.join(padded)}  ".encode("utf-32-le"), np.int32)
    )
    keys = np.repeat(group_ids.astype(np.int64), [len(text) for text in padded])
    for offset in range(3):
        keys <<= CHARACTER_BITS
        keys |= char_codes[offset : offset + len(keys)]
    # Sorting the trigrams also sorts their prefixes, so one sort covers all n-gram lengths.
    keys.sort()

    results, counts = [], np.ones(len(keys), np.int64)
    for length in (3, 2, 1):
        starts = find_run_starts(keys)
        keys = keys[starts]
        counts = np.add.reduceat(counts, starts)
        ngrams = keys & ((1 << length * CHARACTER_BITS) - 1)
        if length == 3:
            in_word = (ngrams >> CHARACTER_BITS) & 0xFFFF != SPACE_CODE_POINT
        else:
            in_word = (ngrams != SPACE_CODE_POINT) & (
                ngrams != SPACE_CODE_POINT << CHARACTER_BITS | SPACE_CODE_POINT
            )
        results.append(
            (keys[in_word] >> length * CHARACTER_BITS, ngrams[in_word], counts[in_word])
        )
        keys = keys >> CHARACTER_BITS
    return tuple(np.concatenate(column) for column in zip(*reversed(results)))


def _encode_letters(code_points: np.ndarray) -> np.ndarray:
    """Map letters to 16-bit codes and all other characters to a space."""
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    letters = unique_code_points[
        [chr(code).isalpha() for code in unique_code_points.tolist()]
    ]
    lookup = np.full(unique_code_points[-1] + 1, SPACE_CODE_POINT, np.uint16)
    lookup[letters] = np.where(letters > 0xFFFF, 0xD800 + letters % 2048, letters)
    return lookup[code_points]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for chunk in chunk_ranges(pc.binary_length(batch["text"])):
            languages = batch["lang"][chunk].dictionary_encode()
            group_ids, ngrams, counts = count_ngrams(
                batch["text"][chunk], languages.indices.to_numpy()
            )
            partial_counts.append(
                pa.table(
                    {
                        "lang": languages.dictionary.take(group_ids),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _compute_out_of_place_distances(
    texts: pa.Array, profiles: Sequence[np.ndarray], doc_profile_size: int, penalty: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's profile size and, per language, an array of distances to the texts."""
    row_ids, ngrams, counts = count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort((row_ids << NGRAM_BITS) - counts, kind="stable")
    sizes = np.bincount(row_ids, minlength=len(texts))
    ranks = np.arange(len(row_ids)) - np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    top_indices = order[ranks < doc_profile_size]
    ranks = ranks[ranks < doc_profile_size]
    row_ids, (ngram_ids, unique_ngrams) = row_ids[top_indices], pd.factorize(
        ngrams[top_indices]
    )

    distances = []
    for profile in profiles:
        profile_ranks = pd.Index(profile).get_indexer(unique_ngrams)[ngram_ids]
        distances.append(
            np.bincount(
                row_ids,
                np.where(profile_ranks < 0, penalty, np.abs(profile_ranks - ranks)),
                len(texts),
            )
        )
    return np.minimum(sizes, doc_profile_size), distances
