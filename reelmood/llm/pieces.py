"""Encode texts as N-best SentencePiece id sequences and decode ids back to text.

Texts are split into segments, usually words, at boundaries that no piece can span. One lattice is built per
distinct segment in a chunk. A text's N best paths can only differ in the N - 1 segments whose second-best
paths have the smallest loss, so the backward search is limited to those segments.
"""

from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    inline,
    lit,
    posexplode,
    reverse,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelmood.functions.batches import to_struct_array
from reelmood.llm.chunks import (
    chunk_ranges,
    expand_ranges,
    map_texts,
    lengths_to_offsets,
)
from reelmood.llm.piece_lattice import Lattices
from reelmood.llm.piece_model import SCORE_UNIT, PieceMatcher, PieceModel

TOKEN_IDS_TYPE = pa.list_(pa.int32())
EDIT_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "ids": TOKEN_IDS_TYPE})
ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT_TYPE)})
)
ENCODING_TYPE = pa.struct(
    {
        "ids": TOKEN_IDS_TYPE,
        "score": pa.float64(),
        "alternatives": ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)


def encode(text: Column, model: PieceModel, n_best: int = 4) -> Column:
    """Tokenize text into a struct of the best ``ids``, their log probability ``score`` and ranked ``alternatives``.

    Up to ``n_best - 1`` alternatives are returned. Each has a ``score`` and a list of ``edits`` to the best
    sequence, where an edit replaces the range ``[start, end)`` with its own ``ids``. Ties are ordered
    deterministically. The standard leading space is added and no normalization is applied, so ``decode``
    restores the text exactly; ``round_trip`` holds the result of checking this. Empty text yields no ids,
    and null text yields null ids and a null score.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    matcher = PieceMatcher(model)
    scores = model.scores
    decode_table = _build_decode_table(model)

    def encode_pieces(texts: pa.Array) -> pa.Array:
        fields = _encode_chunk(texts, matcher, scores, n_best)
        return to_struct_array(
            **fields,
            round_trip=pc.equal(
                _decode_chunk(fields["ids"], decode_table), texts
            ).fill_null(True)
        )

    return map_texts(encode_pieces, text, from_arrow_type(ENCODING_TYPE))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text and remove the leading space. Null input returns null.

    Control pieces and null or unknown ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    decode_chunk = partial(_decode_chunk, spellings=_build_decode_table(model))

    @arrow_udf("string")
    def decode_pieces(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decode_chunk(lists[rows]) for rows in chunk_ranges(lists.value_lengths())]
        )

    return decode_pieces(ids)


def encode_documents(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Return only ``doc_id``, the ``encode`` fields and ``n_tokens`` for every row, including duplicates."""
    encoded = docs.select("doc_id", inline(array(encode(col("text"), model, n_best))))
    return encoded.withColumn(
        "n_tokens", coalesce(array_size("ids"), lit(0)).cast("long")
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode_documents`` output into one row per path, with ``doc_id``, ``rank``, ``score`` and ``ids``."""
    best_path = struct("score", array().alias("edits"))
    paths = posexplode(concat(array(best_path), "alternatives")).alias("place", "path")

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit["start"]),
            edit["ids"],
            F.slice(ids, edit["end"] + 1, size(ids)),
        )

    edited_ids = aggregate(reverse("path.edits"), "ids", apply_edit).alias("ids")
    ranked = encoded.select("doc_id", "ids", paths)
    return ranked.select(
        "doc_id", (col("place") + 1).alias("rank"), "path.score", edited_ids
    )


def _get_string_buffers(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's data buffer and string offsets. The array must not be a slice of another."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    return np.frombuffer(strings.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray, mask_source: pa.Array
) -> pa.Array:
    """Build a list array from offsets and values, with nulls wherever ``mask_source`` is null."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values, mask=mask_source.is_null()
    )


def _build_decode_table(model: PieceModel) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing empty entry for out-of-vocabulary ids."""
    return pa.array([*model.spellings, b""], pa.binary())


def _decode_chunk(lists: pa.Array, spellings: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    pieces = spellings.take(
        np.where((ids >= 0) & (ids < len(spellings)), ids, len(spellings) - 1)
    )
    joined = pc.binary_join(
        _build_list_array(
            lengths_to_offsets(lists.value_lengths().fill_null(0)), pieces, lists
        ),
        b"",
    ).to_pylist()
    return pa.array(
        [text and text.removeprefix(b" ").decode(errors="replace") for text in joined],
        pa.string(),
    )


def _split_into_segments(
    texts: pa.Array, matcher: PieceMatcher
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded segments of all texts and each text's offset into them."""
    prefixed_texts = [
        b" " + text if text else b""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data, text_offsets = _get_string_buffers(
        pa.array(prefixed_texts, pa.large_binary())
    )
    is_boundary = matcher.forced_cuts(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return segments.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def _encode_chunk(
    texts: pa.Array, matcher: PieceMatcher, scores: np.ndarray, n_best: int
) -> dict[str, pa.Array]:
    segments, text_offsets = _split_into_segments(texts, matcher)
    data, offsets = _get_string_buffers(segments.dictionary)
    lattices = Lattices(offsets, matcher.edges(data, offsets), scores)
    path_pieces, path_offsets, second_best_losses = lattices.best_paths()

    segment_ids = segments.indices.to_numpy()
    id_counts = np.diff(path_offsets)[segment_ids]
    ids = path_pieces[expand_ranges(path_offsets[segment_ids], id_counts)]
    id_offsets = lengths_to_offsets(id_counts)
    text_scores = np.diff(
        lengths_to_offsets(lattices.best_scores[segment_ids])[text_offsets]
    )
    losses = second_best_losses[segment_ids]

    def find_alternatives(
        first_segment: int, end_segment: int, best_score: int
    ) -> list[dict]:
        if first_segment == end_segment or n_best == 1:
            return []
        candidate_indices = first_segment + np.sort(
            np.argsort(losses[first_segment:end_segment], kind="stable")[: n_best - 1]
        )
        starts, ends = (
            (id_offsets[indices] - id_offsets[first_segment]).tolist()
            for indices in (candidate_indices, candidate_indices + 1)
        )
        (_, best_path), *alternative_paths = islice(
            lattices.ranked_paths(segment_ids[candidate_indices]), n_best
        )
        return [
            {
                "score": (best_score - loss) * SCORE_UNIT,
                "edits": [
                    (start, stop, new)
                    for start, stop, old, new in zip(starts, ends, best_path, path)
                    if new != old
                ],
            }
            for loss, path in alternative_paths
        ]

    alternatives = [
        find_alternatives(*bounds, score)
        for bounds, score in zip(pairwise(text_offsets.tolist()), text_scores.tolist())
    ]
    return {
        "ids": _build_list_array(id_offsets[text_offsets], ids, texts),
        "score": pa.array(
            text_scores * SCORE_UNIT,
            mask=texts.is_null().to_numpy(zero_copy_only=False),
        ),
        "alternatives": pa.array(alternatives, ALTERNATIVES_TYPE),
    }
