"""SentencePiece vocabulary loading and piece matching for lattice construction."""

import os
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from reelmood.llm.piece_lattice import Edges
from reelmood.sources.folders import hadoop_path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# SentencePiece represents a space with this character.
SPACE_MARKER = "▁"
# Scores are log probabilities quantized to integer multiples of this unit.
SCORE_UNIT = 1e-6


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: each piece's bytes (empty for control pieces) and score by id, plus the byte fallback ids."""

    spellings: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a model with byte fallback from a local path or URI, defaulting to the model in ``TOKENIZER_DIR``.

        Unigram scores are already log probabilities and are used directly. BPE models only have ranks, which
        are converted to log probabilities using Zipf's law, so the best path may differ from standard BPE merging.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        file_system, model_path = hadoop_path(
            spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
        )
        stream = file_system.open(model_path)
        try:
            model = SentencePieceProcessor(model_proto=bytes(stream.readAllBytes()))
        finally:
            stream.close()

        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        ids = list(range(model.get_piece_size()))
        spellings = [
            piece.replace(SPACE_MARKER, " ").encode()
            for piece in model.id_to_piece(ids)
        ]
        for piece_id in ids:
            if (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                spellings[piece_id] = b""
        for byte, piece_id in enumerate(byte_ids):
            spellings[piece_id] = bytes([byte])

        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls(
            spellings,
            np.round(scores / SCORE_UNIT).astype(np.int64),
            np.array(byte_ids, np.int32),
        )


class PieceMatcher:
    """Finds all piece matches in a byte string using a trie traversal vectorized over start positions."""

    def __init__(self, model: PieceModel):
        self._byte_ids = model.byte_ids
        fallback_ids = set(model.byte_ids.tolist())
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(model.spellings)
            if piece and piece_id not in fallback_ids
        }
        prefixes = sorted(
            {piece[:end] for piece in vocab for end in range(1, len(piece) + 1)}
        )
        states = {b"": -1} | {prefix: state for state, prefix in enumerate(prefixes)}
        # Transition table: each key packs (previous state, byte), and its position in the index is the next state.
        self._moves = pd.Index(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes],
            dtype=np.int64,
        )
        self._piece_at = np.array(
            [vocab.get(prefix, -1) for prefix in prefixes], np.int32
        )

        self._is_joinable = np.zeros((256, 256), bool)
        self._is_joinable[:, 0x80:0xC0] = True
        for left, right in {pair for piece in vocab for pair in pairwise(piece)}:
            self._is_joinable[left, right] = True

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions in ``[0, len(data)]`` that no piece or UTF-8 character can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def edges(self, data: np.ndarray, offsets: np.ndarray) -> Edges:
        """Return all piece matches between consecutive offsets, shortest first.

        Characters that have no piece of their own use byte fallback.
        """
        char_starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        char_lengths = np.zeros(len(data), np.int8)
        char_lengths[char_starts] = np.diff(char_starts, append=len(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True

        matches, in_vocab = [], np.zeros(len(data), bool)
        starts = char_starts
        states = np.full(len(char_starts), -1)
        length = 0
        while len(starts):
            states = self._moves.get_indexer(states * 256 + data[starts + length])
            starts = starts[states >= 0]
            states = states[states >= 0]
            length = length + 1
            piece_ids = self._piece_at[states]
            match_starts = starts[piece_ids >= 0]
            matches.append(
                Edges(
                    match_starts,
                    np.full(len(match_starts), length, np.int32),
                    piece_ids[piece_ids >= 0],
                )
            )
            in_vocab[match_starts[char_lengths[match_starts] == length]] = True
            can_extend = ~is_boundary[starts + length]
            starts = starts[can_extend]
            states = states[can_extend]

        fallback_starts = np.flatnonzero(
            np.repeat(~in_vocab[char_starts], char_lengths[char_starts])
        ).astype(np.int32)
        fallback = Edges(
            fallback_starts,
            np.ones(len(fallback_starts), np.int32),
            self._byte_ids[data[fallback_starts]],
        )
        return Edges(*map(np.concatenate, zip(fallback, *matches)))
