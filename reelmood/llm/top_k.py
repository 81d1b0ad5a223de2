"""Exact top-k inner product search using branch and bound over a columnar layout (based on de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks of bounded size, and each task processes one block of each.
Candidates are stored by dimension, and scores are accumulated a few dimensions at a time. By the Cauchy-Schwarz
inequality, the remaining dimensions contribute at most the product of their norms. Pairs whose upper bound cannot
exceed the query's k-th best score are pruned, and the remaining pairs are compacted.
"""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from reelmood.llm.chunks import find_run_starts

# Approximate number of vector elements per query or candidate block.
BLOCK_CELLS = 1 << 19
DIMENSION_BLOCKS = 8
# Maximum number of queries and candidates a task compares at a time, sized to fit in the CPU cache.
TILE_QUERIES = 64
STRIPE_CANDIDATES = 1024
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering those pairs.
COMPACTION_THRESHOLD = 0.05
NO_SCORE = np.iinfo(np.int64).min


def quantize(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Rows whose embedding is null or contains a null, NaN or infinity are dropped.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings_df.where(is_finite).select("vec_id", vector.alias("vector"))


def top_k_search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 5,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by ``quantize``; other columns are ignored.
    Self-matches by id are excluded, and ties are broken by the smaller id. Shorter vectors are zero-padded.
    Rows with a null id or vector are dropped, and ids are deduplicated by keeping the smallest vector.
    Vectors large enough to risk overflowing a 64-bit score are rejected.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df, num_query_blocks, query_dim = _assign_blocks(
        queries_df, "query_block", block_cells
    )
    candidates_df, num_candidate_blocks, candidate_dim = _assign_blocks(
        candidates_df, "candidate_block", block_cells
    )
    queries_df = queries_df.withColumn(
        "candidate_block", _explode_block_ids(num_candidate_blocks)
    )
    candidates_df = candidates_df.withColumn(
        "query_block", _explode_block_ids(num_query_blocks)
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(
            query_table, candidate_table, max(query_dim, candidate_dim), k
        )

    block_cols = ("query_block", "candidate_block")
    cogrouped = queries_df.groupBy(*block_cols).cogroup(
        candidates_df.groupBy(*block_cols)
    )
    matches_df = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_blocks(
    vectors_df: DataFrame, block_col: str, block_cells: int
) -> tuple[DataFrame, int, int]:
    """Return the deduplicated rows with block ids, the number of blocks and the maximum vector dimension."""
    valid_df = vectors_df.select(
        col("vec_id").cast("long").alias("vec_id"), "vector"
    ).dropna()
    row_count, dim = valid_df.agg(
        F.count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    num_blocks = max(math.ceil(row_count * dim / block_cells), 1)
    deduped_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return (
        deduped_df.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        ),
        num_blocks,
        dim,
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


class ColumnarVectors(NamedTuple):
    """Vectors sorted by id and stored as one matrix per dimension block, with one column per vector."""

    ids: np.ndarray
    blocks: list[np.ndarray]
    # Norm of the dimensions after each block, per vector, rounded up.
    remaining: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> Self:
        order = np.argsort(ids)
        blocks = np.array_split(np.ascontiguousarray(matrix[order].T), DIMENSION_BLOCKS)
        squared_norms = [
            np.square(block, dtype=np.float64).sum(axis=0) for block in blocks
        ]
        suffix_sums = np.cumsum([np.zeros(len(ids)), *squared_norms[:0:-1]], axis=0)[
            ::-1
        ]
        return cls(ids[order], blocks, np.sqrt(suffix_sums) * (1 + 1e-9))

    def part(self, start: int, count: int) -> Self:
        selection = slice(start, start + count)
        return type(self)(
            self.ids[selection],
            [block[:, selection] for block in self.blocks],
            self.remaining[:, selection],
        )


def _search_block(
    query_table: pa.Table, candidate_table: pa.Table, dim: int, k: int
) -> pa.Table:
    matrices = [
        _to_matrix(table["vector"].combine_chunks(), dim)
        for table in (query_table, candidate_table)
    ]
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in matrices
    )
    if score_bound >= 2**62:
        raise ValueError(
            "The vectors are too large for exact 64-bit scores; quantize them with a smaller scale"
        )
    # float64 multiplication is much faster than int64 and is exact up to 2 ** 53.
    dtype = np.float64 if score_bound < 2**52 else np.int64
    queries, candidates = (
        ColumnarVectors.of(table["vec_id"].to_numpy(), matrix.astype(dtype))
        for table, matrix in zip((query_table, candidate_table), matrices)
    )
    tiles = (
        queries.part(start, TILE_QUERIES)
        for start in range(0, len(queries.ids), TILE_QUERIES)
    )
    matches = np.hstack(
        [
            np.empty((3, 0), np.int64),
            *(_search_tile(tile, candidates, k) for tile in tiles),
        ]
    )
    return pa.table(list(matches), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_tile(
    queries: ColumnarVectors, candidates: ColumnarVectors, k: int
) -> np.ndarray:
    """Return the top ``k`` matches per query as a (3, n) array of query ids, candidate ids and scores.

    Candidates are scanned in stripes by ascending id, so later ones must strictly exceed the k-th score.
    The first stripes are small because nothing can be pruned until a score threshold is established.
    """
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), NO_SCORE)
    offset = 0
    while offset < len(candidates.ids):
        stripe = candidates.part(offset, min(offset + 16 * k, STRIPE_CANDIDATES))
        offset += len(stripe.ids)
        top_k = np.hstack(
            [top_k, find_pairs_above_threshold(queries, stripe, thresholds)]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        starts = find_run_starts(top_k[0])
        ranks = np.arange(top_k.shape[1]) - np.repeat(
            starts, np.diff(starts, append=top_k.shape[1])
        )
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    top_k[0] = queries.ids[top_k[0]]
    return top_k


def find_pairs_above_threshold(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> np.ndarray:
    """Return pairs scoring above their query's threshold as a (3, n) array of query indices, candidate ids and scores."""
    block_iter = zip(
        queries.blocks, candidates.blocks, queries.remaining, candidates.remaining
    )
    dtype = queries.blocks[0].dtype
    min_scores = (thresholds + 1).astype(dtype)

    scores = np.zeros((len(queries.ids), len(candidates.ids)), dtype)
    for (
        query_block,
        candidate_block,
        query_tail_norms,
        candidate_tail_norms,
    ) in block_iter:
        scores += query_block.T @ candidate_block
        keep_mask = (
            scores
            + np.outer(query_tail_norms, candidate_tail_norms).astype(dtype, copy=False)
            >= min_scores[:, None]
        )
        if np.count_nonzero(keep_mask) <= COMPACTION_THRESHOLD * keep_mask.size:
            break

    query_idx, candidate_idx = np.nonzero(keep_mask)
    scores = scores[query_idx, candidate_idx]
    for (
        query_block,
        candidate_block,
        query_tail_norms,
        candidate_tail_norms,
    ) in block_iter:
        scores += np.einsum(
            "dp,dp->p", query_block[:, query_idx], candidate_block[:, candidate_idx]
        )
        keep_mask = (
            scores
            + (
                query_tail_norms[query_idx] * candidate_tail_norms[candidate_idx]
            ).astype(dtype)
            >= min_scores[query_idx]
        )
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        scores = scores[keep_mask]

    pairs = np.stack(
        [query_idx, candidates.ids[candidate_idx], scores.astype(np.int64)]
    )
    return pairs[:, queries.ids[query_idx] != pairs[1]]
