import math

import numpy as np
import pyarrow as pa
import pytest

from reelmood.llm.jobs import nearest_embeddings
from reelmood.llm.top_k import ColumnarVectors, find_pairs_above_threshold, top_k_search
from tests.llm.corpus import write_table
from tests.support import collect_sorted_rows


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k=5):
    results = []
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def write_embeddings(data_dir, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return write_table(data_dir, "embeddings", **columns)


@pytest.mark.parametrize(
    ("spread", "block_cells"), [(2, 900), (200, 1 << 19), (1 << 28, 9000)]
)
def test_blocked_search_with_pruning_matches_brute_force(spark, spread, block_cells):
    matrix = np.random.default_rng(spread).integers(-spread, spread, (1500, 19))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -100))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": list(vectors), "vector": list(vectors.values())})
    )
    result_df = top_k_search(
        vectors_df.where("vec_id % 25 = 0"), vectors_df, block_cells=block_cells
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, range(-100, 1400, 25)
    )


def test_returns_only_pairs_above_threshold():
    matrix = np.random.default_rng(1).integers(-50, 50, (400, 32)).astype(float)
    candidates = ColumnarVectors.of(np.arange(400), matrix)
    scores = matrix[:10] @ matrix.T
    thresholds = np.sort(scores, axis=1)[:, -4].astype(np.int64)
    expected = [
        (query_id, vec_id, scores[query_id, vec_id])
        for query_id, vec_id in np.argwhere(scores > thresholds[:, None])
    ]
    actual = find_pairs_above_threshold(candidates.part(0, 10), candidates, thresholds)
    assert sorted(map(tuple, actual.T)) == [
        pair for pair in expected if pair[0] != pair[1]
    ]


def test_handles_edge_case_vectors(spark, tmp_path):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [0.5]),
        (3, []),
        (50, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (100, None),
        (150, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    quantized_vectors = {0: [256, -1], 1: [128, 128], 2: [128], 3: [], 50: [-256, 0]}
    result_df = nearest_embeddings(
        spark, write_embeddings(tmp_path, valid_rows + invalid_rows)
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        quantized_vectors, [0, 50]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    assert nearest_embeddings(spark, write_embeddings(tmp_path, rows)).collect() == []
