import random
import re
from itertools import combinations

import numpy as np
import pytest

from reelmood.llm.chunks import lengths_to_offsets
from reelmood.llm.components import connected_components
from reelmood.llm.jobs import near_duplicate_report
from reelmood.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from reelmood.llm.similarity_sketch import EMPTY_SLOT, sketch_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    random_text,
    write_documents,
)


def min_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


def brute_force_clusters(texts, shingle_size, threshold_pct):
    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        }

    shingle_sets = list(map(get_shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (src, dst)
        for (src, a), (dst, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return list(
        zip(map(len, shingle_sets), min_component_ids(range(len(shingle_sets)), edges))
    )


def sketch(*sets, size=128):
    return sketch_sets(
        np.concatenate(sets),
        lengths_to_offsets([len(elements) for elements in sets]),
        size,
    )


@pytest.mark.parametrize("size", [1, 4, 30, 2000])
def test_sketches_are_dense_mergeable_and_estimate_jaccard(size):
    estimates = []
    for elements in np.random.default_rng(size).integers(
        0, 2**64, (40, 4 * size), np.uint64
    ):
        left, right, union, singleton = sketch(
            elements[: 3 * size], elements[size:], elements, elements[:1]
        )
        assert EMPTY_SLOT not in left and EMPTY_SLOT not in singleton
        assert np.array_equal(np.minimum(left, right), union)
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.025)
    assert np.std(estimates) < 0.06


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], node) for node in nodes[61:190]),
        *[nodes[198:]] * 2,
    ]
    component_ids = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert [component_ids.get(node, node) for node in range(200)] == min_component_ids(
        range(200), edges
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark, tmp_path):
    words = random_text(1, 22).split()
    long_text = random_text(2, 100_000)
    other_words = random_text(3, 21).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        " one\tTWO\r\n",
        "one two one",
        "É",
        "é",
        "a b",
        "a b",
        "z " * 9,
    ]
    texts += [
        " ".join(part) for part in (words, words[:19], other_words, other_words[:18])
    ]
    texts += [long_text, replace_random_words(long_text, 1, 500), "z z z"]
    rows = collect_sorted_by_id(
        near_duplicate_report(spark, write_documents(tmp_path, texts))
    )
    assert [(row.n_shingles, row.component_id) for row in rows] == brute_force_clusters(
        texts, 3, 85
    )
    assert [row.kept for row in rows[20:]] == [
        True,
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_clusters_match_brute_force_with_large_lsh_buckets(
    spark, tmp_path, no_broadcasts
):
    base_text = random_text(1, 120)
    passage = random_text(2, 60)
    dissimilar_texts = [replace_random_words(base_text, seed, 4) for seed in range(40)]
    texts = [
        *(
            replace_random_words(base_text, seed, 1 + seed % 3)
            for seed in range(100, 200)
        ),
        *dissimilar_texts,
        *(replace_random_words(text, 500, 1) for text in dissimilar_texts),
        *(f"{passage} {random_text(seed // 2, 14)} {seed}" for seed in range(10, 90)),
        *[passage] * 50,
    ]
    docs_df = spark.read.parquet(
        f"{write_documents(tmp_path, texts)}/documents.parquet"
    )
    clusters_df = cluster_near_duplicates(docs_df, band_rows=1, tile_bytes=8000)
    rows = collect_sorted_by_id(
        clusters_df.select("document.doc_id", "n_shingles", "keeper.doc_id")
    )
    assert [row[1:] for row in rows] == brute_force_clusters(texts, 5, 80)


def test_deduplication_keeps_one_row_per_cluster(spark, tmp_path):
    text_a = random_text(1, 99)
    text_b = random_text(2, 99)
    text_c = random_text(3, 99)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, replace_random_words(text_a, 1, 1)),
        (None, text_a),
    ]
    rows += [(5, text_b), (5, f"{text_b} x"), (None, text_c), (8, None)]
    data_dir = write_documents(
        tmp_path, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (row.doc_id, row.text and row.text.removesuffix(" x"))
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        [(5, text_a), (5, text_b), (None, text_c), (8, None)], key=str
    )
