import random
import re

import pytest
from pyspark.sql.functions import arrays_overlap, col

from reelmood.llm.decontamination import find_contamination
from reelmood.llm.jobs import contamination_report
from reelmood.llm.simhash import index_keys, probe_keys, with_fingerprint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    replace_random_words,
    random_text,
    plan_uses_python,
    read_column,
    write_benchmark,
    write_documents,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def collect_leaks(spark, data_dir, texts, items, ids=()):
    write_documents(data_dir, texts, ids)
    write_benchmark(data_dir, items)
    leaks_df = find_contamination(
        *(
            spark.read.parquet(f"{data_dir}/{name}.parquet")
            for name in ("documents", "benchmark")
        )
    )
    assert not plan_uses_python(leaks_df)
    return [
        tuple(row)
        for row in collect_sorted_by_id(
            leaks_df.select("document.doc_id", "item_id", "first_word", "similarity")
        )
    ]


def test_fingerprint_is_bitwise_majority(spark):
    rng = random.Random(1)
    windows = [
        [to_signed_int64(rng.getrandbits(64)) for _ in range(size)]
        for size in range(1, 64, 2)
    ]
    result_df = with_fingerprint(
        spark.createDataFrame(
            list(enumerate(windows)), "number int, window array<long>"
        ),
        63,
    )
    assert [row.fingerprint for row in collect_sorted_by_id(result_df)] == [
        to_signed_int64(
            sum(
                (2 * sum(value >> bit & 1 for value in window) > len(window)) << bit
                for bit in range(64)
            )
        )
        for window in windows
    ]


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_fingerprints_within_hamming_radius_share_a_key(spark, radius):
    rng = random.Random(radius)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(2000)
    ]
    pairs = [
        (to_signed_int64(value := rng.getrandbits(64)), to_signed_int64(value ^ mask))
        for mask in flip_masks
    ]
    keys_overlap = arrays_overlap(
        probe_keys(col("one"), radius), index_keys(col("other"), radius)
    )
    assert (
        spark.createDataFrame(pairs, "one long, other long")
        .where(~keys_overlap)
        .isEmpty()
    )


def test_detects_verbatim_items_at_any_length_and_offset(spark, tmp_path):
    items = [random_text(size, size) for size in (*range(5, 82), 400)]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(17)]
    texts = [
        f"{random_text(-1 - offset, offset, 'qrstuv')} {items[item_id]}"
        for item_id, offset in cases
    ]
    leaks = collect_leaks(spark, tmp_path, texts, items)
    assert leaks == [
        (doc_id, item_id, offset, 1.0) for doc_id, (item_id, offset) in enumerate(cases)
    ]


def test_detects_edited_copies_without_false_positives(spark, tmp_path):
    items = [random_text(seed, 40 + seed % 30) for seed in range(100)]
    edited = [
        f"{random_text(1000 + seed, seed)} {replace_random_words(item, seed, 1)} the end"
        for seed, item in enumerate(items)
    ]
    truncated = [
        " ".join(item.split()[:20]) + f" {random_text(2000, 50)}" for item in items
    ]
    reordered = [" ".join(sorted(item.split())) for item in items]
    leaks = collect_leaks(spark, tmp_path, edited + truncated + reordered, items)
    assert all(
        doc_id == item_id and 0.8 <= similarity < 1
        for doc_id, item_id, _, similarity in leaks
    )
    assert len(leaks) >= 97


def test_handles_edge_case_rows_and_shared_prompts(spark, tmp_path, no_broadcasts):
    item = random_text(1, 30)
    prompt = random_text(2, 60)
    items = [
        item,
        item.upper(),
        None,
        "",
        "too short",
        *(f"{prompt} {random_text(seed, 6)}" for seed in range(10, 20)),
    ]
    reformatted = item.upper().replace(" ", "!!\n")
    texts = [
        reformatted,
        reformatted,
        "same id, too short",
        f"{random_text(3, 200_000)} {item} {item}",
        f"{prompt} {random_text(4, 9)}",
    ]
    texts += [items[5], item, *EDGE_CASE_TEXTS]
    ids = [0, 0, 0, 1, 2, 3, None, *range(10, 16)]
    expected = [(0, 0, 0, 1.0), (1, 0, 200_000, 1.0), (3, 5, 0, 1.0), (None, 0, 0, 1.0)]
    assert collect_leaks(spark, tmp_path, texts, items, ids) == expected


def test_stored_documents_match_brute_force(spark, data_dir):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(5))))

    item_shingles = [
        get_shingles(text) for text in read_column(data_dir, "benchmark", "text")
    ]
    doc_shingles = map(get_shingles, read_column(data_dir, "documents", "text"))
    expected = [
        sum(len(item & doc) >= 0.8 * len(item) for item in item_shingles)
        for doc in doc_shingles
    ]
    rows = collect_sorted_by_id(contamination_report(spark, data_dir))
    assert [(row.contaminated, row.n_items) for row in rows] == [
        (count > 0, count) for count in expected
    ]
    assert any(expected)


def test_empty_benchmark(spark, tmp_path):
    assert collect_leaks(spark, tmp_path, [random_text(1, 90)], []) == []
