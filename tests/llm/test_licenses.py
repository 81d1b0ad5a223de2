import re

import pytest

from reelmood.llm.jobs import license_report
from reelmood.llm.license_templates import LicenseTemplate
from reelmood.llm.licenses import find_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_text,
    plan_uses_python,
    read_column,
    write_documents,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force_license_matches(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_brute_force(spark, tmp_path, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "CC-BY cc_by\nCC cc BY by",
        "cc byé, éall rights reserved, all rights reserved, general public",
        "All rights, reserved! GENERAL public License all rights reserved",
        random_text(1, 100_000) + " cc by" * 3000,
        *read_column(data_dir, "documents", "text"),
    ]
    rows = collect_sorted_by_id(license_report(spark, write_documents(tmp_path, texts)))
    assert [row[1:6] for row in rows] == [
        brute_force_license_matches(text) for text in texts
    ]
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in rows)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= {
        row.labels for row in rows
    }


def test_merges_alignment_diagonals_and_verifies_spans(spark, tmp_path, no_broadcasts):
    words = random_text(7, 30).split()
    texts = [
        ["before", *words, "after"],
        [*words[:10], "two", "more", *words[10:20], *words[21:]],
        words + words,
        words[:15],
        words[15:] + words[:15],
        [*words[:15], *random_text(8, 40).split(), *words[15:]],
        ["a", "Copyleft"],
    ]
    docs_df = spark.read.parquet(
        f"{write_documents(tmp_path, [' '.join(text) for text in texts])}/documents.parquet"
    )
    templates = [
        LicenseTemplate("long", " ".join(words)),
        LicenseTemplate("word", "copyleft"),
        LicenseTemplate("none", "?"),
    ]
    spans_df = find_licenses(docs_df, templates).select(
        "document.doc_id", "label", "first_word", "end_word", "score"
    )
    assert not plan_uses_python(spans_df)
    assert sorted(map(tuple, spans_df.collect())) == [
        (0, "long", 1, 31, 1.0),
        (1, "long", 0, 31, pytest.approx(29 / 31)),
        (2, "long", 0, 30, 1.0),
        (2, "long", 30, 60, 1.0),
        (6, "word", 1, 2, 1.0),
    ]


def test_duplicate_and_null_ids_are_reported_per_row(spark, tmp_path):
    data_dir = write_documents(
        tmp_path, ["cc by", "cc by", "other", "cc by cc by"], [1, 1, 1, None]
    )
    actual = [
        (row.doc_id or 0, row.n_base)
        for row in license_report(spark, data_dir).collect()
    ]
    assert sorted(actual) == [(0, 2), (1, 0), (1, 1), (1, 1)]


def test_empty_table(spark, tmp_path):
    assert license_report(spark, write_documents(tmp_path, [])).collect() == []
