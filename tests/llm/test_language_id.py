import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from reelmood.llm.jobs import identify_languages
from reelmood.llm.language_id import LanguageProfiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_text,
    read_column,
    write_documents,
)

ALPHABETS = {"aa": "abcdefg", "bb": "efghiéñ", "cc": "абвгд日本"}


def profile(texts, size):
    words = "".join(
        char if char.isalpha() else " " for char in " ".join(texts).lower()
    ).split()
    ngrams = (
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def brute_force_language_id(text, profiles, profile_size, penalty):
    if not (doc_profile := profile([text or ""], profile_size)):
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else penalty
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, ngrams in profiles.items()
    )
    return language, pytest.approx(1 - distance / (len(doc_profile) * penalty))


def test_distances_match_brute_force(spark):
    train_rows = [
        (random_text(seed, 80, alphabet), language)
        for language, alphabet in ALPHABETS.items()
        for seed in range(3)
    ]
    train_rows += [(text, "tied") for text, language in train_rows if language == "aa"]
    train_df = spark.createDataFrame(
        [*train_rows, (None, "dd"), ("xyz", None), ("12", "ee")],
        "text string, lang string",
    )
    model = LanguageProfiles.fit(train_df, profile_size=120)

    texts = [
        *EDGE_CASE_TEXTS,
        "ABC, déf!",
        random_text(5, 150_000),
        *(random_text(9, 20, alphabet) for alphabet in ALPHABETS.values()),
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    predictions = [
        tuple(prediction)
        for _, prediction in collect_sorted_by_id(
            docs_df.select("doc_id", model.identify(col("text"), 40))
        )
    ]
    profiles = {
        language: profile(
            [text for text, label in train_rows if label == language], 120
        )
        for _, language in train_rows
    }
    assert predictions == [
        brute_force_language_id(text, profiles, 40, 120) for text in texts
    ]
    assert [language for language, _ in predictions[-3:]] == list(ALPHABETS)


def test_held_out_accuracy(spark, data_dir):
    rows = collect_sorted_by_id(identify_languages(spark, data_dir))
    languages = read_column(data_dir, "documents", "lang")
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows
    ]
    is_correct = [
        row.lang_pred == language
        for row, language in zip(rows, languages)
        if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    languages = [
        "hidden" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "seen"
        for doc_id in range(20)
    ]
    texts = ["xyz" if language == "hidden" else "abc" for language in languages]
    data_dir = write_documents(
        tmp_path,
        [*texts, "abc", "abc"],
        [*range(20), None, None],
        [*languages, None, None],
    )
    assert [row.lang_pred for row in identify_languages(spark, data_dir).collect()] == [
        "seen"
    ] * 22


@pytest.mark.parametrize(
    "texts", [[], ["some words", None]], ids=["empty", "no labels"]
)
def test_predicts_undetermined_without_training_data(spark, tmp_path, texts):
    rows = identify_languages(spark, write_documents(tmp_path, texts)).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0.0)] * len(texts)
