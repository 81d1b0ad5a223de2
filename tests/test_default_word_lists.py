"""Tests for preprocessing with the default word lists."""

from reelmood.plans.preprocessing import preprocess_with_default_lists
from reelmood.plans.preprocessing_sql import REVIEW_WORDS
from tests.odd_tables import write_table
from tests.support import assert_matches_sql, collect_sorted_rows


def test_default_and_full_stop_word_lists_keep_same_words(spark, data_dir):
    actual_df = preprocess_with_default_lists(spark, data_dir).select(
        "review_id", "kept_words", "token_count"
    )
    assert_matches_sql(
        actual_df,
        f"SELECT review_id, kept_words, kept_count AS token_count FROM ({REVIEW_WORDS})",
        data_dir,
    )


def test_default_preprocessing_requires_only_reviews_table(spark, tmp_path):
    plurals = "films movies characters scenes stories actors women wives children"
    texts = [
        plurals.upper(),
        "The acting, it was ALWAYS made",
        "I cannot; gonna",
        None,
        "the",
    ]
    write_table(
        tmp_path,
        "reviews",
        [(i, None, "train", text, i) for i, text in enumerate(texts)],
    )
    assert collect_sorted_rows(preprocess_with_default_lists(spark, str(tmp_path))) == [
        (0, 0, plurals, "film movie character scene story actor woman wife child", 9),
        (1, 1, "acting always made", "acting always made", 3),
        (2, 2, "gon", "gon", 1),
        (3, 3, "", "", 0),
        (4, 4, "", "", 0),
    ]
