"""DuckDB reference queries for the preprocessing jobs."""

from reelmood.plans.inputs_sql import ALL_REVIEWS, SENTIMENT, build_token_query

CLEAN_REVIEW_TEXT = build_token_query(
    ALL_REVIEWS, select="SELECT id AS review_id, cleaned FROM cleaned"
)

REVIEW_WORDS = build_token_query(
    ALL_REVIEWS,
    select="""
    SELECT review_id,
           coalesce(string_agg(words.word, ' ' ORDER BY place), '') AS words, count(words.word)::INT AS word_count,
           coalesce(string_agg(kept.word, ' ' ORDER BY place), '') AS kept_words, count(kept.word)::INT AS kept_count
    FROM texts LEFT JOIN words USING (id) LEFT JOIN kept USING (id, place)
    GROUP BY review_id""",
)

WORD_LEMMAS = build_token_query(
    ALL_REVIEWS,
    select="SELECT word, token AS lemma, count(*) AS occurrences FROM tokens GROUP BY ALL",
)

PREPROCESS_CORPUS = build_token_query(
    ALL_REVIEWS,
    select="""
    SELECT review_id, label, array_to_string(token_list, ' ') AS clean_text, len(token_list)::INT AS token_count
    FROM tokenized""",
)

REVIEW_LENGTHS = build_token_query(
    ALL_REVIEWS,
    select="SELECT review_id, char_count, raw_word_count, clean_word_count FROM tokenized",
)

PREPROCESSING_LOSSES = build_token_query(
    ALL_REVIEWS,
    """fates AS (
        SELECT id, count(*) AS cleaned_words,
               count(*) FILTER (length(word) < 3) AS dropped_short,
               count(*) FILTER (length(word) >= 3 AND token IS NULL) AS dropped_stop,
               count(token) AS tokens,
               count(*) FILTER (token <> word) AS changed_tokens
        FROM words LEFT JOIN tokens USING (id, place, word) GROUP BY id
    )""",
    select=f"""
    SELECT {SENTIMENT} AS sentiment, count(*) AS review_count, coalesce(sum(raw_word_count), 0)::BIGINT AS raw_words,
           coalesce(sum(COLUMNS(fates.* EXCLUDE (id))), 0)::BIGINT,
           count(*) FILTER (token_list = []) AS empty_reviews
    FROM tokenized LEFT JOIN fates USING (id) GROUP BY sentiment""",
)

CLEANING_EFFECTS = build_token_query(
    ALL_REVIEWS,
    """losses AS (
        SELECT unnest(['strip_html', 'strip_urls', 'letters_only', 'squeeze_spaces']) AS step,
               length(unnest([lowered, unmarked, unlinked, letters]))
                   - length(unnest([unmarked, unlinked, letters, cleaned])) AS removed
        FROM cleaned
    )""",
    select="""
    SELECT step, count(*) FILTER (removed > 0) AS reviews_shortened, sum(removed)::BIGINT AS characters_removed,
           max(removed)::INT AS largest_loss
    FROM losses GROUP BY step""",
)
