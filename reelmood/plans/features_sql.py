"""DuckDB reference queries for the feature jobs."""

from reelmood.plans.inputs_sql import (
    ACCEPTED_SUBMISSIONS,
    ALL_REVIEWS,
    MEAN_VECTORS,
    SAVED_VOCABULARY,
    SPLIT_REVIEWS,
    WEIGHTS,
    fit_vocabulary_cte,
    build_token_query,
)

REVIEW_TERM_COUNTS = build_token_query(
    ALL_REVIEWS,
    select="SELECT id AS review_id, term, len(string_split(term, ' '))::INT AS term_words, tf FROM terms",
)

FIT_VOCABULARY = build_token_query(
    SPLIT_REVIEWS, fit_vocabulary_cte(), select="SELECT * FROM vocabulary"
)

TFIDF_FEATURES = build_token_query(
    SPLIT_REVIEWS,
    fit_vocabulary_cte(),
    WEIGHTS,
    select="SELECT review_id, term, split, weight FROM weights JOIN texts USING (id)",
)

VECTORIZE_SUBMISSIONS = build_token_query(
    ACCEPTED_SUBMISSIONS,
    SAVED_VOCABULARY,
    WEIGHTS,
    select="SELECT id AS submission_id, term, term_idx, weight FROM weights",
)

VOCABULARY_COVERAGE_BY_DAY = build_token_query(
    ACCEPTED_SUBMISSIONS,
    """coverage AS (
        SELECT id, (received_at AT TIME ZONE 'UTC')::DATE AS received_day,
               coalesce(sum(tf), 0) AS total, coalesce(sum(tf) FILTER (idf IS NOT NULL), 0) AS known
        FROM texts LEFT JOIN terms USING (id) LEFT JOIN saved_terms USING (term) GROUP BY ALL
    )""",
    select="""
    SELECT received_day, count(*) AS submission_count,
           sum(total)::BIGINT AS term_occurrences, sum(known)::BIGINT AS known_occurrences,
           sum(known) / nullif(sum(total), 0) AS known_share, count(*) FILTER (known = 0) AS without_known_terms
    FROM coverage GROUP BY received_day""",
)

VOCABULARY_CHANGES = build_token_query(
    SPLIT_REVIEWS,
    fit_vocabulary_cte(),
    "holders AS (SELECT term, count(*) AS n FROM terms JOIN texts USING (id) WHERE split = 'train' GROUP BY term)",
    select="""
    SELECT term,
           CASE WHEN saved.idf IS NULL THEN 'added'
                WHEN vocabulary.idf IS NULL THEN 'dropped'
                ELSE 'kept' END AS status,
           saved.idf AS old_idf, vocabulary.idf AS new_idf, coalesce(n, 0) AS train_df
    FROM saved_terms AS saved FULL JOIN vocabulary USING (term) LEFT JOIN holders USING (term)""",
)

REVIEW_VECTORS = build_token_query(
    ALL_REVIEWS,
    MEAN_VECTORS,
    select="""
    SELECT review_id, coalesce(max(known_tokens), 0)::INT AS known_tokens,
           if(count(axis) = 0, list_resize([0.0::DOUBLE], 200, 0), list(component ORDER BY axis)) AS vector
    FROM texts LEFT JOIN mean_vectors USING (id) GROUP BY review_id""",
)

UNKNOWN_WORDS = build_token_query(
    ACCEPTED_SUBMISSIONS,
    select="""
    SELECT row_number() OVER (ORDER BY count(*) DESC, term)::INT AS rank, term AS word, count(*) AS submission_count,
           min(received_at AT TIME ZONE 'UTC')::DATE AS first_day, max(received_at AT TIME ZONE 'UTC')::DATE AS last_day
    FROM terms JOIN texts USING (id) ANTI JOIN saved_terms USING (term)
    WHERE term NOT LIKE '% %' GROUP BY term QUALIFY rank <= 100""",
)
