"""DuckDB SQL equivalents of the exact profiling jobs."""

from reelmood.plans.inputs_sql import (
    ALL_REVIEWS,
    LABELLED_REVIEWS,
    SENTIMENT,
    build_token_query,
)

SUMMARY = """summary AS (
    SELECT count(*) AS total_reviews,
           count(*) FILTER (label = 1) AS positive_reviews, count(*) FILTER (label = 0) AS negative_reviews,
           avg(char_count) AS avg_review_length, avg(raw_word_count) AS avg_word_count,
           avg(clean_word_count) AS avg_clean_word_count
    FROM tokenized
)"""

COUNTED_WORDS = """counted AS (
    SELECT token AS word, count(*) FILTER (label = 1) AS positive_count, count(*) FILTER (label = 0) AS negative_count,
           count(*) AS total_count
    FROM tokens JOIN texts USING (id) GROUP BY token
)"""

PROFILE_CORPUS = build_token_query(
    ALL_REVIEWS,
    SUMMARY,
    COUNTED_WORDS,
    select="""
    SELECT 'summary' AS section, name, NULL::INT AS rank, value
    FROM (SELECT COLUMNS(*)::DOUBLE FROM summary) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT section, word, row_number() OVER (PARTITION BY section ORDER BY n DESC, word)::INT AS rank, n
    FROM (
        SELECT word, unnest(['top_positive_words', 'top_negative_words', 'top_all_words']) AS section,
               unnest([positive_count, negative_count, total_count]) AS n, unnest([30, 30, 50]) AS size
        FROM counted
    )
    WHERE n > 0 QUALIFY rank <= size""",
)

CLASS_DISTRIBUTION = f"""
    SELECT sentiment, count(review_id) AS review_count,
           count(review_id) / greatest((SELECT count(*) FROM reviews), 1) AS share
    FROM (SELECT unnest(['negative', 'positive', 'unlabelled']) AS sentiment)
    LEFT JOIN reviews ON sentiment = {SENTIMENT}
    GROUP BY sentiment"""

WORD_COUNTS = build_token_query(
    ALL_REVIEWS, COUNTED_WORDS, select="SELECT * FROM counted"
)


def _log_likelihood_sql(k: str, n: str) -> str:
    return f"(({k}) * ln(greatest(({k}) / ({n}), 1e-10)) + ({n} - ({k})) * ln(greatest(1 - ({k}) / ({n}), 1e-10)))"


COLLOCATIONS = f"""shown AS (
    SELECT label, token, lead(token) OVER (PARTITION BY id ORDER BY place) AS following
    FROM (
        SELECT id, place, if(token IN (SELECT word FROM stop_words WHERE list_name = 'cloud'), NULL, token) AS token
        FROM tokens
    ) JOIN texts USING (id)
),
spellings AS (
    SELECT label, spelling, count(*) AS n
    FROM (SELECT label, unnest([token, token || ' ' || following]) AS spelling FROM shown)
    WHERE spelling IS NOT NULL GROUP BY ALL
),
folded AS (
    SELECT plural.label, plural.spelling, coalesce(singular.spelling, plural.spelling) AS term,
           sum(plural.n) OVER (PARTITION BY plural.label, term)::BIGINT AS n
    FROM spellings AS plural LEFT JOIN spellings AS singular
      ON plural.label = singular.label AND plural.spelling = singular.spelling || 's'
     AND singular.spelling NOT LIKE '%s'
),
collocations AS (
    SELECT pair.label, pair.term AS pair, pair.n AS occurrences, a.term AS first_word, b.term AS second_word,
           if(total IN (a.n, b.n), 0, 2 * (
               {_log_likelihood_sql("pair.n", "a.n")} + {_log_likelihood_sql("b.n - pair.n", "total - a.n")}
               - {_log_likelihood_sql("b.n", "total")}
           )) AS score
    FROM folded AS pair
    JOIN folded AS a ON a.label = pair.label AND a.spelling = split_part(pair.term, ' ', 1)
    JOIN folded AS b ON b.label = pair.label AND b.spelling = split_part(pair.term, ' ', 2)
    JOIN (SELECT label, sum(n) AS total FROM spellings WHERE spelling NOT LIKE '% %' GROUP BY label) AS totals
      ON totals.label = pair.label
    WHERE pair.spelling = pair.term AND score > 30
)"""

CLASS_COLLOCATIONS = build_token_query(
    LABELLED_REVIEWS,
    COLLOCATIONS,
    select="SELECT label, pair, occurrences, score FROM collocations",
)

WORD_CLOUD_TERMS = build_token_query(
    LABELLED_REVIEWS,
    COLLOCATIONS,
    """remaining AS (
        SELECT label, term, sum(n)::BIGINT AS occurrences
        FROM (
            SELECT label, term, n FROM folded WHERE spelling = term AND term NOT LIKE '% %'
            UNION ALL SELECT label, pair, occurrences FROM collocations
            UNION ALL SELECT label, unnest([first_word, second_word]), -occurrences FROM collocations
        )
        GROUP BY ALL HAVING sum(n) > 0
    )""",
    select="""
    SELECT label, row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, term)::INT AS rank,
           term, occurrences, occurrences / max(occurrences) OVER (PARTITION BY label) AS weight
    FROM remaining QUALIFY rank <= 200""",
)
