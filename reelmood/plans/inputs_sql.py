"""DuckDB CTEs that reimplement preprocessing, features and scoring over a relation ``texts(id, text, ...)``.

They share no code or constants with the Spark jobs, so comparing results validates both implementations.
"""

ALL_REVIEWS = "texts AS (SELECT review_id AS id, * FROM reviews)"
LABELLED_REVIEWS = (
    "texts AS (SELECT review_id AS id, * FROM reviews WHERE label IN (0, 1))"
)
ACCEPTED_SUBMISSIONS = r"""texts AS (
    SELECT DISTINCT submission_id AS id, * FROM submissions WHERE regexp_matches(text, '[^\t-\r\x1c-\x20\x85\pZ]')
)"""

SPLIT_REVIEWS = """texts AS (
    SELECT review_id AS id, review_id, text, label,
           if(place < 0, 'test', 'train') AS split, if(place < 0, NULL, place % 3)::INT AS fold
    FROM (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || review_id), review_id) - 1
                  - round(count(*) OVER (PARTITION BY label) / 5)::BIGINT AS place
        FROM reviews WHERE label IN (0, 1)
    )
)"""

TOKENS = r"""cleaned AS (
    -- Unicode lower-cases the dotted capital I to two characters, DuckDB to one.
    SELECT id, lower(replace(coalesce(text, ''), chr(304), 'i' || chr(775))) AS lowered,
           regexp_replace(lowered, '<[^>]+>', '', 'g') AS unmarked,
           regexp_replace(unmarked, '(http|www\.)[^\t-\r\x1c-\x20\x85\pZ]+', '', 'g') AS unlinked,
           regexp_replace(unlinked, '[^a-z\t-\r\x1c-\x20\x85\pZ]', '', 'g') AS letters,
           trim(regexp_replace(letters, '[^a-z]+', ' ', 'g')) AS cleaned
    FROM texts
),
words AS (
    SELECT id, generate_subscripts(parts, 1) AS place, unnest(parts) AS word
    FROM (
        SELECT id, flatten([
            if(part IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [part[:3], part[4:]], [part])
            FOR part IN string_split(cleaned, ' ') IF part <> ''
        ]) AS parts
        FROM cleaned
    )
),
kept AS (
    SELECT * FROM words
    WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'english')
),
rules(number, ending, replacement) AS (
    VALUES (1, 's', ''), (2, 'ses', 's'), (3, 'ves', 'f'), (4, 'xes', 'x'), (5, 'zes', 'z'),
           (6, 'ches', 'ch'), (7, 'shes', 'sh'), (8, 'men', 'man'), (9, 'ies', 'y')
),
candidates(word, candidate, applied) AS (
    SELECT DISTINCT word, word, []::INT[] FROM kept
    UNION ALL
    SELECT word, left(candidate, -length(ending)) || replacement, list_append(applied, number)
    FROM candidates JOIN rules ON ends_with(candidate, ending)
    WHERE word NOT IN (SELECT form FROM noun_exceptions)
),
lemmas AS (
    SELECT word, first(candidate ORDER BY greatest(len(applied), 1), length(candidate), applied) AS lemma
    FROM (
        SELECT * FROM candidates
        UNION ALL
        SELECT form, unnest(bases), [generate_subscripts(bases, 1)] FROM noun_exceptions
    )
    WHERE candidate IN (SELECT lemma FROM noun_lexicon)
    GROUP BY word
),
tokens AS (SELECT id, place, word, coalesce(lemma, word) AS token FROM kept LEFT JOIN lemmas USING (word)),
tokenized AS (
    SELECT texts.*, coalesce(listed, []) AS token_list,
           length(text)::INT AS char_count,
           len(regexp_extract_all(text, '[^\t-\r\x1c-\x20\x85\pZ]+'))::INT AS raw_word_count,
           if(text IS NULL, NULL, len(token_list))::INT AS clean_word_count
    FROM texts LEFT JOIN (SELECT id, list(token ORDER BY place) AS listed FROM tokens GROUP BY id) USING (id)
),
terms AS (
    SELECT id, term, count(*) AS tf
    FROM (
        SELECT id, unnest([token, token || ' ' || following]) AS term
        FROM (
            SELECT id, token, lead(token) OVER (PARTITION BY id ORDER BY place) AS following
            FROM tokens WHERE length(token) > 1
        )
    )
    WHERE term IS NOT NULL
    GROUP BY id, term
)"""

SAVED_VOCABULARY = "vocabulary AS (SELECT * FROM saved_terms)"


def fit_vocabulary_cte(max_terms: int = 10_000, max_ngram_size: int = 2) -> str:
    return f"""vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_idx, cf, df, ln((1 + n) / (1 + df)) + 1 AS idf
        FROM (
            SELECT term, sum(tf)::BIGINT AS cf, count(*) AS df, (SELECT count(*) FROM texts WHERE split = 'train') AS n
            FROM terms JOIN texts USING (id)
            WHERE split = 'train' AND len(string_split(term, ' ')) <= {max_ngram_size}
            GROUP BY term HAVING df BETWEEN 5 AND 0.95 * (SELECT count(*) FROM texts WHERE split = 'train')
            ORDER BY cf DESC, term LIMIT {max_terms}
        )
    )"""


WEIGHTS = """weights AS (
    SELECT id, term, term_idx, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
    FROM (SELECT id, term, term_idx, (1 + ln(tf)) * idf AS raw FROM terms JOIN vocabulary USING (term))
)"""

MEAN_VECTORS = """mean_vectors AS (
    SELECT id, axis, avg(component::DOUBLE) AS component, count(*) AS known_tokens
    FROM tokens JOIN (
        SELECT word AS token, generate_subscripts(vector, 1) AS axis, unnest(vector) AS component
        FROM saved_word_vectors
    ) USING (token)
    GROUP BY id, axis
)"""

SAVED_MODEL_PREDICTIONS = f"""{SAVED_VOCABULARY}, {WEIGHTS}, {MEAN_VECTORS},
features AS (
    SELECT id, 'tfidf' AS feature_set, term_idx + 1 AS axis, weight AS component FROM weights
    UNION ALL SELECT id, 'w2v', axis, component FROM mean_vectors
    UNION ALL SELECT id, unnest(['tfidf', 'w2v']), 0, 1 FROM texts
),
margins AS (
    SELECT id, model, model_order, fold, sigmoid_slope, sigmoid_offset, sum(component * coefficient) AS margin
    FROM features JOIN (
        SELECT * EXCLUDE (coefficients), unnest(range(len(coefficients) + 1)) AS axis,
               unnest(list_prepend(intercept, coefficients)) AS coefficient
        FROM saved_models
    ) USING (feature_set, axis)
    GROUP BY ALL
),
verdicts AS (
    SELECT texts.* EXCLUDE (text), model, model_order, probability,
           (probability > 0.5)::INT AS prediction, greatest(probability, 1 - probability) AS confidence
    FROM texts JOIN (
        SELECT id, model, model_order,
               avg(1 / (1 + exp(-(coalesce(sigmoid_slope, 1) * margin + coalesce(sigmoid_offset, 0))))) AS probability
        FROM margins GROUP BY ALL
    ) USING (id)
)"""

DEFAULT_MODEL_ANALYSES = f"""{SAVED_VOCABULARY}, {WEIGHTS},
default_model AS (SELECT * FROM saved_models WHERE model = 'TF-IDF + Logistic Regression'),
impacts AS (
    SELECT id, term, weight, impact, row_number() OVER (PARTITION BY id ORDER BY abs(impact) DESC, term)::INT AS rank
    FROM weights JOIN (
        SELECT generate_subscripts(coefficients, 1) - 1 AS term_idx, unnest(coefficients) AS impact FROM default_model
    ) USING (term_idx)
),
analyses AS (
    SELECT *, (margin > 0)::INT AS prediction, if(margin > 0, 'positive', 'negative') AS sentiment,
           1 / (1 + exp(-abs(margin))) AS confidence
    FROM (
        SELECT tokenized.*, top_terms, (SELECT intercept FROM default_model) + coalesce(pull, 0) AS margin
        FROM tokenized LEFT JOIN (
            SELECT id, sum(weight * impact) AS pull,
                   string_agg(term, ', ' ORDER BY rank) FILTER (rank <= 10) AS top_terms
            FROM impacts GROUP BY id
        ) USING (id)
    )
)"""


def naive_bayes_ctes(*alphas: float) -> str:
    """Build CTEs that fit Naive Bayes per alpha on the train set (``bayes``) and score the test set (``verdicts``)."""
    return f"""settings AS (
        SELECT generate_subscripts({list(alphas)}, 1)::INT AS model_order, unnest({list(alphas)})::DOUBLE AS model
    ),
    priors AS (
        SELECT label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior FROM texts WHERE split = 'train' GROUP BY label
    ),
    class_sums AS (
        SELECT label, term, sum(weight) AS total, unnest((SELECT list(model) FROM settings)) AS model
        FROM (
            SELECT label, term, weight FROM weights JOIN texts USING (id) WHERE split = 'train'
            UNION ALL SELECT unnest([0, 1]), term, 0 FROM vocabulary
        )
        GROUP BY label, term
    ),
    bayes AS (
        SELECT model, label, term, log_prior,
               ln((total + model) / sum(total + model) OVER (PARTITION BY model, label)) AS log_prob
        FROM class_sums JOIN priors USING (label)
    ),
    evidence AS (
        SELECT id, model, (2 * label - 1) * weight * log_prob AS part FROM weights JOIN bayes USING (term)
        UNION ALL
        SELECT id, unnest((SELECT list(model) FROM settings)), (SELECT sum((2 * label - 1) * log_prior) FROM priors)
        FROM texts
    ),
    verdicts AS (
        SELECT id, label, model, model_order,
               (sum(part) > 0)::INT AS prediction, 1 / (1 + exp(-abs(sum(part)))) AS confidence
        FROM evidence JOIN texts USING (id) JOIN settings USING (model)
        WHERE split = 'test' GROUP BY ALL
    )"""


SCORES = """counts AS (
    SELECT model, model_order,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
    FROM verdicts GROUP BY ALL
),
class_scores AS (
    SELECT model, row_name, support, hits,
           coalesce(hits / nullif(predicted, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * hits / nullif(predicted + support, 0), 0) AS f1_score
    FROM (
        SELECT model, '0' AS row_name, tn AS hits, tn + fn AS predicted, tn + fp AS support FROM counts
        UNION ALL SELECT model, '1', tp, tp + fp, tp + fn FROM counts
    )
),
scores AS (
    SELECT *, row_number() OVER (ORDER BY f1_score DESC, model_order) = 1 AS is_best
    FROM counts JOIN (
        SELECT model,
               round_even(round(1e4 * sum(hits) / sum(support), 8), 0) / 1e4 AS accuracy,
               round_even(round(1e4 * sum(precision_score * support) / sum(support), 8), 0) / 1e4 AS weighted_precision,
               round_even(round(1e4 * sum(recall_score * support) / sum(support), 8), 0) / 1e4 AS weighted_recall,
               round_even(round(1e4 * sum(f1_score * support) / sum(support), 8), 0) / 1e4 AS f1_score
        FROM class_scores GROUP BY model
    ) USING (model)
)"""

SENTIMENT = (
    "CASE label WHEN 0 THEN 'negative' WHEN 1 THEN 'positive' ELSE 'unlabelled' END"
)


def build_token_query(texts_cte: str, *extra_ctes: str, select: str) -> str:
    """Build a query that runs ``select`` over ``texts_cte``, the tokenization CTEs and any ``extra_ctes``."""
    return f"WITH RECURSIVE {', '.join([texts_cte, TOKENS, *extra_ctes])} {select}"
