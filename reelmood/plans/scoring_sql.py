"""DuckDB SQL equivalents of the scoring jobs."""

from reelmood.plans.evaluation_sql import EVALUATE_SAVED_MODELS
from reelmood.plans.inputs_sql import (
    ACCEPTED_SUBMISSIONS,
    DEFAULT_MODEL_ANALYSES,
    SAVED_MODEL_PREDICTIONS,
    build_token_query,
)

VALIDATE_SUBMISSIONS = r"""
    SELECT submission_id,
           CASE WHEN text IS NULL THEN 'missing'
                WHEN regexp_full_match(text, '[\t-\r\x1c-\x20\x85\pZ]*') THEN 'blank'
                ELSE 'accepted' END AS status,
           count(*) AS deliveries
    FROM submissions GROUP BY ALL"""

ANALYZE_SUBMISSIONS = build_token_query(
    ACCEPTED_SUBMISSIONS,
    DEFAULT_MODEL_ANALYSES,
    select="""
    SELECT submission_id, prediction, sentiment, confidence,
           printf('%.2f%%', 100 * confidence) AS confidence_text, top_terms,
           CASE WHEN top_terms IS NULL
                THEN array_to_string(token_list[:20], ', ') || if(len(token_list) > 20, '...', '') END AS token_preview
    FROM analyses""",
)

ANALYZE_WITH_ANY_MODEL = build_token_query(
    ACCEPTED_SUBMISSIONS,
    SAVED_MODEL_PREDICTIONS,
    """explained AS (
        SELECT id, model, array_to_string(list(term ORDER BY abs(impact) DESC, term)[:10], ', ') AS top_terms
        FROM weights JOIN (
            SELECT model, generate_subscripts(coefficients, 1) - 1 AS term_idx, unnest(coefficients) AS impact
            FROM (FROM saved_models WHERE feature_set = 'tfidf' QUALIFY count(*) OVER (PARTITION BY model) = 1)
        ) USING (term_idx)
        GROUP BY id, model
    )""",
    select="""
    SELECT id AS submission_id, model, prediction, if(prediction = 1, 'positive', 'negative') AS sentiment, confidence,
           printf('%.2f%%', 100 * confidence) AS confidence_text, top_terms,
           CASE WHEN top_terms IS NULL
                THEN array_to_string(token_list[:20], ', ') || if(len(token_list) > 20, '...', '') END AS token_preview
    FROM verdicts JOIN tokenized USING (id) LEFT JOIN explained USING (id, model)""",
)

SCORE_WITH_SAVED_MODELS = build_token_query(
    ACCEPTED_SUBMISSIONS,
    SAVED_MODEL_PREDICTIONS,
    select="SELECT submission_id, model, prediction, confidence FROM verdicts",
)

SCORE_WITH_BEST_MODEL = f"""
    SELECT * FROM ({SCORE_WITH_SAVED_MODELS})
    WHERE model = (SELECT model FROM ({EVALUATE_SAVED_MODELS}) WHERE is_best)"""

SVM_MARGIN_CONFIDENCE = build_token_query(
    ACCEPTED_SUBMISSIONS,
    SAVED_MODEL_PREDICTIONS,
    select="""
    SELECT id AS submission_id, fold, margin, (margin > 0)::INT AS prediction, 1 / (1 + exp(-abs(margin))) AS confidence
    FROM margins WHERE model = 'TF-IDF + SVM'""",
)

TOP_TERM_IMPACTS = build_token_query(
    ACCEPTED_SUBMISSIONS,
    DEFAULT_MODEL_ANALYSES,
    select="SELECT id AS submission_id, rank, term, impact FROM impacts WHERE rank <= 10",
)

MODEL_AGREEMENT = build_token_query(
    ACCEPTED_SUBMISSIONS,
    SAVED_MODEL_PREDICTIONS,
    select="""
    SELECT a.model AS model_a, b.model AS model_b,
           count(*) FILTER (a.prediction + b.prediction = 2) AS both_positive,
           count(*) FILTER (a.prediction + b.prediction = 0) AS both_negative,
           count(*) FILTER (a.prediction > b.prediction) AS only_a_positive,
           count(*) FILTER (a.prediction < b.prediction) AS only_b_positive,
           avg((a.prediction = b.prediction)::INT) AS agreement
    FROM verdicts AS a JOIN verdicts AS b ON a.id = b.id AND a.model_order < b.model_order GROUP BY ALL""",
)

FILM_AUDIENCE_REACTION = build_token_query(
    ACCEPTED_SUBMISSIONS,
    DEFAULT_MODEL_ANALYSES,
    select="""
    SELECT film_id, count(*) AS submission_count,
           count(*) FILTER (prediction = 1) AS positive_count, count(*) FILTER (prediction = 0) AS negative_count,
           avg(prediction) AS positive_share, avg(confidence) AS mean_confidence
    FROM analyses WHERE film_id IS NOT NULL GROUP BY film_id""",
)

FILM_KEY_TERMS = build_token_query(
    ACCEPTED_SUBMISSIONS,
    DEFAULT_MODEL_ANALYSES,
    """mentioned AS (
        SELECT film_id, if(impact > 0, 'positive', 'negative') AS direction, term, count(*) AS mentions
        FROM impacts JOIN texts USING (id) WHERE rank <= 10 AND impact <> 0 AND film_id IS NOT NULL GROUP BY ALL
    )""",
    select="""
    SELECT film_id, direction,
           row_number() OVER (PARTITION BY film_id, direction ORDER BY mentions DESC, term)::INT AS rank, term, mentions
    FROM mentioned QUALIFY rank <= 10""",
)
