"""DuckDB reference queries for the evaluation jobs."""

from reelmood.plans.inputs_sql import (
    DEFAULT_MODEL_ANALYSES,
    LABELLED_REVIEWS,
    SAVED_MODEL_PREDICTIONS,
    SCORES,
    build_token_query,
)

EVALUATE_SAVED_MODELS = build_token_query(
    LABELLED_REVIEWS, SAVED_MODEL_PREDICTIONS, SCORES, select="SELECT * FROM scores"
)

CLASS_REPORTS = build_token_query(
    LABELLED_REVIEWS,
    SAVED_MODEL_PREDICTIONS,
    SCORES,
    select="""
    SELECT model, row_name, precision_score, recall_score, f1_score, support FROM class_scores
    UNION ALL
    SELECT model, 'macro avg', avg(COLUMNS('_score$')), sum(support)::BIGINT FROM class_scores GROUP BY model
    UNION ALL
    SELECT model, 'weighted avg', sum(COLUMNS('_score$') * support) / sum(support), sum(support)::BIGINT
    FROM class_scores GROUP BY model
    UNION ALL
    SELECT model, 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT
    FROM class_scores GROUP BY model""",
)

FILM_CONFUSION_MATRICES = build_token_query(
    LABELLED_REVIEWS,
    DEFAULT_MODEL_ANALYSES,
    select="""
    SELECT film_id, cell // 2 AS label, cell % 2 AS prediction, count(*) FILTER (own_cell = cell) AS review_count
    FROM (SELECT film_id, 2 * label + prediction AS own_cell, unnest([0, 1, 2, 3]) AS cell FROM analyses)
    WHERE film_id IS NOT NULL GROUP BY film_id, cell""",
)

CONFIDENCE_RELIABILITY = build_token_query(
    LABELLED_REVIEWS,
    SAVED_MODEL_PREDICTIONS,
    select="""
    SELECT model, least(5 * floor(confidence * 20), 95)::INT AS band_from, count(*) AS review_count,
           avg(confidence) AS mean_confidence, avg((label = prediction)::INT) AS accuracy
    FROM verdicts GROUP BY ALL""",
)

CONFIDENT_MISTAKES = build_token_query(
    LABELLED_REVIEWS,
    DEFAULT_MODEL_ANALYSES,
    select="""
    SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(abs(margin), 6) DESC, review_id)::INT AS rank,
           review_id, confidence, top_terms
    FROM analyses WHERE label <> prediction QUALIFY rank <= 100""",
)

ACCURACY_BY_LENGTH = build_token_query(
    LABELLED_REVIEWS,
    SAVED_MODEL_PREDICTIONS,
    select="""
    SELECT model, if(token_list = [], 0, 2 ** floor(log2(len(token_list))))::INT AS min_tokens,
           count(*) AS review_count, count(*) FILTER (label = prediction) AS correct,
           avg((label = prediction)::INT) AS accuracy
    FROM verdicts JOIN tokenized USING (id, label) GROUP BY ALL""",
)

DECISION_THRESHOLDS = build_token_query(
    LABELLED_REVIEWS,
    SAVED_MODEL_PREDICTIONS,
    """calls AS (
        SELECT model, label, threshold::INT AS threshold, 100 * probability > threshold AS called
        FROM (SELECT *, unnest(range(5, 100, 5)) AS threshold FROM verdicts)
    )""",
    select="""
    SELECT model, threshold,
           count(*) FILTER (label = 0 AND NOT called) AS tn, count(*) FILTER (label = 0 AND called) AS fp,
           count(*) FILTER (label = 1 AND NOT called) AS fn, count(*) FILTER (label = 1 AND called) AS tp,
           tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
           (tn + tp) / count(*) AS accuracy
    FROM calls GROUP BY model, threshold""",
)

MODEL_RANKING_QUALITY = build_token_query(
    LABELLED_REVIEWS,
    SAVED_MODEL_PREDICTIONS,
    """ranked AS (
        SELECT model, label, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               avg(label) OVER (PARTITION BY model ORDER BY round(probability, 9) DESC) AS positive_share
        FROM verdicts WINDOW rising AS (PARTITION BY model ORDER BY round(probability, 9))
    )""",
    select="""
    SELECT model, count(*) FILTER (label = 1) AS positive_count, count(*) FILTER (label = 0) AS negative_count,
           (avg(mid_rank) FILTER (label = 1) - (positive_count + 1) / 2) / nullif(negative_count, 0) AS roc_auc,
           avg(positive_share) FILTER (label = 1) AS average_precision
    FROM ranked GROUP BY model""",
)

MODEL_SIGNIFICANCE = build_token_query(
    LABELLED_REVIEWS,
    SAVED_MODEL_PREDICTIONS,
    "hits AS (SELECT id, model, model_order, prediction = label AS hit FROM verdicts)",
    select="""
    SELECT a.model AS model_a, b.model AS model_b,
           count(*) FILTER (a.hit AND b.hit) AS both_correct, count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
           count(*) FILTER (a.hit > b.hit) AS only_a_correct, count(*) FILTER (a.hit < b.hit) AS only_b_correct,
           greatest(abs(only_a_correct - only_b_correct) - 1, 0) ** 2
               / greatest(only_a_correct + only_b_correct, 1) AS chi_squared,
           chi_squared > 3.841 AS significant
    FROM hits AS a JOIN hits AS b ON a.id = b.id AND a.model_order < b.model_order GROUP BY a.model, b.model""",
)

INFLUENTIAL_TERMS = build_token_query(
    LABELLED_REVIEWS,
    DEFAULT_MODEL_ANALYSES,
    """pulls AS (
        SELECT term, impact AS coefficient, sum(weight * impact) AS total_pull,
               count(*) AS review_count, avg(label) AS positive_share
        FROM impacts JOIN texts USING (id) WHERE impact <> 0 GROUP BY ALL
    )""",
    select="""
    SELECT if(coefficient > 0, 'positive', 'negative') AS direction,
           row_number() OVER (PARTITION BY direction ORDER BY round(abs(total_pull), 6) DESC, term)::INT AS rank, *
    FROM pulls QUALIFY rank <= 50""",
)
