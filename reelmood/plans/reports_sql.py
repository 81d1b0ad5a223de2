"""DuckDB SQL equivalents of the report jobs."""


def _status(column: str) -> str:
    return f"if({column} IS NULL, 'missing', if(try(json_type({column})) = 'OBJECT', 'ok', 'broken'))"


PARSED_REPORTS = f"""WITH runs AS (
    SELECT run_id, {_status("evaluation_json")} AS evaluation_status, {_status("profile_json")} AS profile_status,
           if(evaluation_status = 'ok', evaluation_json, NULL)::JSON AS evaluation,
           if(profile_status = 'ok', profile_json, NULL)::JSON AS profile
    FROM run_reports
),
models AS (
    SELECT run_id, unnest(json_keys(evaluation)) AS model,
           generate_subscripts(json_keys(evaluation), 1)::INT AS model_order,
           unnest(json_extract(evaluation, '$.*')) AS scores
    FROM runs
),
winners AS (
    SELECT *, (scores ->> 'f1_score')::DOUBLE AS best_f1 FROM models WHERE best_f1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY best_f1 DESC, model_order) = 1
)"""

PUBLISH_REPORT_VIEWS = f"""{PARSED_REPORTS}
    SELECT run_id, evaluation_status, profile_status, len(json_keys(evaluation))::INT AS model_count,
           evaluation_status = 'ok' AND profile_status = 'ok' AS charts_ready
    FROM runs"""

REPORT_METRICS_TABLE = f"""{PARSED_REPORTS}
    SELECT run_id, model, model_order,
           model.replace('TF-IDF + ', 'tfidf_').replace('Word2Vec + ', 'w2v_').lower().replace(' ', '_') AS slug,
           printf('%.4f', (scores ->> 'accuracy')::DOUBLE) AS accuracy_text,
           printf('%.4f', (scores ->> 'precision')::DOUBLE) AS precision_text,
           printf('%.4f', (scores ->> 'recall')::DOUBLE) AS recall_text,
           printf('%.4f', (scores ->> 'f1_score')::DOUBLE) AS f1_text
    FROM models"""

REPORT_METRICS_LONG = f"""{PARSED_REPORTS}
    SELECT run_id, model, unnest(['Accuracy', 'Precision', 'Recall', 'F1-Score']) AS metric,
           model.replace('TF-IDF + ', 'TFIDF: ').replace('Word2Vec + ', 'W2V: ') AS short_name,
           unnest(scores ->> ['accuracy', 'precision', 'recall', 'f1_score'])::DOUBLE AS score
    FROM models"""

REPORT_BEST_MODEL = f"""{PARSED_REPORTS}
    SELECT run_id, model AS best_model, best_f1 AS f1_score, (scores ->> 'accuracy')::DOUBLE AS accuracy FROM winners"""

REPORT_BEST_CLASS_SCORES = f"""{PARSED_REPORTS},
    lines AS (
        SELECT run_id, model, (scores -> 'classification_report') AS report,
               unnest(['0', '1', 'accuracy', 'macro avg', 'weighted avg']) AS row_name
        FROM winners
    )
    SELECT run_id, row_name, model,
           if(row_name = 'accuracy', report ->> row_name, (report -> row_name) ->> 'precision')::DOUBLE
               AS precision_score,
           if(row_name = 'accuracy', report ->> row_name, (report -> row_name) ->> 'recall')::DOUBLE AS recall_score,
           if(row_name = 'accuracy', report ->> row_name, (report -> row_name) ->> 'f1-score')::DOUBLE AS f1_score,
           ((report -> replace(row_name, 'accuracy', 'weighted avg')) ->> 'support')::DOUBLE::BIGINT AS support
    FROM lines"""

REPORT_CONFUSION_MATRICES = f"""{PARSED_REPORTS}
    SELECT run_id, model, actual, line[1] AS predicted_negative, line[2] AS predicted_positive
    FROM (
        SELECT run_id, model, unnest(['Negative', 'Positive']) AS actual,
               unnest((scores -> 'confusion_matrix')::BIGINT[][]) AS line
        FROM models
        WHERE model IN ('TF-IDF + Logistic Regression', 'TF-IDF + Naive Bayes')
          AND (scores ->> 'confusion_matrix') IS NOT NULL
    )"""

REPORT_CORPUS_SUMMARY = f"""{PARSED_REPORTS}
    SELECT run_id,
           (profile ->> 'total_reviews')::BIGINT AS total_reviews,
           (profile ->> 'positive_reviews')::BIGINT AS positive_reviews,
           (profile ->> 'negative_reviews')::BIGINT AS negative_reviews,
           (profile ->> 'avg_review_length')::DOUBLE AS avg_review_length,
           (profile ->> 'avg_word_count')::DOUBLE AS avg_word_count,
           (profile ->> 'avg_clean_word_count')::DOUBLE AS avg_clean_word_count
    FROM runs WHERE profile_status = 'ok'"""

REPORT_WORD_VIEWS = f"""{PARSED_REPORTS},
    lists AS (
        SELECT run_id, unnest(['positive', 'negative', 'all']) AS scope,
               unnest(json_extract(profile, ['top_positive_words', 'top_negative_words', 'top_all_words'])) AS words
        FROM runs
    )
    SELECT *, occurrences / nullif(max(occurrences) OVER (PARTITION BY run_id, scope), 0) AS weight
    FROM (
        SELECT run_id, scope, generate_subscripts(json_keys(words), 1)::INT AS rank,
               unnest(json_keys(words)) AS word, unnest(json_extract(words, '$.*'))::BIGINT AS occurrences
        FROM lists
    )
    WHERE scope <> 'all' OR rank <= 20"""

REPORT_CLASS_DISTRIBUTION = f"""
    SELECT *, format('{{:,}}', review_count) AS count_text
    FROM (
        SELECT run_id, unnest(['Positive', 'Negative']) AS sentiment,
               unnest([positive_reviews, negative_reviews]) AS review_count
        FROM ({REPORT_CORPUS_SUMMARY})
    )"""

REPORT_SCORE_AUDIT = f"""{PARSED_REPORTS},
    matrices AS (
        SELECT run_id, model, (scores ->> ['accuracy', 'precision', 'recall', 'f1_score'])::DOUBLE[] AS stored,
               flatten((scores -> 'confusion_matrix')::BIGINT[][]) AS cells,
               cells[1] AS tn, cells[2] AS fp, cells[3] AS fn, cells[4] AS tp, tn + fp + fn + tp AS test_rows,
               [
                   tn + tp,
                   (tn + fp) * tn / greatest(tn + fn, 1) + (fn + tp) * tp / greatest(tp + fp, 1),
                   tn + tp,
                   (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)
                       + (fn + tp) * 2 * tp / greatest(2 * tp + fp + fn, 1)
               ] AS totals
        FROM models WHERE cells IS NOT NULL
    )
    SELECT run_id, model, test_rows,
           list_max([
               abs(stored[i] - round_even(round(1e4 * totals[i] / greatest(test_rows, 1), 8), 0) / 1e4)
               FOR i IN [1, 2, 3, 4]
           ]) AS largest_gap,
           largest_gap < 0.00015 AS consistent
    FROM matrices"""

REPORT_MODEL_LEADERBOARD = f"""{PARSED_REPORTS}
    SELECT model, count(*) AS run_count, count(best_f1) AS wins,
           min(f1) AS lowest_f1, avg(f1) AS mean_f1, max(f1) AS highest_f1
    FROM (SELECT run_id, model, (scores ->> 'f1_score')::DOUBLE AS f1 FROM models)
    LEFT JOIN winners USING (run_id, model)
    WHERE f1 IS NOT NULL GROUP BY model"""
