"""DuckDB SQL equivalents of the tuning jobs that have a closed-form solution."""

from reelmood.plans.inputs_sql import (
    SCORES,
    SPLIT_REVIEWS,
    WEIGHTS,
    fit_vocabulary_cte,
    naive_bayes_ctes,
    build_token_query,
)

TUNE_NAIVE_BAYES_SMOOTHING = build_token_query(
    SPLIT_REVIEWS,
    fit_vocabulary_cte(),
    WEIGHTS,
    naive_bayes_ctes(0.01, 0.1, 0.5, 1, 10),
    SCORES,
    select="SELECT model_order AS setting, model AS alpha, tn, fp, fn, tp, f1_score, is_best FROM scores",
)


def _build_accuracy_query(max_terms: int, max_words: int) -> str:
    return build_token_query(
        SPLIT_REVIEWS,
        fit_vocabulary_cte(max_terms, max_words),
        WEIGHTS,
        naive_bayes_ctes(0.1),
        select=f"""
        SELECT {max_terms} AS max_terms, {max_words} AS max_words,
               (SELECT count(*) FROM vocabulary)::INT AS vocabulary_size, count(*) AS test_rows,
               count(*) FILTER (label = prediction) AS correct, coalesce(avg((label = prediction)::INT), 0) AS accuracy
        FROM verdicts""",
    )


TUNE_VOCABULARY_SETTINGS = " UNION ALL ".join(
    f"({_build_accuracy_query(max_terms, max_words)})"
    for max_terms in (1_000, 10_000, 100_000)
    for max_words in (1, 2)
)
