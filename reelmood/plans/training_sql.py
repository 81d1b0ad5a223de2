"""DuckDB SQL equivalents of the training jobs that have a closed-form solution."""

from reelmood.plans.inputs_sql import (
    SPLIT_REVIEWS,
    WEIGHTS,
    fit_vocabulary_cte,
    naive_bayes_ctes,
    build_token_query,
)

NAIVE_BAYES_FIT = (SPLIT_REVIEWS, fit_vocabulary_cte(), WEIGHTS, naive_bayes_ctes(0.1))

TRAIN_NAIVE_BAYES = build_token_query(
    *NAIVE_BAYES_FIT, select="SELECT label, term, log_prob, log_prior FROM bayes"
)

NAIVE_BAYES_HOLDOUT = build_token_query(
    *NAIVE_BAYES_FIT,
    select="SELECT id AS review_id, label, prediction, confidence FROM verdicts"
)
