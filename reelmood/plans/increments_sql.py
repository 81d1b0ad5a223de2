"""DuckDB reference query for incremental scoring: the expected totals, computed over all submissions in one batch."""

from reelmood.plans.inputs_sql import (
    ACCEPTED_SUBMISSIONS,
    DEFAULT_MODEL_ANALYSES,
    build_token_query,
)

SCORE_IN_INCREMENTS = build_token_query(
    ACCEPTED_SUBMISSIONS,
    DEFAULT_MODEL_ANALYSES,
    select="""
    SELECT (coalesce(submitted_at, received_at) AT TIME ZONE 'UTC')::DATE AS submitted_day,
           count(*) AS submission_count, count(*) FILTER (prediction = 1) AS positive_count,
           count(*) FILTER (
               (received_at AT TIME ZONE 'UTC')::DATE > (submitted_at AT TIME ZONE 'UTC')::DATE
           ) AS late_count,
           avg(confidence) AS mean_confidence
    FROM analyses GROUP BY submitted_day""",
)
