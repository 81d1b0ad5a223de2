"""DuckDB reference queries for the corpus jobs."""

from reelmood.plans.inputs_sql import SPLIT_REVIEWS

SPLIT_CORPUS = f"WITH {SPLIT_REVIEWS} SELECT review_id, label, split, fold FROM texts"
