"""Validate and deduplicate texts submitted for scoring. Rows with the same ``submission_id`` are duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from reelmood.functions.text import has_content

ACCEPTED = "accepted"
BLANK = "blank"
MISSING = "missing"


def submission_status(text: Column) -> Column:
    """Return ``missing`` for null, ``blank`` for empty or whitespace-only text, else ``accepted``."""
    return (
        when(text.isNull(), MISSING).when(has_content(text), ACCEPTED).otherwise(BLANK)
    )


def validate_submission_rows(submissions: DataFrame) -> DataFrame:
    """Return one row per submission, with its ``status`` and number of ``deliveries``."""
    status = submission_status(col("text")).alias("status")
    return submissions.groupBy("submission_id", status).agg(
        count("*").alias("deliveries")
    )


def get_rejected_submissions(validated: DataFrame) -> DataFrame:
    """Return the submissions that failed validation, with ``status`` renamed to ``reason``."""
    return validated.where(col("status") != ACCEPTED).withColumnRenamed(
        "status", "reason"
    )


def filter_non_blank(submissions: DataFrame) -> DataFrame:
    """Keep the rows whose text is neither null nor blank."""
    return submissions.where(has_content(col("text")))


def deduplicate_deliveries(deliveries: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``submission_id`` and ``columns``, deduplicated by ``submission_id``.

    Duplicates get identical scores, so this is best applied after scoring to avoid shuffling the text.
    """
    df = deliveries.select("submission_id", *columns)
    if df.isStreaming:
        df = df.mapInArrow(_deduplicate_batches_by_id, df.schema)
    return df.dropDuplicates(["submission_id"])


def _deduplicate_batches_by_id(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``submission_id``.

    Spark does no map-side deduplication on streams, so every duplicate of a hot key would be shuffled to one task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["submission_id"], return_index=True)
        yield batch.take(first_indices)
