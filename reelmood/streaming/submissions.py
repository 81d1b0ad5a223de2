"""Streaming jobs over submissions. Texts are scored map-side, so only the results are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    struct,
    when,
    window,
)

from reelmood.functions.labels import POSITIVE
from reelmood.operators.explanation import ANALYSIS_COLUMNS, SentimentAnalyzer
from reelmood.operators.frames import explode_tokens
from reelmood.operators.ranking import with_word_cloud_weights, top_k_per_group
from reelmood.operators.submissions import (
    ACCEPTED,
    deduplicate_deliveries,
    filter_non_blank,
    submission_status,
)
from reelmood.sources.folders import current_version
from reelmood.streaming.runner import StreamTarget

CLOUD_WORDS = 30


def analyze_submission_stream(
    arrivals: DataFrame, target: StreamTarget, analyzer: SentimentAnalyzer
) -> DataFrame:
    """Score, explain and deduplicate submissions as they arrive.

    The output table is partitioned by ``status``, which quarantines rejected submissions by rejection reason.
    """
    validated_df = arrivals.withColumn("status", submission_status(col("text")))
    analyzed_df, target = target.prepare(
        validated_df, analyzer.analyze, analyzer.needs_join
    )
    is_accepted = col("status") == ACCEPTED
    results_df = deduplicate_deliveries(
        analyzed_df,
        "status",
        *(when(is_accepted, col(name)).alias(name) for name in ANALYSIS_COLUMNS),
    )
    return (
        target.append(results_df, partition_by="status")
        .where(is_accepted)
        .select("submission_id", *ANALYSIS_COLUMNS)
    )


def stream_film_sentiment_hourly(
    arrivals: DataFrame, target: StreamTarget, analyzer: SentimentAnalyzer
) -> DataFrame:
    """Aggregate sentiment per film in hourly event-time windows, including arbitrarily late data."""
    valid_df = filter_non_blank(arrivals).dropna(subset=["film_id", "submitted_at"])
    classified_df, target = target.prepare(
        valid_df, analyzer.classify, analyzer.needs_join
    )
    hourly_df = (
        deduplicate_deliveries(
            classified_df, "film_id", "submitted_at", "prediction", "confidence"
        )
        .groupBy("film_id", window("submitted_at", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("submission_count"),
            count_if(col("prediction") == POSITIVE).alias("positive_count"),
            avg("confidence").alias("mean_confidence"),
        )
    )
    return target.upsert(hourly_df, "film_id", "hour_start")


def stream_session_verdicts(
    arrivals: DataFrame, target: StreamTarget, analyzer: SentimentAnalyzer
) -> DataFrame:
    """Upsert each session's latest prediction. Duplicates don't affect ``max``, so no deduplication state is needed."""
    valid_df = filter_non_blank(arrivals).dropna(subset=["session_id"])
    classified_df, target = target.prepare(
        valid_df, analyzer.classify, analyzer.needs_join
    )
    sent_at = coalesce("submitted_at", "received_at").alias("sent_at")
    latest = F.max(struct(sent_at, "submission_id", "prediction", "confidence")).alias(
        "latest"
    )
    predictions_df = (
        classified_df.groupBy("session_id")
        .agg(latest)
        .select("session_id", "latest.*")
        .drop("sent_at")
    )
    return target.upsert(predictions_df, "session_id")


def stream_top_words(
    arrivals: DataFrame, target: StreamTarget, analyzer: SentimentAnalyzer
) -> DataFrame:
    """Maintain the 30 most frequent words per predicted sentiment, for live word clouds.

    Counts never decrease, so only the previous top words and those updated by the batch need to be ranked.
    """
    analyzed_df, target = target.prepare(
        filter_non_blank(arrivals), analyzer.analyze, analyzer.needs_join
    )
    deduped_df = deduplicate_deliveries(analyzed_df, "sentiment", "tokens")
    counts_df = (
        explode_tokens(deduped_df, "sentiment")
        .groupBy("sentiment", "word")
        .agg(count("*").alias("occurrences"))
    )

    def update_top_words(updates_df: DataFrame) -> DataFrame:
        candidates_df = updates_df
        if current_path := current_version(updates_df.sparkSession, target.table_path):
            combined_df = updates_df.unionByName(
                updates_df.sparkSession.read.schema(updates_df.schema).parquet(
                    current_path
                )
            )
            candidates_df = combined_df.groupBy("sentiment", "word").agg(
                F.max("occurrences").alias("occurrences")
            )
        ranked_df = top_k_per_group(
            candidates_df, ["sentiment"], col("occurrences"), "word", CLOUD_WORDS
        )
        return with_word_cloud_weights(
            ranked_df.select("sentiment", "rank", "word", "occurrences"), ["sentiment"]
        )

    return target.replace(counts_df, "update", update_top_words)
