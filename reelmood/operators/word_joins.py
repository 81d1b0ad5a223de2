"""Join word occurrences to a lookup table that is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, monotonically_increasing_id

from reelmood.sources.scratch import materialize

HOT_WORDS = 10_000


def with_row_keys(df: DataFrame) -> DataFrame:
    """Add a unique ``row_key``. The result is materialized so that task retries cannot assign different keys."""
    if df.isStreaming:
        raise ValueError(
            "A word table this large must be joined; on a stream, apply it through StreamTarget.prepare"
        )
    return materialize(
        df.withColumn("row_key", monotonically_increasing_id()), "keyed-rows"
    )


def skew_join_on_word(
    occurrences: DataFrame, lookup: DataFrame, hot_words: int = HOT_WORDS
) -> DataFrame:
    """Inner join on ``word``, handling skew in ``occurrences``. The join key must be unique in ``lookup``.

    The ``hot_words`` most frequent words use a broadcast join. Only the remaining occurrences are
    shuffled, and none of their keys accounts for more than ``1 / hot_words`` of all occurrences.
    """
    counts = occurrences.groupBy("word").count()
    hot_keys = materialize(
        counts.orderBy(desc("count"), "word").limit(hot_words).select("word"),
        "hot-words",
    )
    hot_joined = occurrences.join(
        broadcast(lookup.join(broadcast(hot_keys), "word", "left_semi")), "word"
    )
    cold_joined = occurrences.join(broadcast(hot_keys), "word", "left_anti").join(
        lookup, "word"
    )
    return hot_joined.unionByName(cold_joined)
