"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

NUM_SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], score: Column, key: str, k: int
) -> DataFrame:
    """Return the ``k`` highest-scoring rows per group with a 1-based ``rank``, breaking ties by lowest ``key``.

    To handle skew, rows are first ranked within salt buckets, so no task sorts an entire class or popular film.
    The final ranking sees at most ``NUM_SALT_BUCKETS * k`` rows per group.
    """
    sort_cols = (score.desc(), col(key))
    salted_window = Window.partitionBy(
        *group_cols, pmod(xxhash64(key), lit(NUM_SALT_BUCKETS))
    ).orderBy(*sort_cols)
    group_window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
    for window in (salted_window, group_window):
        df = df.withColumn("rank", row_number().over(window)).where(col("rank") <= k)
    return df


def with_row_position(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Add a 0-based ``position`` by ascending ``sort_cols``. Only for bounded-size input, such as a top-k report."""
    entry = struct(struct(*sort_cols).alias("key"), struct(*df.columns).alias("row"))
    sorted_df = df.agg(sort_array(collect_list(entry)).alias("entries"))
    return sorted_df.select(posexplode("entries.row").alias("position", "row")).select(
        "row.*", "position"
    )


def with_word_cloud_weights(
    ranked_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``weight`` to a top-k report: each row's ``occurrences`` divided by the group maximum."""
    max_occurrences = F.max("occurrences").over(Window.partitionBy(*group_cols))
    return ranked_df.withColumn("weight", try_divide("occurrences", max_occurrences))
