"""General DataFrame helpers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` to Arrow, or return None if it exceeds ``max_rows``. Used as a size check before broadcasting."""
    table = df.limit(max_rows + 1).toArrow()
    return table.combine_chunks() if table.num_rows <= max_rows else None


def with_udf_barrier(df: DataFrame, column: str) -> DataFrame:
    """Add an optimizer barrier so the UDF behind ``column`` is evaluated only once. The rows are unchanged.

    Spark inlines a UDF into every downstream UDF and filter that uses its result, but never across a generator.
    """
    return df.withColumn(column, array(column)).withColumn(
        column, explode_outer(column)
    )


def explode_structs(df: DataFrame, structs: Column, *keep_cols: str) -> DataFrame:
    """Explode an array of structs to one row per non-null element, with ``keep_cols`` and the struct's fields."""
    # An inner explode makes Spark add an empty-array filter, which evaluates an expensive array expression twice.
    exploded_df = df.select(*keep_cols, structs.alias("element")).withColumn(
        "element", explode_outer("element")
    )
    return exploded_df.where(col("element").isNotNull()).select(*keep_cols, "element.*")


def explode_tokens(tokenized_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``tokens`` to one row per occurrence, with ``keep_cols`` and ``word``."""
    exploded_df = tokenized_df.select(*keep_cols, explode_outer("tokens").alias("word"))
    return exploded_df.where(col("word").isNotNull())
