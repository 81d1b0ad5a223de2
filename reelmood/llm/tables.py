"""Read corpus tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelmood.sources.folders import hadoop_path
from reelmood.sources.tables import table_path

# Spark's minimum input split size under the default configuration.
MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, repartitioning it evenly if it is too small to yield one split per core."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    file_system, location = hadoop_path(spark, path)
    is_small = (
        file_system.getContentSummary(location).getLength()
        < parallelism * MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df
