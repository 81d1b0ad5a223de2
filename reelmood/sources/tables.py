"""Input table schemas and readers. Each table is a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "reviews": "review_id bigint, film_id bigint, source_split string, text string, label int",
    "submissions": (
        "submission_id bigint, session_id bigint, film_id bigint, "
        "submitted_at timestamp, received_at timestamp, text string"
    ),
    "run_reports": "run_id bigint, evaluation_json string, profile_json string",
    "stop_words": "word string, list_name string",
    "noun_lexicon": "lemma string",
    "noun_exceptions": "form string, bases array<string>",
    "saved_terms": "term string, term_idx int, idf double",
    "saved_word_vectors": "word string, vector array<float>",
    "saved_models": (
        "model string, fold int, model_order int, feature_set string, intercept double, "
        "coefficients array<double>, sigmoid_slope double, sigmoid_offset double"
    ),
    "saved_forests": "model string, model_order int, feature_set string, width int",
    "saved_trees": (
        "model string, tree int, node int, feature int, threshold double, left int, right int, positive_share double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning if needed to parallelize expensive per-row processing."""
    return spread(read_table(spark, data_dir, name))


def spread(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` to the default parallelism, skipping the shuffle if it already has enough partitions.

    If ``df`` includes a join, pass its source scan as ``scan_df``: getting a join's partition count would execute it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if (df if scan_df is None else scan_df).rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )
