"""Batch jobs.

Each job takes a SparkSession and ``data_dir``, the directory of input tables, and returns a DataFrame. Jobs that
write output take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Jobs that load saved models take ``model_dir``, which defaults to ``data_dir``.

Each ``<name>_sql`` module holds the DuckDB reference queries that the tests use to verify the jobs in ``<name>``.
"""
