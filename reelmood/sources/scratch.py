"""Intermediate tables stored in the shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelmood.sources.folders import hadoop_path


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the context's checkpoint folder. Only local mode may leave both unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelmood-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/reelmood/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new unique output path."""
    return str(output_dir) if output_dir else new_unique_path(spark, "output")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the checkpoint folder. It is deleted when the application exits."""
    folder = new_unique_path(spark, prefix)
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return folder


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a Parquet table in a scratch folder and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and allows column
    pruning on each read.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
