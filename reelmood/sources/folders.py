"""Versioned output folders with atomic commits.

Each write goes to a new numbered folder and is committed by adding a completion marker. Readers use
the latest complete version, so a failed job leaves the previous output in use. Nothing is renamed or
deleted, so commits are also atomic on object stores. Assumes a single writer per path at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"
VERSION_PREFIX = "version-"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        jvm_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_subfolders(spark: SparkSession, path: str, prefix: str = "") -> Iterator[str]:
    """Yield the names of non-hidden subfolders of ``path`` that start with ``prefix``, in descending order.

    Names are fetched lazily from the JVM, so finding the latest of many versions stays cheap.
    """
    file_system, pattern = hadoop_path(spark, f"{path}/{prefix}*")
    for entry in reversed(file_system.globStatus(pattern) or []):
        name = entry.getPath().getName()
        if entry.isDirectory() and not name.startswith(("_", ".")):
            yield name


def list_complete_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the complete version folders under ``path``, newest first."""
    for name in list_subfolders(spark, path, VERSION_PREFIX):
        if exists(spark, f"{path}/{name}/{COMPLETE_MARKER}"):
            yield f"{path}/{name}"


def last_version_number(spark: SparkSession, path: str) -> int:
    """Return the highest version number under ``path``, including incomplete versions, or 0 if there are none."""
    return int(
        next(list_subfolders(spark, path, VERSION_PREFIX), "0").removeprefix(
            VERSION_PREFIX
        )
    )


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest complete version folder under ``path``, or None if there is none."""
    return next(list_complete_versions(spark, path), None)


def require_version(spark: SparkSession, path: str) -> str:
    """Like ``current_version``, but raise ``FileNotFoundError`` if no complete version exists."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(
            f"{path} is missing or unfinished; run the job that writes it first"
        )
    return folder


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version folder and commit it as the current version if the block exits without an error."""
    folder = f"{path}/{VERSION_PREFIX}{last_version_number(spark, path) + 1:08d}"
    yield folder
    file_system, marker = hadoop_path(spark, f"{folder}/{COMPLETE_MARKER}")
    file_system.create(marker, False).close()


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of a Parquet table and return the stored table."""
    with new_version(df.sparkSession, path) as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by ``publish_table``."""
    return spark.read.parquet(require_version(spark, path))
