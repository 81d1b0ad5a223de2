"""A keyed Parquet table optimized for frequent small upserts."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.types import StructType

from reelmood.sources.folders import list_complete_versions, exists, new_version

SNAPSHOT, CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class UpsertTable:
    """Merge-on-read table: each upsert writes only its own rows, and reads return the latest row per key.

    After ``max_changes`` upserts the table is compacted into a snapshot, which bounds the read cost.
    Replaying the last upsert is idempotent, as required for stream restarts.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    max_changes: int = 20

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``updates_df``."""
        paths = self._live_parts()
        with new_version(self.spark, self.path) as folder:
            updates_df.write.parquet(f"{folder}/{CHANGES}")
            if len(paths) >= self.max_changes:
                self._merge([f"{folder}/{CHANGES}", *paths]).write.parquet(
                    f"{folder}/{SNAPSHOT}"
                )

    def read(self) -> DataFrame:
        paths = self._live_parts()
        return (
            self._merge(paths) if paths else self.spark.createDataFrame([], self.schema)
        )

    def _live_parts(self) -> list[str]:
        """Return the paths of the latest snapshot, if any, and all subsequent changes, newest first."""
        paths = []
        for folder in list_complete_versions(self.spark, self.path):
            if exists(self.spark, f"{folder}/{SNAPSHOT}"):
                return [*paths, f"{folder}/{SNAPSHOT}"]
            paths.append(f"{folder}/{CHANGES}")
        return paths

    def _merge(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        version_dfs = (
            reader.parquet(path).withColumn("age", lit(age))
            for age, path in enumerate(paths)
        )
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        latest_df = (
            reduce(DataFrame.unionByName, version_dfs)
            .groupBy(*self.keys)
            .agg(min_by(values, "age").alias("newest"))
        )
        return latest_df.select(*self.keys, "newest.*").select(self.schema.names)
