"""Read file streams and run checkpointed streaming queries."""

import dataclasses
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelmood.sources.folders import exists, hadoop_path, publish_table, read_published
from reelmood.sources.tables import SCHEMAS
from reelmood.sources.upserts import UpsertTable

FILES_PER_BATCH = 1000

# Dropped from staged batches because no streaming job needs them after tokenization.
TEXT_COLUMNS = ("text", "clean_text")

# Late data is always accepted, so state cannot be evicted by a watermark. RocksDB keeps state on disk and
# checkpoints only each batch's changes. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files in ``input_dir`` as a stream, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


@dataclasses.dataclass(frozen=True)
class StreamTarget:
    """Output table and checkpoint location of a streaming job. Restarting with the same folder resumes the job.

    Without a trigger ``interval`` such as ``"1 minute"``, the job processes all available data and returns.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    ``feeder`` is the writer for the staging query, set by ``prepare``.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None
    feeder: DataStreamWriter | None = None

    @property
    def table_path(self) -> str:
        return f"{self.folder}/table"

    def prepare(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        needs_join: bool,
    ) -> tuple[DataFrame, "StreamTarget"]:
        """Apply a row-wise transform and return the resulting stream and the target to write it to.

        A transform that joins and re-aggregates cannot run inside the stream. It runs on each micro-batch of a
        staging query instead, whose output is written exactly once and read back as a stream. A staged target stays
        staged; one started without staging cannot switch, because its checkpoint tracks different source files.
        """
        spark = stream_df.sparkSession
        staging_dir = f"{self.folder}/prepared"
        file_system, jvm_path = hadoop_path(spark, staging_dir)
        if not file_system.exists(jvm_path):
            if not needs_join:
                return transform(stream_df), self
            if exists(spark, f"{self.folder}/checkpoint"):
                raise ValueError(
                    f"{self.folder} was begun with broadcast word tables; use a new folder"
                )
            file_system.mkdirs(jvm_path)

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            _, destination = hadoop_path(spark, f"{staging_dir}/batch-{batch_id}")
            if not file_system.exists(destination):
                temp_path = f"{self.folder}/attempts/{uuid.uuid4().hex}"
                transform(batch_df).drop(*TEXT_COLUMNS).write.parquet(temp_path)
                if not file_system.rename(
                    hadoop_path(spark, temp_path)[1], destination
                ):
                    raise OSError(
                        f"Could not publish batch {batch_id} in {staging_dir}"
                    )

        schema = (
            transform(spark.createDataFrame([], stream_df.schema).limit(0))
            .drop(*TEXT_COLUMNS)
            .schema
        )
        staged_df = (
            spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(staging_dir)
        )
        return staged_df, dataclasses.replace(
            self, feeder=stream_df.writeStream.foreachBatch(stage_batch)
        )

    def append(self, stream_df: DataFrame, partition_by: str) -> DataFrame:
        """Append each row to the table exactly once, and return the table."""
        writer = (
            stream_df.writeStream.format("parquet")
            .partitionBy(partition_by)
            .option("path", self.table_path)
        )
        self._run(stream_df.sparkSession, writer)
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            self.table_path
        )

    def upsert(self, agg_df: DataFrame, *keys: str) -> DataFrame:
        """Upsert the aggregates updated by each micro-batch, and return the table."""
        table = UpsertTable(agg_df.sparkSession, self.table_path, agg_df.schema, keys)
        self._for_each_batch(agg_df, "update", table.upsert)
        return table.read()

    def replace(
        self, agg_df: DataFrame, mode: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Replace a small table with the result of ``transform`` on each micro-batch, and return the table."""
        self._for_each_batch(
            agg_df,
            mode,
            lambda batch_df: publish_table(transform(batch_df), self.table_path),
        )
        return read_published(agg_df.sparkSession, self.table_path)

    def _for_each_batch(
        self, agg_df: DataFrame, mode: str, write_fn: Callable[[DataFrame], object]
    ) -> None:
        """Call ``write_fn`` on each micro-batch. Replay after a restart is safe: batches hold totals, not deltas."""

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            write_fn(batch_df)

        self._run(
            agg_df.sparkSession,
            agg_df.writeStream.outputMode(mode).foreachBatch(write_batch),
        )

    def _run(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        writers = {"feeder-checkpoint": self.feeder} if self.feeder else {}
        with ExitStack() as stack:
            queries = []
            for checkpoint, query_writer in (writers | {"checkpoint": writer}).items():
                with _override_session_settings(spark, settings):
                    queries.append(
                        query_writer.trigger(**trigger).start(
                            checkpointLocation=f"{self.folder}/{checkpoint}"
                        )
                    )
                stack.callback(queries[-1].stop)
                if not self.interval:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(1) for query in queries):
                continue


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored afterwards."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
