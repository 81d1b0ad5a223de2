"""Reshard a corpus to a new shard count or new shard sizes with minimal data movement.

A shard is a list of Parquet files. A minimum-cost flow from the current sizes to the target capacities determines
how many bytes each old shard transfers to each new one. Transfers are mapped to blocks of contiguous rows, and only
files with an outgoing block are rewritten. No text is shuffled, and existing files are never modified or deleted.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lead,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from reelmood.llm.joins import broadcast_if_small, materialize_lookup_table
from reelmood.llm.min_cost_flow import Arc, solve_min_cost_flow
from reelmood.sources.folders import new_version, require_version

# The plan holds one entry per file, like Spark's own file listing.
MAX_FILES = 2_000_000
# Split points are located using stripes of this many rows, so no task has to hold the rows of an entire file.
STRIPE_ROWS = 1024
MANIFEST_SCHEMA = "file string, shard int, n_rows bigint, size bigint"


class ShardFile(NamedTuple):
    file: str
    shard: int
    n_rows: int
    size: int


class TransferBlock(NamedTuple):
    """The rows of a file from ``first_byte`` up to the next block, and their target shard."""

    file: str
    first_byte: int
    shard: int


def row_size_bytes(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` plus one terminator byte. Null text has size 1."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


@dataclass(frozen=True)
class ShardedDataset:
    """Parquet files with a ``text`` column, listed in their order within each shard."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> Self:
        """Create a dataset with one shard per non-empty file of a table, numbered in file name order.

        Tables with partition columns are rejected, because moved rows would lose those columns.
        """
        df = spark.read.parquet(path)
        files = [
            ShardFile(file, shard, *stats)
            for shard, (file, *stats) in enumerate(_collect_file_stats(df))
        ]
        if files and spark.read.parquet(unquote(files[0].file)).columns != df.columns:
            raise ValueError(
                f"{path} is partitioned by folders; its files must hold all of their columns"
            )
        return cls(spark, df.schema, files)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> Self:
        """Load the output of the latest completed ``reshard`` run in ``output_dir``."""
        version_dir = require_version(spark, output_dir)
        files = sorted(
            ShardFile(*row)
            for row in spark.read.schema(MANIFEST_SCHEMA)
            .parquet(f"{version_dir}/manifest")
            .collect()
        )
        return cls(spark, spark.read.parquet(f"{version_dir}/schema").schema, files)

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        sizes = Counter()
        for entry in self.files:
            sizes[entry.shard] += entry.size
        return dict(sizes)

    def rows(self) -> DataFrame:
        """Return each row as a ``row`` struct with its ``shard`` and ``slot``, a contiguous 0-based index per shard."""
        row_counts, file_offsets = Counter(), []
        for entry in self.files:
            file_offsets.append((entry.file, entry.shard, row_counts[entry.shard]))
            row_counts[entry.shard] += entry.n_rows
        offsets_df = _build_file_lookup(
            self.spark, file_offsets, "file string, shard int, first_slot bigint"
        )
        joined_df = self.scan(entry.file for entry in self.files).join(
            offsets_df, "file"
        )
        return joined_df.select(
            "row", "shard", (col("first_slot") + col("row_index")).alias("slot")
        )

    def scan(self, files: Iterable[str]) -> DataFrame:
        """Read the given files as ``file``, ``row_index`` and a ``row`` struct."""
        if paths := sorted({unquote(file) for file in files}):
            return _with_row_location(
                self.spark.read.schema(self.schema).parquet(*paths)
            )
        output_schema = (
            StructType()
            .add("file", "string")
            .add("row_index", "long")
            .add("row", self.schema)
        )
        return self.spark.createDataFrame([], output_schema).limit(0)


def reshard(
    dataset: ShardedDataset,
    capacities: Sequence[float],
    output_dir: str,
    zones: Mapping[int, str] | None = None,
) -> ShardedDataset:
    """Rebalance shards ``0, 1, ...`` in proportion to ``capacities``, and write the new files and manifest.

    Files with no outgoing rows stay in place and are referenced by the manifest. Each row is assigned to the
    block containing its midpoint, so a shard deviates from its target by at most half a row per block boundary.
    All rows are preserved unchanged, including extra columns and duplicates; an empty corpus yields
    empty shards. The result becomes visible to ``ShardedDataset.load`` atomically.
    """
    spark = dataset.spark
    blocks = list(
        split_into_blocks(
            dataset.files, plan_transfers(dataset.sizes(), capacities, zones)
        )
    )
    old_shard_by_file = {entry.file: entry.shard for entry in dataset.files}
    affected_files = {
        block.file for block in blocks if block.shard != old_shard_by_file[block.file]
    }
    files = [entry for entry in dataset.files if entry.file not in affected_files]
    with new_version(spark, output_dir) as version_dir:
        if affected_files:
            files += _rewrite_blocks(
                dataset,
                [block for block in blocks if block.file in affected_files],
                f"{version_dir}/files",
            )
        spark.createDataFrame(files, MANIFEST_SCHEMA).coalesce(1).write.parquet(
            f"{version_dir}/manifest"
        )
        dataset.scan([]).select("row.*").write.parquet(f"{version_dir}/schema")
    return ShardedDataset(spark, dataset.schema, sorted(files))


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[float],
    zones: Mapping[int, str] | None = None,
) -> dict[tuple[int, int], int]:
    """Return the bytes to transfer per (old shard, new shard) pair. Bytes whose shard id is unchanged do not move.

    The plan minimizes total bytes moved, then cross-zone bytes. ``zones`` maps shards to locations.
    """
    if min(capacities, default=-1) < 0 or not any(capacities):
        raise ValueError(
            "Capacities must not be negative, and at least one must be positive"
        )
    total_bytes = sum(sizes.values())
    get_zone = (zones or {}).get
    bytes_per_capacity = total_bytes / sum(map(Fraction, capacities))

    # Route transfers through one node per zone to avoid an arc for every pair of shards.
    arcs = []
    for shard, size in sorted(sizes.items()):
        arcs.append(Arc("source", ("old", shard), size))
        arcs.append(Arc(("old", shard), ("new", shard), size))
        arcs.append(Arc(("old", shard), ("zone", get_zone(shard)), size, cost=2))
    for shard, capacity in enumerate(capacities):
        arcs.append(Arc(("zone", get_zone(shard)), ("new", shard), total_bytes))
        arcs.append(
            Arc(
                ("new", shard),
                "sink",
                math.ceil(Fraction(capacity) * bytes_per_capacity),
            )
        )
    for zone in dict.fromkeys(map(get_zone, [*sorted(sizes), *range(len(capacities))])):
        arcs += [
            Arc(("zone", zone), "between zones", total_bytes, cost=1),
            Arc("between zones", ("zone", zone), total_bytes),
        ]

    transfers = Counter()
    for ((_, old_shard), *_, (_, new_shard), _), num_bytes in solve_min_cost_flow(
        arcs, "source", "sink"
    ):
        transfers[old_shard, new_shard] += num_bytes
    return dict(transfers)


def split_into_blocks(
    files: Sequence[ShardFile], transfers: Mapping[tuple[int, int], int]
) -> Iterator[TransferBlock]:
    """Split each old shard's files into transfer blocks, assigning retained bytes first to limit file rewrites."""
    pending = defaultdict(deque)
    for old_shard, new_shard in sorted(
        transfers, key=lambda pair: (pair[0] != pair[1], pair)
    ):
        pending[old_shard].append((new_shard, transfers[old_shard, new_shard]))
    for entry in files:
        first_byte = 0
        while first_byte < entry.size:
            shard, num_bytes = pending[entry.shard].popleft()
            yield TransferBlock(entry.file, first_byte, shard)
            first_byte += num_bytes
            if first_byte > entry.size:
                pending[entry.shard].appendleft((shard, first_byte - entry.size))


def _with_row_location(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    row = struct(*(df[f"`{name.replace('`', '``')}`"] for name in df.columns))
    return df.select(
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_index"),
        row.alias("row"),
    )


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    if len(df.inputFiles()) > MAX_FILES:
        raise ValueError(
            f"More than {MAX_FILES} files cannot be planned for at once; compact them first"
        )
    stats_df = (
        _with_row_location(df)
        .groupBy("file")
        .agg(count("*"), F.sum(row_size_bytes(col("row.text"))))
    )
    return sorted(map(tuple, stats_df.collect()))


def _build_file_lookup(
    spark: SparkSession, entries: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a lookup table whose join key is ``file``, the first field of each entry."""
    return broadcast_if_small(
        spark.createDataFrame(entries, schema),
        sum(len(file) + 96 for file, *_ in entries),
    )


def _rewrite_blocks(
    dataset: ShardedDataset, blocks: Sequence[TransferBlock], output_dir: str
) -> list[ShardFile]:
    """Write the blocks partitioned by shard and return manifest entries for the new files."""
    ranges_df = materialize_lookup_table(
        _blocks_to_row_ranges(dataset, blocks), "row-ranges", octet_length("file")
    )
    rows_df = dataset.scan(block.file for block in blocks).join(ranges_df, "file")
    rows_df = rows_df.where(
        "row_index >= first_row AND (row_index < end_row OR end_row IS NULL)"
    )
    partition_col = "shard"
    while partition_col in map(str.lower, dataset.schema.names):
        partition_col = f"new_{partition_col}"
    rows_df.select("row.*", col("shard").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(output_dir)
    file_stats = _collect_file_stats(
        dataset.spark.read.schema(dataset.schema).parquet(output_dir)
    )
    return [
        ShardFile(
            file, int(file.split("/")[-2].removeprefix(f"{partition_col}=")), *stats
        )
        for file, *stats in file_stats
    ]


def _blocks_to_row_ranges(
    dataset: ShardedDataset, blocks: Sequence[TransferBlock]
) -> DataFrame:
    """Convert blocks to row ranges: ``file``, ``shard``, ``first_row`` and ``end_row`` (null at end of file)."""
    blocks_df = _build_file_lookup(
        dataset.spark, blocks, "file string, first_byte bigint, shard int"
    )
    rows_df = dataset.scan(block.file for block in blocks if block.first_byte)
    row_sizes_df = rows_df.select(
        "file", "row_index", row_size_bytes(col("row.text")).alias("size")
    )
    stripes_df = row_sizes_df.groupBy(
        "file", floor(col("row_index") / STRIPE_ROWS).alias("stripe")
    ).agg(
        F.sum("size").alias("size"),
        sort_array(collect_list(struct("row_index", "size")))["size"].alias(
            "row_sizes"
        ),
    )
    stripes_df = stripes_df.withColumn(
        "end", F.sum("size").over(Window.partitionBy("file").orderBy("stripe"))
    )
    splits_df = stripes_df.join(blocks_df, "file").where(
        "first_byte > 0 AND first_byte >= end - size AND first_byte < end"
    )

    def advance_offset(acc: Column, size: Column) -> Column:
        is_before_split = acc["byte"] + size / 2 <= col("first_byte")
        return struct(
            (acc["byte"] + size).alias("byte"),
            (acc["row"] + is_before_split.cast("int")).alias("row"),
        )

    initial = struct(
        (col("end") - col("size")).alias("byte"),
        (col("stripe") * STRIPE_ROWS).alias("row"),
    )
    offsets_df = splits_df.select(
        *blocks_df.columns,
        aggregate("row_sizes", initial, advance_offset)["row"].alias("first_row"),
    )
    starts_df = offsets_df.unionByName(
        blocks_df.where("first_byte = 0").withColumn("first_row", lit(0))
    )
    end_row = lead("first_row").over(Window.partitionBy("file").orderBy("first_byte"))
    return starts_df.select("file", "shard", "first_row", end_row.alias("end_row"))
