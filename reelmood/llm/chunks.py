"""Arrow and NumPy helpers for code that runs inside tasks and must keep its memory bounded."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20
# The arrays that are made from a chunk of text take up to a hundred times its size.
CHUNK_BYTES = 1 << 20
# What a row counts for besides its content, so that a chunk of empty rows is bounded too.
ROW_OVERHEAD_BYTES = 64


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in small batches, unless the session has chosen a size itself.

    The JVM and the worker each hold copies of a batch and of its result, which by default is 64 MB apiece.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column, result_type: DataType | str
) -> Column:
    """Apply a function from texts to one value each, to about ``CHUNK_BYTES`` of text at a time."""
    limit_arrow_batch_size(SparkSession.active())

    def by_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in chunk_ranges(pc.binary_length(texts))]
        )

    by_chunks.__name__ = function.__name__
    return arrow_udf(by_chunks, result_type)(text.cast("string"))


def chunk_ranges(sizes: pa.Array) -> Iterator[slice]:
    """Ranges of rows of about equal total size, which is at most ``CHUNK_BYTES`` without their last row."""
    offsets = lengths_to_offsets(
        sizes.fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    chunk_size = offsets[-1] // (offsets[-1] // CHUNK_BYTES + 1) + 1
    firsts = find_run_starts(offsets[:-1] // chunk_size)
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(sizes)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places where a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range ``start, ..., start + length - 1``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
