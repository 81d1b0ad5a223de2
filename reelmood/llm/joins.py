"""Helpers for joining operator results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct, xxhash64

from reelmood.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20


def document_key(docs: DataFrame) -> Column:
    """Build a ``document`` struct join key that distinguishes documents even with null or duplicate ids.

    Rows with the same id and text share a key, and therefore the same results. Structs with null fields
    still compare as equal, so joins on this key do not drop rows.
    """
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("text_hash")).alias(
        "document"
    )


def broadcast_if_small(table: DataFrame, table_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table is no larger than ``MAX_BROADCAST_BYTES``.

    Larger tables use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(table) if table_bytes <= MAX_BROADCAST_BYTES else table


def materialize_lookup_table(
    rows: DataFrame, purpose: str, extra_bytes: Column | int = 0
) -> DataFrame:
    """Materialize ``rows``, estimate their size, and add a broadcast hint if they are small enough.

    ``extra_bytes`` is the size of a row's strings and arrays. Materializing also hides the upstream
    partitioning, which would otherwise prevent AQE from splitting a skewed join.
    """
    table = materialize(rows, purpose)
    (table_bytes,) = table.agg(
        F.sum(lit(extra_bytes) + 16 * len(table.columns) + 32)
    ).first()
    return broadcast_if_small(table, table_bytes or 0)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``document`` keys in ``excluded``, preserving all columns."""
    keys = materialize_lookup_table(
        excluded.select("document").distinct(), "unwanted-documents"
    )
    return docs.join(keys, document_key(docs) == keys["document"], "left_anti")
