"""Classes of near duplicates: similarity sketches, banding, and exact verification.

Equal texts become one node first. Nodes that share a band's hash are in one bucket, whose smallest node is
its pivot. All buckets of a pivot form one neighbourhood, so a text that shares many bands with another is
fetched once for it, and ``link_verification`` finds the true links there.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from reelmood.functions.batches import matrix_to_lists, to_struct_array
from reelmood.llm.chunks import ROW_OVERHEAD_BYTES, map_texts
from reelmood.llm.joins import document_key, materialize_lookup_table, exclude_documents
from reelmood.llm.link_verification import JaccardVerifier
from reelmood.llm.shingles import build_hashed_shingle_sets
from reelmood.llm.similarity_sketch import hash_bands, compute_num_bands, sketch_sets
from reelmood.sources.scratch import materialize


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-7,
    band_rows: int = 5,
    tile_bytes: int = 1 << 20,
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles``, ``class_size`` and the key of its cluster's ``keeper``.

    Two documents match if their shingle sets have a Jaccard similarity of at least ``threshold``. Clusters
    are the connected components of these matches, and every match is verified on the actual shingles.
    ``miss_rate`` is the LSH false negative rate at the threshold; more similar pairs are missed less often.
    ``tile_bytes`` sets how much text a task compares at a time and does not affect the result.

    The keeper is the document with the smallest id, nulls last. Texts that are null or have no words never
    match. Duplicate rows are treated like any other exact duplicates. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    sketch = _compute_lsh_buckets(
        shingle_words, band_rows, compute_num_bands(threshold, band_rows, miss_rate)
    )
    sketches = docs.select(
        document_key(docs),
        unhex(sha2("text", 256)).alias("digest"),
        (octet_length("text") + ROW_OVERHEAD_BYTES).alias("n_bytes"),
        inline(array(sketch)),
    )
    # Materialize the generated row ids so that a task retry cannot change them.
    rows = materialize(
        sketches.withColumn("row", monotonically_increasing_id()), "sketches"
    )

    exact_duplicates = _aggregate_duplicate_keys(
        rows.where("n_shingles > 0"), "digest", F.min("row").alias("node"), "copies"
    )
    rows = rows.join(exact_duplicates.drop("count"), "digest", "left").withColumn(
        "node", coalesce("node", "row")
    )
    nodes = rows.where("node = row AND n_shingles > 0")

    buckets = nodes.select("node", explode_outer("buckets").alias("bucket"))
    pivots = _aggregate_duplicate_keys(
        buckets, "bucket", F.min("node").alias("pivot"), "pivots"
    )
    members = buckets.join(pivots, "bucket").select("pivot", "node").distinct()
    members = materialize(
        members.join(nodes.select("node", "document", "n_bytes", "n_shingles"), "node"),
        "members",
    )
    candidates = materialize_lookup_table(
        members.select("document", "node").distinct(), "candidates"
    )
    texts = (
        docs.select(document_key(docs), "text")
        .join(candidates, "document")
        .select("node", "text")
        .distinct()
    )

    verifier = JaccardVerifier(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000), tile_bytes
    )
    roots = materialize_lookup_table(
        verifier.components(members, materialize(texts, "candidate-texts")), "roots"
    )
    rows = rows.join(roots, "node", "left").select(
        "document", "n_shingles", coalesce("root", "node").alias("root")
    )
    representative = min_by(
        "document", struct(isnull("document.doc_id"), "document")
    ).alias("keeper")
    return rows.join(
        _aggregate_duplicate_keys(rows, "root", representative, "keepers"),
        "root",
        "left",
    ).select(
        "document",
        "n_shingles",
        coalesce("count", lit(1)).alias("class_size"),
        coalesce("keeper", "document").alias("keeper"),
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep one row, with all its columns, per cluster from ``cluster_near_duplicates``: the ``keeper`` row."""
    duplicates = cluster_near_duplicates(docs, **settings).where("class_size > 1")
    row_counts = duplicates.groupBy(
        "document", expr("document = keeper").alias("is_keeper")
    ).count()
    excluded_keys = materialize(
        row_counts.where("NOT is_keeper OR count > 1"), "surplus-documents"
    )
    unique_docs = exclude_documents(docs, excluded_keys)
    # Only keepers with duplicate rows need their texts shuffled for deduplication.
    duplicate_keepers = materialize_lookup_table(
        excluded_keys.where("is_keeper").select("document"), "repeated-keepers"
    )
    if duplicate_keepers.isEmpty():
        return unique_docs
    duplicate_rows = docs.join(
        duplicate_keepers,
        document_key(docs) == duplicate_keepers["document"],
        "left_semi",
    )
    return unique_docs.union(duplicate_rows.dropDuplicates(["doc_id", "text"]))


def _compute_lsh_buckets(shingle_words: int, band_rows: int, num_bands: int) -> Column:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_hashed_shingle_sets(texts, shingle_words)
        buckets = hash_bands(
            sketch_sets(hashes, offsets, num_bands * band_rows), band_rows
        )
        return to_struct_array(
            n_shingles=np.diff(offsets), buckets=matrix_to_lists(buckets)
        )

    return map_texts(
        sketch_texts, col("text"), "n_shingles bigint, buckets array<bigint>"
    )


def _aggregate_duplicate_keys(
    df: DataFrame, key: str, agg_expr: Column, label: str
) -> DataFrame:
    """Return ``agg_expr`` and the row ``count`` for each ``key`` that occurs more than once."""
    return materialize_lookup_table(
        df.groupBy(key).agg(agg_expr, count("*").alias("count")).where("count > 1"),
        label,
        32,
    )
