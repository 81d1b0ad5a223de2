"""Deterministic splits, folds and samples, based on hashed ids and independent of row order and file layout."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    floor,
    greatest,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from reelmood.functions.labels import is_labelled
from reelmood.sources.scratch import materialize

SEED = 42
TEST_SHARE = 0.2
FOLDS = 3
TRAIN, TEST = "train", "test"

# Each class is ranked in ranges of digests that share a prefix. Four hex digits give 65,536 ranges,
# which bounds the size of the offsets table.
RANGE_DIGITS = 4


def stratified_split(
    reviews: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return labelled reviews with ``split``: the first ``test_fraction`` of each class in digest order is 'test'."""
    labelled = reviews.where(is_labelled(col("label")))
    is_test = _is_within_quota(labelled, _test_quota(test_fraction), seed)
    return labelled.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def assign_folds(
    reviews: DataFrame,
    test_fraction: float = TEST_SHARE,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``review_id``, ``label``, ``split`` (as in ``stratified_split``) and ``fold`` for each labelled review.

    Each class's training reviews are assigned to folds round-robin in digest order; test reviews get a null fold.
    """
    hashed_ids = _with_digests(reviews.where(is_labelled(col("label"))), seed)
    train_position = col("position") - _test_quota(test_fraction)
    return _with_positions(hashed_ids, _compute_range_offsets(hashed_ids)).select(
        "review_id",
        "label",
        when(train_position < 0, TEST).otherwise(TRAIN).alias("split"),
        when(train_position >= 0, train_position % folds).cast("int").alias("fold"),
    )


def with_folds(reviews: DataFrame) -> DataFrame:
    """Add ``split`` and ``fold`` from ``assign_folds``; both are null for unlabelled reviews.

    Spark broadcasts the materialized folds if they are small enough and shuffles the reviews otherwise,
    so call this before tokenization and feature extraction.
    """
    return reviews.join(
        materialize(assign_folds(reviews).drop("label"), "folds"), "review_id", "left"
    )


def stratified_sample(
    labelled: DataFrame, size: int, total: int, seed: int = SEED
) -> DataFrame:
    """Sample at most ``size`` of ``total`` labelled reviews, rounding each class's quota down to a minimum of one.

    Takes the first reviews of each class in a digest order that is independent of the train/test split.
    """
    if size < 2:
        raise ValueError("A sample of both classes needs at least two reviews")
    quota = greatest(floor(col("class_size") * size / total), lit(1))
    return labelled.where(_is_within_quota(labelled, quota, f"stratified:{seed}"))


def assign_covering_samples(
    labelled: DataFrame,
    class_sizes: dict[int, int],
    size: int,
    min_samples: int,
    max_samples: int,
    seed: int = SEED,
) -> tuple[DataFrame, int]:
    """Return each ``review_id`` with the indices of the ``samples`` that contain it, and the number of samples.

    Each sample takes a contiguous slice of each class in digest order, using the quotas of ``stratified_sample``.
    The slices start at evenly spaced offsets. The number of samples is the number needed to cover every review,
    clamped between ``min_samples`` and ``max_samples``.
    """
    if size < 2:
        raise ValueError("A sample of both classes needs at least two reviews")
    total = sum(class_sizes.values())
    size = min(size, total)
    required_samples = max(
        math.ceil(count / max(count * size // total, 1))
        for count in class_sizes.values()
    )
    num_samples = min(max(required_samples, min_samples), max_samples)
    class_size = col("class_size")
    quota = greatest(floor(class_size * size / total), lit(1))
    samples = F.filter(
        sequence(lit(0), lit(num_samples - 1)),
        lambda i: pmod(
            col("position") - floor(i * class_size / num_samples), class_size
        )
        < quota,
    )
    hashed_ids = _with_digests(labelled, f"stratified:{seed}")
    return (
        _with_positions(hashed_ids, _compute_range_offsets(hashed_ids)).select(
            "review_id", samples.alias("samples")
        ),
        num_samples,
    )


def sample_rows(reviews: DataFrame, size: int = 500, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of exactly ``size`` reviews, or all if there are fewer, independent of the split.

    Selects the reviews with the lowest pseudo-random keys. Only keys below a threshold are sorted
    (Meng, 2013); the probability that too few pass the filter is below ``exp(-99)``.
    """
    random_key = xxhash64("review_id", lit(f"sample:{seed}")) / 2.0**64 + 0.5
    threshold = (2 * size + 200) / max(reviews.count(), 1)
    return (
        reviews.where(random_key <= threshold)
        .orderBy(random_key, "review_id")
        .limit(size)
    )


def _test_quota(test_fraction: float) -> Column:
    return F.round(col("class_size") * test_fraction).cast("long")


def _is_within_quota(labelled: DataFrame, quota: Column, seed: int | str) -> Column:
    """Return a predicate that matches the first ``quota`` reviews of each class in digest order.

    Only each class's cutoff row is computed, using just ids and labels. The predicate compares each
    row with that cutoff, so the review text is never shuffled.
    """
    hashed_ids = _with_digests(labelled, seed)
    cutoff_ranges = _compute_range_offsets(hashed_ids).where(
        (col("range_start") < quota) & (quota <= col("range_start") + col("range_size"))
    )
    cutoff_rows = _with_positions(hashed_ids, cutoff_ranges).where(
        col("position") == quota - 1
    )
    sort_key = struct(_digest(seed), "review_id")
    predicate = lit(False)
    for label, digest, review_id in cutoff_rows.select(
        "label", "digest", "review_id"
    ).collect():
        cutoff_key = struct(
            lit(digest), lit(review_id).cast("bigint").alias("review_id")
        )
        predicate |= (col("label") == label) & (sort_key <= cutoff_key)
    return predicate


def _digest(seed: int | str) -> Column:
    return md5(concat(lit(f"{seed}:"), col("review_id").cast("string")))


def _with_digests(rows: DataFrame, seed: int | str) -> DataFrame:
    """Return each review's id, label, ``digest`` and ``range`` (the digest prefix)."""
    digests = rows.select("review_id", "label", _digest(seed).alias("digest"))
    return digests.withColumn("range", substring("digest", 1, RANGE_DIGITS))


def _compute_range_offsets(rows: DataFrame) -> DataFrame:
    """Compute the row count, start offset and class size for each class and digest range."""
    range_sizes = rows.groupBy("label", "range").agg(F.count("*").alias("range_size"))
    class_window = Window.partitionBy("label")
    return range_sizes.withColumns(
        {
            "range_start": F.sum("range_size").over(class_window.orderBy("range"))
            - col("range_size"),
            "class_size": F.sum("range_size").over(class_window),
        }
    )


def _with_positions(rows: DataFrame, range_offsets: DataFrame) -> DataFrame:
    """Keep the rows whose range is in ``range_offsets`` and add their zero-based ``position`` within the class."""
    range_window = Window.partitionBy("label", "range").orderBy("digest", "review_id")
    position = col("range_start") + row_number().over(range_window) - 1
    return rows.join(broadcast(range_offsets), ["label", "range"]).withColumn(
        "position", position
    )
