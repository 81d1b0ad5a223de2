"""Finding benchmark items inside documents, in built-in functions only.

Items are sorted into size classes. Documents are cut into overlapping windows of each class's size, and a
window is a candidate if its SimHash lies within a Hamming radius of the SimHash of some window of an item.
Documents' windows begin a quarter of their size apart while items' windows begin at every word, so a copy
of an item lines up with an indexed window wherever it stands. Candidates are verified on real shingles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftleft,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reelmood.llm.joins import document_key, materialize_lookup_table, exclude_documents
from reelmood.llm.simhash import (
    index_keys,
    probe_keys,
    with_fingerprint,
    hash_word_features,
)
from reelmood.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Odd, so that no vote on a bit is tied. Items beyond the last class are indexed by all their windows of that size.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 11,
) -> DataFrame:
    """One row per document and item in it: ``document``, ``item_id``, ``first_word`` and ``similarity``.

    Words are runs of letters and digits in any case. The similarity is the share of the item's shingle weight
    found in the item-sized passage near ``first_word``. A shingle weighs one over the number of items that
    have it, so a prompt that many items share does not make a leak. Verbatim copies are always found; edited
    ones if a window stays within ``radius`` bits. A smaller radius makes far fewer comparisons.

    Null and empty texts have no leaks. Items shorter than one shingle are ignored, as they prove nothing.
    Items with the same words count once, under their smallest id, and so do repeated rows of ``docs``.
    Of equally similar passages, the first verbatim one or else the first is given. Other columns are ignored.
    """
    if shingle_words < 2:
        raise ValueError("shingle_words must be at least 2")
    items = materialize(
        _prepare_benchmark_items(benchmark, shingle_words), "benchmark-items"
    )
    candidates = _find_candidate_passages(docs, items, radius).groupBy("document")
    places = candidates.agg(
        collect_set(struct("item", "n_words", "first_word")).alias("places")
    )
    places = materialize_lookup_table(places, "leak-candidates", 48 * F.size("places"))

    suspects = docs.select(document_key(docs), "text").join(places, "document")
    placed = suspects.select("document", "places", _extract_words()).select(
        "document", "words", inline("places")
    )
    # The margin takes in what inserted words have pushed aside.
    margin = ceil(col("n_words") / 8).cast("int") + 2
    first = greatest(col("first_word") - margin, lit(0))
    passage = F.slice("words", first + 1, col("n_words") + 2 * margin).alias("words")
    in_place = F.slice("words", greatest("first_word", lit(0)) + 1, col("n_words"))
    is_edited = (xxhash64(in_place) != col("item")).alias("is_edited")
    passages = placed.select("document", "item", "first_word", is_edited, passage)
    passages = passages.withColumn("found", _build_shingles(shingle_words))

    def add_weight(total: Column, tier: Column) -> Column:
        return (
            total + F.size(array_intersect(tier["shingles"], "found")) / tier["n_items"]
        )

    similarity = F.round(aggregate("tiers", lit(0.0), add_weight) / col("weight"), 9)
    scored = passages.join(
        _compute_shingle_weights(items, shingle_words), "item"
    ).withColumn("similarity", similarity)
    closest = min_by(
        "first_word", struct(-col("similarity"), "is_edited", "first_word")
    )
    best = scored.groupBy("document", "item", "item_id").agg(
        greatest(closest, lit(0)).alias("first_word"),
        F.max("similarity").alias("similarity"),
    )
    return best.where(col("similarity") >= threshold).drop("item")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """The rows of ``docs``, unchanged, in which ``find_leaks`` finds nothing."""
    return exclude_documents(docs, find_contamination(docs, benchmark, **settings))


def _extract_words() -> Column:
    return regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(WORD_PATTERN), 0
    ).alias("words")


def _build_shingles(shingle_words: int) -> Column:
    """The different runs of ``shingle_words`` in the column ``words``."""

    def shingle(word: Column, place: Column) -> Column:
        return concat_ws(
            " ", word, *(get("words", place + step) for step in range(1, shingle_words))
        )

    count = greatest(F.size("words") - shingle_words + 1, lit(0))
    return array_distinct(transform(F.slice("words", 1, count), shingle))


def _get_stride(size: int) -> int:
    return max((size + 1) // 4, 1)


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Each item with the largest window size at which it has a window for every alignment of a document's."""
    worded = benchmark.select("item_id", _extract_words()).where(
        F.size("words") >= shingle_words
    )
    fitting = (
        when(F.size("words") >= size + _get_stride(size), size)
        for size in reversed(WINDOW_SIZES)
    )
    items = worded.groupBy("words").agg(F.min("item_id").alias("item_id"))
    return items.withColumns(
        {
            "item": xxhash64("words"),
            "n_words": F.size("words"),
            "size": coalesce(*fitting),
        }
    )


def _fingerprint_windows(
    rows: DataFrame, stride: Column, max_size: int, *keep: str
) -> DataFrame:
    """``start``, ``size`` and ``fingerprint`` of the windows of ``features`` that begin at multiples of the stride."""
    last_start = F.size("features") - col("size")
    starts = when(last_start >= 0, sequence(lit(0), last_start, stride))
    placed = rows.select(*keep, "size", "features", explode(starts).alias("start"))
    window = F.slice("features", col("start") + 1, col("size")).alias("window")
    return with_fingerprint(placed.select(*keep, "size", "start", window), max_size)


def _explode_join_keys(fingerprints: DataFrame, keys: Column) -> DataFrame:
    """One row per key. The window size becomes part of it, so that only windows of one size meet."""
    exploded = fingerprints.withColumn("key", explode(keys))
    return exploded.withColumn(
        "key", col("key").bitwiseOR(shiftleft(col("size").cast("long"), 40))
    )


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Where an item would begin, for every pair of windows whose fingerprints are within ``radius``."""
    sizes = (
        sorted(size for (size,) in items.select("size").distinct().collect())
        or WINDOW_SIZES[-1:]
    )
    features = hash_word_features(col("words")).alias("features")

    item_features = items.select("item", "n_words", "size", features)
    item_windows = _fingerprint_windows(
        item_features, lit(1), max(sizes), "item", "n_words"
    )
    item_windows = item_windows.withColumnsRenamed(
        {"start": "offset", "fingerprint": "wanted"}
    )
    item_windows = materialize_lookup_table(item_windows, "item-windows")
    # Narrow rows in key order lie side by side in memory, where a probe can run through them quickly.
    index = _explode_join_keys(
        item_windows.select("size", "wanted").distinct(),
        index_keys(col("wanted"), radius),
    )
    index = materialize_lookup_table(
        index.select("key", "wanted").repartition("key").sortWithinPartitions("key"),
        "hamming-index",
    )

    classes = array(
        *(
            struct(lit(size).alias("size"), lit(_get_stride(size)).alias("stride"))
            for size in sizes
        )
    )
    featured = (
        docs.select(document_key(docs), _extract_words())
        .select("document", features)
        .select("*", inline(classes))
    )
    windows = _fingerprint_windows(featured, col("stride"), max(sizes), "document")
    probes = _explode_join_keys(windows, probe_keys(col("fingerprint"), radius))

    near = probes.join(index, "key").where(
        bit_count(col("fingerprint").bitwiseXOR(col("wanted"))) <= radius
    )
    first_word = (col("start") - col("offset")).alias("first_word")
    return near.join(item_windows, ["size", "wanted"]).select(
        "document", "item", "n_words", first_word
    )


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Per item, its total ``weight`` and its shingles in ``tiers`` by the number of items that have them."""
    shingles = items.select(
        "item", "item_id", explode(_build_shingles(shingle_words)).alias("shingle")
    )
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("n_items"))
    shared = materialize_lookup_table(
        counts.where(col("n_items") > 1), "shared-shingles", octet_length("shingle")
    )
    counted = shingles.join(shared, "shingle", "left").fillna({"n_items": 1})
    tiers = counted.groupBy("item", "item_id", "n_items").agg(
        collect_list("shingle").alias("shingles")
    )
    weighted = tiers.groupBy("item", "item_id").agg(
        collect_list(struct("n_items", "shingles")).alias("tiers"),
        F.sum(F.size("shingles") / col("n_items")).alias("weight"),
    )
    return materialize_lookup_table(
        weighted, "weighted-shingles", 2 * octet_length(to_json("tiers"))
    )
