"""License detection by diagonal voting, using only Spark built-in functions.

Each word k-gram in a document is hashed and joined to an index of template k-grams.
Each match votes for its diagonal: its document position minus its template position. A verbatim copy
puts all votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one.
Adjacent diagonals are merged into spans, which are then verified word by word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    stack,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from reelmood.llm.joins import broadcast_if_small, document_key
from reelmood.llm.license_templates import TEMPLATES, LicenseTemplate

# Lowercase letters, digits and all non-ASCII characters. Java matches this three times faster than a negated class.
WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}0-9]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Shorter templates are names or phrases and must match exactly, since changing any word changes their meaning.
MIN_NOTICE_WORDS = 10
# Upper bound on k-gram index bytes per byte of template text.
INDEX_EXPANSION_FACTOR = 128


def tokenize_license_text(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null text yields an empty array."""
    lowercased = translate(
        coalesce(text, lit("")), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    kgram_size: int = 3,
    min_score: float = 0.7,
) -> DataFrame:
    """Return one row per template match in each document.

    The columns are ``document``, ``template`` (its index), ``label``, ``first_word``, ``end_word`` (exclusive)
    and ``score``: the number of matched template words divided by the greater of the template length and
    the span length. Notices must reach ``min_score`` and tolerate insertions or deletions of up to a fifth
    of their length each. Templates under ten words must match exactly and produce one row per occurrence.

    Null and empty texts produce no rows, duplicate rows count once, and other columns are ignored.
    """
    template_table = _build_template_table(docs.sparkSession, templates, kgram_size)
    table_bytes = INDEX_EXPANSION_FACTOR * sum(
        len(f"{label} {text}".encode()) for label, text in templates
    )
    sizes = sorted(
        size for (size,) in template_table.select("size").distinct().collect()
    ) or [kgram_size]

    index = _explode_kgrams(
        template_table.withColumnRenamed("size", "own_size"),
        sizes,
        "template",
        "own_size",
        "drift",
    )
    index = index.where("size = own_size AND gram[size - 1] IS NOT NULL")
    index = index.select("hash", "template", "drift", col("place").alias("offset"))
    doc_kgrams = _explode_kgrams(
        docs.select(
            document_key(docs), tokenize_license_text(col("text")).alias("words")
        ),
        sizes,
        "document",
    )
    votes = doc_kgrams.join(broadcast_if_small(index, table_bytes), "hash")

    diagonal = (col("place") - col("offset")).alias("diagonal")
    diagonals = votes.groupBy("document", "template", "drift", diagonal).agg(
        F.min("place").alias("first_word"),
        F.max(col("place") + col("size")).alias("end_word"),
        collect_set(
            struct("offset", F.slice("gram", 1, col("size")).alias("gram"))
        ).alias("votes"),
    )
    spans = _merge_adjacent_diagonals(diagonals).join(
        broadcast_if_small(template_table, table_bytes), "template"
    )

    length = greatest(F.size("words"), col("end_word") - col("first_word"))
    scored = spans.withColumn("score", _count_verified_words() / length)
    verified = scored.where(
        col("score") >= when(col("drift") > 0, min_score).otherwise(1.0)
    )
    return verified.select(
        "document", "template", "label", "first_word", "end_word", "score"
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], kgram_size: int
) -> DataFrame:
    """Build one row per template with its ``words``, k-gram ``size`` and maximum ``drift`` between diagonals."""
    if not templates:
        raise ValueError("At least one template is needed")
    entries = array(
        *(
            struct(lit(label).alias("label"), lit(text).alias("text"))
            for label, text in templates
        )
    )
    exploded = spark.range(1, numPartitions=1).select(
        posexplode(entries).alias("template", "entry")
    )
    tokenized = exploded.select(
        "template",
        "entry.label",
        tokenize_license_text(col("entry.text")).alias("words"),
    )
    n_words = F.size("words")
    drift = when(n_words >= MIN_NOTICE_WORDS, floor(n_words / 5)).otherwise(0)
    return tokenized.where(n_words > 0).withColumns(
        {"size": least(n_words, lit(kgram_size)), "drift": drift}
    )


def _explode_kgrams(df: DataFrame, sizes: Sequence[int], *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one row per position and k-gram size, with the hash and the words from that position."""
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(max(sizes))
    ]
    exploded = df.select(
        *keep_cols, posexplode(arrays_zip(*shifted)).alias("place", "run")
    )
    word_cols = [col(f"run.word_{offset}") for offset in range(max(sizes))]
    size_hash_cols = (
        column
        for size in sizes
        for column in (lit(size), xxhash64(lit(size), *word_cols[:size]))
    )
    hashed = exploded.select(
        *keep_cols,
        "place",
        "run",
        stack(lit(len(sizes)), *size_hash_cols).alias("size", "hash"),
    )
    return hashed.select(
        *keep_cols, "place", "size", "hash", array(*word_cols).alias("gram")
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most ``drift`` apart into spans, combining their votes per document and template."""
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(window) > col("drift")
    banded = diagonals.withColumn("is_apart", starts_new_band).withColumn(
        "band", count_if("is_apart").over(window)
    )
    return banded.groupBy("document", "template", "band").agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        flatten(collect_list("votes")).alias("votes"),
    )


def _count_verified_words() -> Column:
    """Count the template ``words`` covered by ``votes``, comparing the actual words to rule out hash collisions."""

    def get_covered_offsets(vote: Column) -> Column:
        size = F.size(vote["gram"])
        is_exact_match = F.slice("words", vote["offset"] + 1, size) == vote["gram"]
        return when(
            is_exact_match, sequence(vote["offset"], vote["offset"] + size - 1)
        ).otherwise(array())

    return F.size(array_distinct(flatten(transform("votes", get_covered_offsets))))
