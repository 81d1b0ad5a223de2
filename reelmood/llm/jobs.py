"""Jobs that run each corpus operator on a full table in a data directory and report per-row results."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from reelmood.llm.decontamination import find_contamination
from reelmood.llm.joins import document_key
from reelmood.llm.language_id import LanguageProfiles
from reelmood.llm.license_templates import BASE_PHRASES
from reelmood.llm.licenses import find_licenses, tokenize_license_text
from reelmood.llm.main_text import extract_main_text
from reelmood.llm.near_duplicates import cluster_near_duplicates
from reelmood.llm.piece_model import PieceModel
from reelmood.llm.pieces import encode_documents
from reelmood.llm.pseudonyms import pseudonyms
from reelmood.llm.resharding import ShardedDataset, reshard, row_size_bytes
from reelmood.llm.secret_scan import BASE_RULES, find_secrets
from reelmood.llm.tables import read_corpus_table
from reelmood.llm.top_k import quantize, top_k_search
from reelmood.sources.scratch import materialize, create_scratch_folder
from reelmood.sources.tables import table_path

logger = logging.getLogger(__name__)

# Spark redacts config values in its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.reelmood.pseudonyms.secret"
INSECURE_DEFAULT_KEY = "a public key for trial runs only"


def reshard_documents(
    spark: SparkSession, data_dir: str, shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Reshard the document files into shards of near-equal byte size and return each document's new location.

    ``law`` names the balancing metric. ``grown_shard`` is null because placement depends on the previous
    layout rather than the id. Null text is treated as empty, so its checksum is 0.
    """
    shards_dir = (
        f"{output_dir}/shards" if output_dir else create_scratch_folder(spark, "shards")
    )
    resharded = reshard(
        ShardedDataset.of_table(spark, table_path(data_dir, "documents")),
        [1] * shards,
        shards_dir,
    ).rows()
    return resharded.select(
        "row.doc_id",
        row_size_bytes(col("row.text")).alias("size"),
        crc32(coalesce("row.text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using its host's consensus DOM path."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top-k neighbours by inner product for each embedding whose id is a multiple of ``query_step``."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.where(col("vec_id") % query_step == 0), vectors, k)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe matches of the three base phrases.
    ``labels`` covers all templates, and ``score`` is the best match score, or 0 if nothing matches.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_base = col("template") < len(BASE_PHRASES)
    matches_by_doc = find_licenses(docs).groupBy("document")
    summary = matches_by_doc.agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("first_word"))).cast("long").alias("first_word"),
        F.max(when(is_base, col("first_word"))).cast("long").alias("last_word"),
        _collect_sorted_csv(when(is_base, col("label"))).alias("base_labels"),
        _collect_sorted_csv(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    n_words = size(tokenize_license_text(col("text"))).cast("long").alias("n_words")
    return _join_document_summary(docs, summary, n_words).fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document using profiles fitted on the 75% training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = fit_language_profiles(docs).identify(col("text")).alias("guess")
    predictions = docs.select("doc_id", _is_held_out().alias("held_out"), prediction)
    return predictions.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def segment_documents(
    spark: SparkSession, data_dir: str, n_best: int = 4, model_file: str | None = None
) -> DataFrame:
    """Encode each document as its n-best SentencePiece id sequences and check that it round-trips."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"),
        PieceModel.load(spark, model_file),
        n_best,
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items and maximum similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches_by_doc = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).groupBy("document")
    summary = matches_by_doc.agg(
        lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        F.max("similarity").alias("similarity"),
    )
    return _join_document_summary(docs, summary).fillna(
        {"contaminated": False, "n_items": 0, "similarity": 0.0}
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Give every document the smallest id among its near duplicates, and say whether that is its own."""
    clusters = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, threshold
    )
    report = clusters.select(
        "document.doc_id", "n_shingles", col("keeper.doc_id").alias("component_id")
    )
    return report.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of credentials in each document without exposing their values.

    ``spans`` lists each finding as ``kind:start:end``, sorted by start and then by rule. The counts and
    ``base_sha256``, a digest of a span list in the same format, cover only the three base kinds.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    span = struct(
        "start", "rule", concat_ws(":", "kind", "start", "end").alias("written")
    )

    def collect_spans_csv(spans: Column) -> Column:
        return array_join(sort_array(collect_list(spans))["written"], ",")

    counts = {
        f"n_{rule.kind}": count_if(col("kind") == rule.kind) for rule in BASE_RULES
    }
    findings_by_doc = find_secrets(docs).groupBy("document")
    summary = findings_by_doc.agg(
        *(count.alias(name) for name, count in counts.items()),
        collect_spans_csv(when(col("rule") < len(BASE_RULES), span)).alias(
            "base_spans"
        ),
        collect_spans_csv(span).alias("spans"),
    )
    report = _join_document_summary(docs, summary).fillna(
        dict.fromkeys(counts, 0) | {"base_spans": "", "spans": ""}
    )
    return report.select(
        "doc_id", *counts, sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, and report the number and kinds of replacements."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pseudonymized = docs.select(
        "doc_id", inline(array(pseudonyms(col("text"), get_pseudonym_key(spark))))
    )
    kinds = array_join(array_sort(array_distinct("spans.kind")), ",")
    return pseudonymized.select(
        "doc_id",
        "text",
        size("spans").cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit language profiles on the documents that are not held out for evaluation."""
    return LanguageProfiles.fit(docs.where(~_is_held_out()))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key set in ``PSEUDONYM_KEY_CONF``, or warn and fall back to the insecure default key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if key is None:
        logger.warning(
            "%s is not set; anyone can undo pseudonyms made with the trial key",
            PSEUDONYM_KEY_CONF,
        )
    return (INSECURE_DEFAULT_KEY if key is None else key).encode()


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _collect_sorted_csv(values: Column) -> Column:
    return array_join(sort_array(collect_set(values)), ",")


def _join_document_summary(
    docs: DataFrame, summary: DataFrame, *columns: Column
) -> DataFrame:
    """Select ``doc_id`` and ``columns`` from ``docs`` and left-join ``summary``, without shuffling the text."""
    keyed_docs = docs.select("doc_id", *columns, document_key(docs))
    return keyed_docs.join(materialize(summary, "summary"), "document", "left").drop(
        "document"
    )
