"""Five-stage pipeline from raw documents to training token ids. Each stage consumes the previous stage's full output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last preserve
the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmood.llm.decontamination import drop_contaminated
from reelmood.llm.jobs import fit_language_profiles, get_pseudonym_key
from reelmood.llm.near_duplicates import drop_near_duplicates
from reelmood.llm.piece_model import PieceModel
from reelmood.llm.pieces import encode_documents
from reelmood.llm.pseudonyms import pseudonymize
from reelmood.llm.tables import read_corpus_table
from reelmood.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the language profiles fitted from the labels."""
    return fit_language_profiles(docs).keep_identified(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates and repeated rows, keep one row with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and all other text."""
    return pseudonymize(docs, get_pseudonym_key(spark))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with n-best alternatives: empty for empty text, null for null text."""
    return encode_documents(docs, PieceModel.load(spark))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
