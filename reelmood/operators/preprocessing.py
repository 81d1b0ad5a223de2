"""Text preprocessing: normalization, tokenization, stop word removal and lemmatization."""

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    length,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from reelmood.functions.batches import group_into_lists, in_slices, row_numbers
from reelmood.functions.text import (
    CONTRACTION_PREFIX_LENGTH,
    CONTRACTIONS,
    MIN_WORD_LENGTH,
    normalize_text,
    raw_word_count,
    remove_stopwords,
    tokenize,
)
from reelmood.operators.frames import collect_if_small
from reelmood.operators.lemmas import lemmatize_word, lemmatize
from reelmood.operators.word_joins import skew_join_on_word, with_row_keys
from reelmood.sources.default_word_lists import default_word_tables
from reelmood.sources.scratch import materialize
from reelmood.sources.tables import read_table

MAX_STOP_WORDS = 50_000
MAX_BROADCAST_NOUNS = 1_000_000


@dataclass
class WordLists:
    """Lookup tables for preprocessing.

    ``stop_words`` holds ``word`` and ``list_name``, ``lexicon`` lists the known nouns in ``lemma``, and
    ``exceptions`` maps each irregular plural ``form`` to its ``bases``.
    """

    stop_words: DataFrame
    lexicon: DataFrame
    exceptions: DataFrame
    max_broadcast_nouns: int = MAX_BROADCAST_NOUNS

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "WordLists":
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("stop_words", "noun_lexicon", "noun_exceptions")
            )
        )

    @classmethod
    def default(cls, spark: SparkSession) -> "WordLists":
        """Load the built-in English stop list and a small dictionary of common nouns."""
        return cls(*default_word_tables(spark))

    @property
    def needs_join(self) -> bool:
        """Whether the dictionary is too large to broadcast."""
        return self.broadcast is None

    def stop_list(self, name: str = "english") -> frozenset[str]:
        """Collect the words of the named stop list."""
        table = collect_if_small(
            self.stop_words.where(col("list_name") == name).select("word"),
            MAX_STOP_WORDS,
        )
        if table is None:
            raise ValueError(
                f"The stop list '{name}' has more than {MAX_STOP_WORDS} words"
            )
        return frozenset(table["word"].to_pylist())

    @cached_property
    def broadcast(self):
        """A broadcast of the stop list, nouns and irregular plurals, or None if the dictionary is too large."""
        dictionary_df = self.lexicon.unionByName(
            self.exceptions, allowMissingColumns=True
        )
        table = collect_if_small(dictionary_df, self.max_broadcast_nouns)
        if table is None:
            return None
        nouns = frozenset(table["lemma"].drop_null().to_pylist())
        exceptions = dict(
            zip(
                table["form"].drop_null().to_pylist(),
                table["bases"].drop_null().to_pylist(),
            )
        )
        return dictionary_df.sparkSession.sparkContext.broadcast(
            (self.stop_list(), nouns, exceptions)
        )


def preprocess(
    texts: DataFrame, word_lists: WordLists, letters: Column | None = None
) -> DataFrame:
    """Add ``tokens`` and the space-joined ``clean_text`` from the ``text`` column. Null text yields no tokens.

    If the dictionary can be broadcast, this runs in one pass without a shuffle and supports streaming.
    A larger dictionary is joined instead. Pass ``letters`` to reuse precomputed ``normalize_text`` output.
    """
    letters = normalize_text(col("text")) if letters is None else letters
    add_tokens = _tokenize_with_join if word_lists.needs_join else _tokenize_with_lookup
    return add_tokens(texts, word_lists, letters).withColumn(
        "clean_text", array_join("tokens", " ")
    )


def kept_words(letters: Column, word_lists: WordLists) -> Column:
    """Tokenize ``normalize_text`` output and remove stop words, without lemmatizing."""
    return remove_stopwords(tokenize(letters), word_lists.stop_list())


def with_text_lengths(tokenized_df: DataFrame) -> DataFrame:
    """Add each text's length in characters, raw words and tokens; all three are null for null text."""
    raw_text = col("text")
    return tokenized_df.withColumns(
        {
            "char_count": length(raw_text),
            "raw_word_count": raw_word_count(raw_text),
            "clean_word_count": when(raw_text.isNotNull(), size("tokens")),
        }
    )


def _tokenize_with_lookup(
    texts: DataFrame, word_lists: WordLists, letters: Column
) -> DataFrame:
    """Add ``tokens`` by looking up each batch's distinct words in Arrow, as Spark has no hash lookup within arrays."""
    word_lists_bc = word_lists.broadcast

    @arrow_udf("array<string>")
    @in_slices
    def look_up_tokens(normalized_texts: pa.Array) -> pa.Array:
        stop_words, nouns, exceptions = word_lists_bc.value

        def tokenize_word(word: str) -> list[str]:
            if word in CONTRACTIONS:
                return tokenize_word(word[:CONTRACTION_PREFIX_LENGTH]) + tokenize_word(
                    word[CONTRACTION_PREFIX_LENGTH:]
                )
            return (
                []
                if len(word) < MIN_WORD_LENGTH or word in stop_words
                else [lemmatize_word(word, nouns, exceptions)]
            )

        words = pc.utf8_split_whitespace(normalized_texts)
        encoded = words.flatten().dictionary_encode()
        tokens = pa.array(
            map(tokenize_word, encoded.dictionary.to_pylist()), pa.list_(pa.string())
        ).take(encoded.indices)
        return group_into_lists(
            tokens.flatten(),
            row_numbers(words)[row_numbers(tokens)],
            len(normalized_texts),
        )

    return texts.withColumn("tokens", look_up_tokens(letters))


def _tokenize_with_join(
    texts: DataFrame, word_lists: WordLists, letters: Column
) -> DataFrame:
    keyed_df = with_row_keys(
        texts.withColumn("kept_words", kept_words(letters, word_lists))
    )
    words_df = keyed_df.select(
        "row_key", posexplode("kept_words").alias("position", "word")
    )
    lemmas_df = lemmatize(
        words_df.select("word").distinct(), word_lists.lexicon, word_lists.exceptions
    )
    tokens_df = (
        skew_join_on_word(words_df, materialize(lemmas_df, "lemmas"))
        .groupBy("row_key")
        .agg(
            sort_array(collect_list(struct("position", "lemma")))["lemma"].alias(
                "tokens"
            )
        )
    )
    empty_tokens = array().cast("array<string>")
    return keyed_df.join(tokens_df, "row_key", "left").select(
        *texts.columns, coalesce("tokens", empty_tokens).alias("tokens")
    )
