"""Text cleaning, tokenization and word counts using Spark's built-in string functions."""

from collections.abc import Iterable
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
    when,
)

# Body of a regex character class for whitespace: ASCII whitespace and separators, NEL and Unicode category Z.
WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"

# Contractions that the tokenizer splits after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")
CONTRACTION_PREFIX_LENGTH = 3

MIN_WORD_LENGTH = 3


def lowercase(text: Column) -> Column:
    """Lowercase text using Unicode rules; null becomes the empty string."""
    return lower(coalesce(text, lit("")))


def strip_html(text: Column) -> Column:
    """Remove every ``<...>`` tag without inserting a space."""
    # The second branch matches and preserves everything from an unclosed '<' onwards. Without it, each
    # subsequent '<' would rescan to the end of the text.
    return regexp_replace(text, r"<(?!>)(?:[^>]++>|(?<=(<))([^>]*+)\z)", "$1$2")


def strip_urls(text: Column) -> Column:
    """Remove everything from ``http`` or ``www.`` to the next whitespace, even when it starts mid-word."""
    # Java's regex engine optimizes literal prefixes, so two passes take half the time of one with alternation.
    normalized = regexp_replace(text, rf"www\.(?=[^{WHITESPACE_CHARS}])", "http")
    return regexp_replace(normalized, rf"http[^{WHITESPACE_CHARS}]+", "")


def letters_only(text: Column) -> Column:
    """Remove all characters except a-z and whitespace."""
    # Explicitly listed characters compile to a bit set, so the slower Unicode check runs on punctuation only.
    return regexp_replace(text, rf"[^{ascii_lowercase} ](?<![{WHITESPACE_CHARS}])", "")


def squeeze_spaces(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim."""
    # A single space before a letter needs no replacement; skipping it avoids a match for nearly every word.
    return trim(regexp_replace(text, rf"(?! ?[a-z])[{WHITESPACE_CHARS}]+", " "))


# Character removal steps, applied in this order after lowercasing.
CLEANING_STEPS = (strip_html, strip_urls, letters_only)


def normalize_text(text: Column) -> Column:
    """Lowercase text and strip HTML, URLs, digits and punctuation, leaving whitespace unchanged."""
    return reduce(lambda acc, step: step(acc), CLEANING_STEPS, lowercase(text))


def clean_text(text: Column) -> Column:
    """Apply ``normalize_text`` and collapse whitespace to single spaces between words."""
    return squeeze_spaces(normalize_text(text))


def tokenize(cleaned_text: Column) -> Column:
    """Split cleaned text into tokens in order, splitting contractions such as ``cannot`` in two."""
    contraction_prefix = rf"(?=(?:{'|'.join(CONTRACTIONS)})(?![a-z]))[a-z]{{{CONTRACTION_PREFIX_LENGTH}}}"
    return regexp_extract_all(cleaned_text, lit(f"{contraction_prefix}|[a-z]+"), 0)


def remove_stopwords(words: Column, stop_words: Iterable[str]) -> Column:
    """Drop very short words and stop words, preserving order and duplicates."""
    stop_list = sorted(word for word in stop_words if len(word) >= MIN_WORD_LENGTH)
    return F.filter(
        words, lambda word: (length(word) >= MIN_WORD_LENGTH) & ~word.isin(stop_list)
    )


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character, preserving nulls."""
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def raw_word_count(text: Column) -> Column:
    """Count whitespace-delimited words, preserving nulls."""
    return regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+"))


def token_preview(tokens: Column, max_tokens: int = 20) -> Column:
    """Join the first ``max_tokens`` tokens with commas, appending ``...`` if truncated."""
    ellipsis = when(size(tokens) > max_tokens, "...").otherwise("")
    return concat(array_join(F.slice(tokens, 1, max_tokens), ", "), ellipsis)
