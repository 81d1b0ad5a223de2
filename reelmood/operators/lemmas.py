"""Noun lemmatization.

A word's candidates are the word itself plus its irregular base forms or, if it has none, the results
of the suffix rules. The rules are reapplied to their own output as long as no candidate is a known noun.
The lemma is the shortest known candidate (the first on a tie), falling back to the word itself.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    least,
    left,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    substr,
    transform,
    when,
)

# English plural suffixes and their replacements, in order of precedence.
SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)
PLURAL_ENDINGS = tuple(suffix for suffix, _ in SUFFIX_RULES)


def lemmatize_word(
    word: str, nouns: Collection[str], exceptions: Mapping[str, Sequence[str]]
) -> str:
    """Return the lemma of a single word using an in-memory dictionary."""
    if word in exceptions:
        return min(
            (form for form in (word, *exceptions[word]) if form in nouns),
            key=len,
            default=word,
        )
    if not word.endswith(PLURAL_ENDINGS):
        return word
    forms, matches = [word], [word] if word in nouns else []
    while forms:
        forms = [
            form.removesuffix(old) + new
            for form in forms
            for old, new in SUFFIX_RULES
            if form.endswith(old)
        ]
        matches += [form for form in forms if form in nouns]
        if matches:
            return min(matches, key=len)
    return word


def lemmatize(
    words_df: DataFrame, lexicon_df: DataFrame, exceptions_df: DataFrame
) -> DataFrame:
    """Add ``lemma`` for the ``word`` column by joining a dictionary of any size. Input rows must be distinct."""
    max_noun_length = lexicon_df.agg(F.max(F.length("lemma"))).first()[0] or 0
    word = col("word")
    candidates_by_pass = when(
        col("bases").isNotNull(), array(array_prepend("bases", word))
    ).otherwise(_generate_lemma_candidates(word, max_noun_length))
    candidates_df = (
        words_df.join(exceptions_df.withColumnRenamed("form", "word"), "word", "left")
        .select(
            *words_df.columns,
            posexplode(candidates_by_pass).alias("attempt", "candidates")
        )
        .select(
            *words_df.columns,
            "attempt",
            posexplode("candidates").alias("position", "candidate")
        )
    )
    sort_key = when(
        col("lemma").isNotNull(), struct("attempt", F.length("lemma"), "position")
    )
    return (
        candidates_df.join(lexicon_df, col("candidate") == col("lemma"), "left")
        .groupBy(*words_df.columns)
        .agg(coalesce(min_by("lemma", sort_key), word).alias("lemma"))
    )


def _generate_lemma_candidates(word: Column, max_noun_length: int) -> Column:
    """Return the lemma candidates of a regular word, one array per pass of the suffix rules.

    Only the first two rules produce output that can match another rule, and both just truncate the word.
    Every later pass therefore starts from a prefix, and only prefixes short enough to yield a noun matter.
    """

    def is_reachable_prefix(length: Column) -> Column:
        prefix = left(word, length)
        suffix = substr(word, length + 1)
        is_removable = suffix.endswith("s") & ~suffix.rlike("[^es]|ee")
        return is_removable & (prefix.endswith("s") | suffix.startswith("s"))

    max_form_length = max_noun_length + max(
        len(old) - len(new) for old, new in SUFFIX_RULES
    )
    lengths = F.filter(
        sequence(least(F.length(word), lit(max_form_length)), lit(0), lit(-1)),
        is_reachable_prefix,
    )
    later_passes = transform(
        lengths, lambda length: _apply_suffix_rules(left(word, length))
    )
    return array_prepend(later_passes, array_prepend(_apply_suffix_rules(word), word))


def _apply_suffix_rules(form: Column) -> Column:
    candidates = (
        when(
            form.endswith(old), concat(left(form, F.length(form) - len(old)), lit(new))
        )
        for old, new in SUFFIX_RULES
    )
    return array_compact(array(*candidates))
