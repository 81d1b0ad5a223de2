"""Detect credentials with an inverted trigram index, using only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. The postings for those trigrams are intersected
per document, and the pattern runs only on documents that satisfy the query. Rules with no required
trigrams fall back to a full scan.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    substring,
    when,
)

from reelmood.llm.joins import (
    broadcast_if_small,
    document_key,
    materialize_lookup_table,
)
from reelmood.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    get_query_trigrams,
)


class SecretRule(NamedTuple):
    """A detection rule based on a Java regex, which must not match the empty string.

    Matches whose ``value_group`` is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0


# The three kinds that the secret report counts separately.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        value_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("bearer", r"(?i)bearer\x20+[A-Za-z0-9._~+/-]{32,}=*"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]*",
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN (?:RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret: ``document``, ``rule`` (index into ``rules``), ``kind``, ``start`` and ``end``.

    Offsets are 0-based code point positions, and ``end`` is exclusive. Each rule yields its leftmost
    non-overlapping matches; matches from different rules may overlap. Pass the stored ``build_trigram_index``
    output for ``docs_df`` as ``postings_df`` to reuse it; otherwise only the trigrams the rules need are indexed.

    Null and empty texts produce no rows, duplicate rows count once, and other columns are ignored.
    """
    if not rules:
        raise ValueError("At least one rule is needed")
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    unindexed = sorted(queries.keys() - indexed.keys())

    texts_df = docs_df.select(document_key(docs_df), "text")
    scan_dfs = []
    if unindexed:
        scan_dfs.append(texts_df.withColumn("rules", lit(unindexed)))
    if indexed:
        if postings_df is None:
            postings_df = build_trigram_index(
                docs_df,
                {
                    trigram
                    for query in indexed.values()
                    for trigram in get_query_trigrams(query)
                },
            )
        candidates_df = materialize_lookup_table(
            find_candidate_rules(postings_df, indexed),
            "secret-candidates",
            4 * size("rules"),
        )
        scan_dfs.append(texts_df.join(candidates_df, "document"))
    matches_df = reduce(
        DataFrame.unionByName,
        (_find_rule_matches(scan_df, rules) for scan_df in scan_dfs),
    )

    # Spark has no function that returns all match offsets, so derive them from a running sum of gap and match lengths.
    running_window = Window.partitionBy("document", "rule").orderBy("ordinal")
    offsets_df = matches_df.distinct().withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    kind = lit([rule.kind for rule in rules])[col("rule")].alias("kind")
    start = (col("end") - col("length")).alias("start")
    return offsets_df.where("is_secret").select("document", "rule", kind, start, "end")


def build_trigram_index(
    docs_df: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of distinct ``trigram`` (three bytes of lowercased text) and ``document`` pairs.

    If ``trigrams`` is given, only those trigrams are indexed.
    """
    lowercased_df = docs_df.select(
        document_key(docs_df), lower("text").cast("binary").alias("bytes")
    )
    last_start = octet_length("bytes") - 2
    positions_df = lowercased_df.withColumn(
        "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )
    postings_df = positions_df.select(
        substring("bytes", col("start"), 3).alias("trigram"), "document"
    )
    if trigrams is not None:
        trigram_col = explode(lit(sorted(trigrams)).cast("array<binary>")).alias(
            "trigram"
        )
        trigrams_df = docs_df.sparkSession.range(1, numPartitions=1).select(trigram_col)
        postings_df = postings_df.join(
            broadcast_if_small(trigrams_df, 64 * len(trigrams)), "trigram", "left_semi"
        )
    return postings_df.distinct()


def find_candidate_rules(
    postings_df: DataFrame, queries: Mapping[int, Query]
) -> DataFrame:
    """Return each ``document`` that satisfies at least one query, with the matching query ids in ``rules``."""
    doc_trigrams_df = postings_df.groupBy("document").agg(
        collect_list("trigram").alias("trigrams")
    )
    rule_ids = array_compact(
        array(*(when(_satisfies(query), rule_id) for rule_id, query in queries.items()))
    )
    return doc_trigrams_df.select("document", rule_ids.alias("rules")).where(
        size("rules") > 0
    )


def _satisfies(query: Query) -> Column:
    if isinstance(query, str):
        return array_contains("trigrams", lit(query.encode()))
    return reduce(
        operator.and_ if isinstance(query, AllOf) else operator.or_,
        map(_satisfies, query.parts),
    )


def _find_rule_matches(
    candidates_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Apply each row's ``rules`` to its text, returning each match's ``ordinal``, ``length`` and preceding ``gap``."""

    def select_by_rule(exprs: list[Column]) -> Column:
        return coalesce(
            *(when(col("rule") == rule_id, expr) for rule_id, expr in enumerate(exprs))
        )

    exploded_df = candidates_df.select(
        "document", "text", explode("rules").alias("rule")
    )
    matched_df = exploded_df.where(
        select_by_rule([col("text").rlike(rule.pattern) for rule in rules])
    )
    matches = select_by_rule(
        [regexp_extract_all("text", lit(rule.pattern), 0) for rule in rules]
    ).alias("found")
    values = select_by_rule(
        [
            regexp_extract_all("text", lit(rule.pattern), rule.value_group)
            for rule in rules
        ]
    )
    gaps = select_by_rule([split("text", rule.pattern) for rule in rules]).alias("gap")
    parts = posexplode(arrays_zip(matches, values.alias("value"), gaps)).alias(
        "ordinal", "part"
    )
    min_length = lit([rule.min_length for rule in rules])[col("rule")]
    return (
        matched_df.select("document", "rule", parts)
        .where(col("part.found").isNotNull())
        .select(
            "document",
            "rule",
            "ordinal",
            length("part.gap").alias("gap"),
            length("part.found").alias("length"),
            (length("part.value") >= min_length).alias("is_secret"),
        )
    )
