"""Compile a regex to a Boolean query over the trigrams a matching text must contain (based on Cox, 2012).

Trigrams are lowercase ASCII, so one index supports both case-sensitive and case-insensitive patterns.
A query may produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_LITERAL_EXPANSIONS = 32
# Syntax that Java and Python parse differently: nested and intersected character classes, \v, and the u and x flags.
AMBIGUOUS_SYNTAX_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\\\]])*?(?:\[|&&)|\\v|\(\?[a-z]*[ux]", re.DOTALL
)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


type Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query for a Java regex, or return ``MATCH_ALL`` if no required trigrams can be inferred."""
    if AMBIGUOUS_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def get_query_trigrams(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else {trigram for part in query.parts for trigram in get_query_trigrams(part)}
    )


def _all_of(parts: Iterable[Query]) -> Query:
    clauses = frozenset(parts) - {MATCH_ALL}
    return next(iter(clauses)) if len(clauses) == 1 else AllOf(clauses)


def _any_of(parts: Iterable[Query]) -> Query:
    clauses = frozenset(parts)
    if MATCH_ALL in clauses:
        return MATCH_ALL
    return next(iter(clauses)) if len(clauses) == 1 else AnyOf(clauses)


def _build_literals_query(spellings: set[str]) -> Query:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in spellings
    )


def _build_sequence_query(elements: Iterable[tuple]) -> Query:
    """Expand runs of elements into small literal sets and require all trigrams of at least one literal per run."""
    clauses, run_literals = [], {""}
    for element in elements:
        literals = _expand_literals(element)
        if extended := _concat_literals([run_literals, literals]):
            run_literals = extended
        else:
            clauses += [
                _build_literals_query(run_literals),
                MATCH_ALL if literals else _build_element_query(element),
            ]
            run_literals = literals or {""}
    return _all_of([*clauses, _build_literals_query(run_literals)])


def _build_element_query(element: tuple) -> Query:
    match element:
        case syntax.SUBPATTERN, (*_, body):
            return _build_sequence_query(body)
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_build_sequence_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            _,
            body,
        ):
            return _build_sequence_query(list(body) * min(min_count, 3))
    return MATCH_ALL


def _expand_literals(element: tuple) -> set[str] | None:
    """Return all strings an element can match, lowercased, or None if it cannot be expanded to a small ASCII set."""
    match element:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (first, last) if last < 128:
            return {chr(code).lower() for code in range(first, last + 1)}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.IN, members:
            return _union_literals(map(_expand_literals, members))
        case syntax.SUBPATTERN, (*_, body):
            return _concat_literals(map(_expand_literals, body))
        case syntax.BRANCH, (_, branches):
            return _union_literals(
                _concat_literals(map(_expand_literals, branch)) for branch in branches
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            body,
        ) if (
            max_count <= 3
        ):
            body_literals = _concat_literals(map(_expand_literals, body))
            return _union_literals(
                _concat_literals([body_literals] * count)
                for count in range(min_count, max_count + 1)
            )
    return None


def _concat_literals(literal_sets: Iterable[set[str] | None]) -> set[str] | None:
    result = {""}
    for literals in literal_sets:
        if literals is None or len(result) * len(literals) > MAX_LITERAL_EXPANSIONS:
            return None
        result = {prefix + suffix for prefix in result for suffix in literals}
    return result


def _union_literals(literal_sets: Iterable[set[str] | None]) -> set[str] | None:
    result = set()
    for literals in literal_sets:
        if (
            literals is None
            or len(result := result | literals) > MAX_LITERAL_EXPANSIONS
        ):
            return None
    return result
