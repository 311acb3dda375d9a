"""Convert a regular expression to a Boolean trigram query that every matching text satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index". Trigrams are lowercase ASCII.
Unsupported constructs are treated as matching anything, so a query may produce false positives but
never false negatives.
"""

from __future__ import annotations

import re
import warnings
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded to its exact matching strings only while there are at most this many.
MAX_EXACT_STRINGS = 16

# Escapes that Java's regex engine, which Spark uses, interprets differently from Python's.
UNSUPPORTED_ESCAPES = re.compile(r"\\[v0-9]")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf

# Matches every text. Used for patterns with no required trigram.
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for ``pattern``, or ``MATCH_ALL`` if it uses Java-specific syntax."""
    if UNSUPPORTED_ESCAPES.search(pattern):
        return MATCH_ALL
    with warnings.catch_warnings():
        # Python warns about nested and intersected character classes, which Java parses differently.
        warnings.simplefilter("error")
        try:
            tree = syntax.parse(pattern)
        except (re.error, FutureWarning):
            return MATCH_ALL
    return _as_query(_analyze_sequence(tree))


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _analyze_sequence(items) -> set[str] | Query:
    """Return the exact strings a sequence of regex items can match if few, otherwise a query."""
    required, exact_strings = [], {""}
    for item in items:
        part = _analyze_item(*item)
        if (
            isinstance(part, set)
            and len(exact_strings) * len(part) <= MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
        elif isinstance(part, set):
            required, exact_strings = [*required, exact_strings], part
        else:
            required, exact_strings = [*required, exact_strings, part], {""}
    return (
        _all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_item(opcode, value) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_item(syntax.RANGE, (value, value))
        case syntax.RANGE if value[1] < 128:
            return {chr(code).lower() for code in range(value[0], value[1] + 1)}
        case syntax.IN:
            return _merge_alternatives([_analyze_item(*member) for member in value])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{""}, _analyze_sequence(body)])
            required = _analyze_sequence(list(body) * min(min_repeats, 3))
            return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return MATCH_ALL


def _merge_alternatives(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _as_query(part: set[str] | Query) -> Query:
    if not isinstance(part, set):
        return part
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in part
    )


def _all_of(queries) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
