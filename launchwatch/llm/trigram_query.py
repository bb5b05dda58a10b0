"""Compile a regular expression into a trigram query that every matching text satisfies.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). For each subexpression it tracks
either the exact set of matching strings, or their possible prefixes and suffixes and a query that they satisfy.
Unsupported syntax is treated as matching anything, so a query can yield false positives but never false negatives.
Trigrams are lowercase ASCII.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser

# Character classes and string sets larger than these limits are not enumerated.
_MAX_CLASS, _MAX_STRINGS = 8, 64

# Syntax that Python parses differently from Spark's Java regexes: character class set operations, \v, \0, and the u and x flags.
_UNSUPPORTED_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class Query:
    """An AND of ``terms`` if ``needs_all`` is set, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> frozenset[str]:
        """Return all trigrams referenced by the query."""
        return frozenset().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


# The query for a pattern with no required trigrams.
MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by the lowercased form of any text containing a match of ``pattern``."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(_parser.parse(pattern)).query
    except re.error:
        return MATCH_ALL


def all_of(terms: Iterable[Query | str]) -> Query:
    """Return the flattened conjunction of ``terms``."""
    return Query(True, frozenset().union(*map(_conjuncts, terms)))


def any_of(queries: Iterable[Query]) -> Query:
    """Return the disjunction of ``queries``, dropping subsumed branches and factoring out common terms."""
    branches = set(map(_conjuncts, queries))
    branches = [
        branch for branch in branches if not any(other < branch for other in branches)
    ]
    common = frozenset.intersection(*branches)
    residual = (
        [Query(False, frozenset(Query(True, branch - common) for branch in branches))]
        if len(branches) > 1
        else []
    )
    return all_of([*common, *residual])


def _conjuncts(term: Query | str) -> frozenset:
    return (
        term.terms if isinstance(term, Query) and term.needs_all else frozenset([term])
    )


@dataclass(frozen=True)
class _MatchInfo:
    """Constraints on a subexpression's matches: the ``exact`` set if known, possible affixes, and a required ``query``."""

    exact: frozenset[str] | None = None
    prefixes: frozenset[str] = frozenset([""])
    suffixes: frozenset[str] = frozenset([""])
    query: Query = MATCH_ALL


def _exact_match_info(strings: Iterable[str]) -> _MatchInfo:
    strings = frozenset(strings)
    return _MatchInfo(
        strings, *_trim_affixes(strings, strings), _contains_any_query(strings)
    )


def _trim_affixes(
    prefixes: Iterable[str], suffixes: Iterable[str]
) -> list[frozenset[str]]:
    """Trim affixes to two characters, the most that can form a trigram with an adjacent subexpression."""
    trimmed = frozenset(prefix[:2] for prefix in prefixes), frozenset(
        suffix[-2:] for suffix in suffixes
    )
    return [
        affixes if len(affixes) <= _MAX_STRINGS else frozenset([""])
        for affixes in trimmed
    ]


def _contains_any_query(strings: Iterable[str]) -> Query:
    return any_of(
        all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in strings
    )


def _cross_concat(
    left_strings: Iterable[str], right_strings: frozenset[str]
) -> set[str]:
    return {left + right for left in left_strings for right in right_strings}


def _concatenate(first: _MatchInfo, second: _MatchInfo) -> _MatchInfo:
    if (
        first.exact
        and second.exact
        and len(first.exact) * len(second.exact) <= _MAX_STRINGS
    ):
        return _exact_match_info(_cross_concat(first.exact, second.exact))
    prefixes = (
        _cross_concat(first.exact, second.prefixes) if first.exact else first.prefixes
    )
    suffixes = (
        _cross_concat(first.suffixes, second.exact) if second.exact else second.suffixes
    )
    boundary_strings = _cross_concat(first.suffixes, second.prefixes)
    boundary_query = (
        _contains_any_query(boundary_strings)
        if len(boundary_strings) <= _MAX_STRINGS
        else MATCH_ALL
    )
    return _MatchInfo(
        None,
        *_trim_affixes(prefixes, suffixes),
        all_of([first.query, second.query, boundary_query]),
    )


def _alternate(one: _MatchInfo, other: _MatchInfo) -> _MatchInfo:
    if one.exact and other.exact and len(one.exact | other.exact) <= _MAX_STRINGS:
        return _exact_match_info(one.exact | other.exact)
    affixes = _trim_affixes(
        one.prefixes | other.prefixes, one.suffixes | other.suffixes
    )
    return _MatchInfo(None, *affixes, any_of([one.query, other.query]))


def _analyze_sequence(nodes) -> _MatchInfo:
    return reduce(
        _concatenate,
        (_analyze_node(opcode.name, value) for opcode, value in nodes),
        _exact_match_info([""]),
    )


def _analyze_node(opcode: str, value) -> _MatchInfo:
    match opcode:
        case "LITERAL":
            return _analyze_char_class([value])
        case "IN" if all(item.name in ("LITERAL", "RANGE") for item, _ in value):
            ranges = [
                bounds if item.name == "RANGE" else (bounds, bounds)
                for item, bounds in value
            ]
            return _analyze_char_class(
                [
                    code
                    for low, high in ranges
                    for code in range(low, min(high, low + 128) + 1)
                ]
            )
        case "SUBPATTERN":
            return _analyze_sequence(value[-1])
        case "ATOMIC_GROUP":
            return _analyze_sequence(value)
        case "BRANCH":
            return reduce(_alternate, map(_analyze_sequence, value[1]))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            return _analyze_repeat(_analyze_sequence(value[2]), *value[:2])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _exact_match_info([""])
    return _MatchInfo()


def _analyze_char_class(code_points: list[int]) -> _MatchInfo:
    characters = {chr(code).lower() for code in code_points}
    return (
        _exact_match_info(characters)
        if max(code_points) < 128 and len(characters) <= _MAX_CLASS
        else _MatchInfo()
    )


def _analyze_repeat(info: _MatchInfo, min_count: int, max_count: int) -> _MatchInfo:
    if (min_count, max_count) == (0, 1):
        return _alternate(info, _exact_match_info([""]))
    # A match starts and ends with the required repetitions, and repetitions beyond three add no new trigrams.
    required = reduce(_concatenate, [info] * min(min_count, 3), _exact_match_info([""]))
    return (
        required
        if min_count == max_count <= 3
        else _MatchInfo(None, required.prefixes, required.suffixes, required.query)
    )
