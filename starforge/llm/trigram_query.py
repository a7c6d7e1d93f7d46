"""Derive the trigrams that a text must contain to match a regular expression.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three UTF-8 bytes,
with ASCII letters lowercased, packed into one integer. The analysis is conservative: it can produce
false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

# Maximum number of exact strings to enumerate for a subpattern.
_MAX_EXACT_SET_SIZE = 32
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)

ExactSet = frozenset[bytes]


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of ``terms``. Matches any text if there are no terms."""

    terms: frozenset["Query"] = frozenset()


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of ``terms``."""

    terms: frozenset["Query"]


Query = AllOf | AnyOf | int

MATCH_ALL = AllOf()


def required_trigrams(pattern: str) -> Query:
    """Return a trigram query satisfied by every text matching ``pattern`` under ``re.ASCII``."""
    return _analyse_sequence(_parser.parse(pattern, re.ASCII))[1]


def trigrams_in(query: Query) -> set[int]:
    """Return all trigrams referenced by ``query``."""
    return (
        {query}
        if isinstance(query, int)
        else set().union(*map(trigrams_in, query.terms))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = {
        t
        for query in queries
        for t in (query.terms if isinstance(query, AllOf) else [query])
    }
    return terms.pop() if len(terms) == 1 else AllOf(frozenset(terms))


def _any_of(queries: Iterable[Query]) -> Query:
    """Combine ``queries`` with OR, dropping clauses subsumed by a less restrictive one."""
    clauses = {q.terms if isinstance(q, AllOf) else frozenset([q]) for q in queries}
    terms = {
        _all_of(clause)
        for clause in clauses
        if not any(other < clause for other in clauses)
    }
    return terms.pop() if len(terms) == 1 else AnyOf(frozenset(terms))


def _exact_set_to_query(exact_set: ExactSet) -> Query:
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in exact_set
    )


def _expand_character_class(members: list) -> ExactSet | None:
    code_points: list[int] = []
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.append(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_SET_SIZE:
            code_points.extend(range(value[0], value[1] + 1))
        else:
            return None
    return frozenset(
        chr(code).encode(errors="surrogatepass").lower() for code in code_points
    )


def _analyse_sequence(nodes: Iterable) -> tuple[ExactSet | None, Query]:
    """Return the exact set of ``nodes`` (None if too large) and the query all matches satisfy."""
    current_set, is_exact, conjuncts = frozenset([b""]), True, []
    for opcode, value in nodes:
        exact_set, query = _analyse_node(opcode, value)
        if (
            exact_set is not None
            and len(current_set) * len(exact_set) <= _MAX_EXACT_SET_SIZE
        ):
            current_set = frozenset(
                prefix + suffix for prefix in current_set for suffix in exact_set
            )
        else:
            conjuncts += [_exact_set_to_query(current_set), query]
            current_set, is_exact = exact_set or frozenset([b""]), False
    return current_set if is_exact else None, _all_of(
        [*conjuncts, _exact_set_to_query(current_set)]
    )


def _analyse_node(opcode, value) -> tuple[ExactSet | None, Query]:
    if opcode is syntax.LITERAL:
        return _expand_character_class([(opcode, value)]), MATCH_ALL
    if opcode is syntax.IN:
        return _expand_character_class(value), MATCH_ALL
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return frozenset([b""]), MATCH_ALL
    # Skip Unicode-mode groups, since the index only applies ASCII case folding.
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyse_sequence(value[3])
    if opcode is syntax.BRANCH:
        exact_set, queries = zip(*map(_analyse_sequence, value[1]))
        return None if None in exact_set else frozenset().union(*exact_set), _any_of(
            queries
        )
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = value
        exact_set, query = _analyse_sequence(list(body) * min(max(min_repeats, 1), 3))
        if min_repeats == 0:
            return (
                exact_set | {b""} if exact_set and max_repeats == 1 else None
            ), MATCH_ALL
        return exact_set if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL
