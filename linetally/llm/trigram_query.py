"""Derive the trigrams that a text must contain to match a regular expression.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). Patterns are parsed
with Python's regex parser, so they must have the same semantics in Python and Java. Trigrams are
lower-case ASCII. Unsupported constructs impose no constraint, which can only add candidates.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of literal strings that a subexpression may be expanded into.
_MAX_EXPANSIONS = 32

_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR over trigrams and nested queries."""

    needs_all: bool
    parts: tuple["TrigramQuery | str", ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def holds(self, has_trigram: Callable[[str], Column]) -> Column:
        """Convert the query to a boolean column, using ``has_trigram`` to test for each trigram."""
        predicates = (
            has_trigram(part) if isinstance(part, str) else part.holds(has_trigram)
            for part in self.parts
        )
        return reduce(
            and_ if self.needs_all else or_, predicates, F.lit(self.needs_all)
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _sequence_to_query(syntax.parse(pattern))


def _sequence_to_query(nodes: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of consecutive nodes where possible, and require one expansion from each run."""
    clauses, run_expansions = [], {""}
    for node in nodes:
        expansions = _expand_node(*node)
        if extended := _concat_expansions(run_expansions, expansions):
            run_expansions = extended
        else:
            clauses += [
                _expansions_to_query(run_expansions),
                MATCH_ALL if expansions else _node_to_query(*node),
            ]
            run_expansions = expansions or {""}
    return _and_queries([*clauses, _expansions_to_query(run_expansions)])


def _node_to_query(opcode: int, value) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPS and value[0] > 0):
        return _sequence_to_query(value[-1])
    if opcode is syntax.BRANCH:
        return _or_queries([_sequence_to_query(branch) for branch in value[1]])
    return MATCH_ALL


def _expand_node(opcode: int, value) -> set[str] | None:
    """Return all strings the node can match, lower-cased, or None if too many or unsupported."""
    if opcode in _ZERO_WIDTH_OPS:
        return {""}
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXPANSIONS:
        return _union_expansions(
            _expand_node(syntax.LITERAL, code) for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(_expand_node(*member) for member in value)
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, value[1]))
    if opcode in _REPEAT_OPS and value[1] < _MAX_EXPANSIONS:
        return _union_expansions(
            _expand_sequence(list(value[2]) * count)
            for count in range(value[0], value[1] + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_node(*node) for node in nodes), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads and tails and len(heads) * len(tails) <= _MAX_EXPANSIONS:
        return {head + tail for head in heads for tail in tails}
    return None


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    return (
        _concat_expansions({""}, set().union(*alternatives))
        if all(alternatives)
        else None
    )


def _expansions_to_query(expansions: set[str]) -> TrigramQuery:
    """Build an OR query over the expansions, dropping as redundant any that contains another."""
    minimal = [
        text
        for text in sorted(expansions)
        if not any(x in text for x in expansions - {text})
    ]
    return _or_queries(
        [
            _and_queries([text[i : i + 3] for i in range(len(text) - 2)])
            for text in minimal
        ]
    )


def _and_queries(clauses: list[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(clause for clause in dict.fromkeys(clauses) if clause != MATCH_ALL)
    )


def _or_queries(clauses: list[TrigramQuery]) -> TrigramQuery:
    return (
        MATCH_ALL
        if MATCH_ALL in clauses
        else TrigramQuery(False, tuple(dict.fromkeys(clauses)))
    )
