"""Which trigrams a text must hold for a regular expression to match it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

# Alternatives of strings or of trigram sets that are told apart; beyond, less is demanded.
MOST = 64
CLASS = 8
COMMON = "etaoinsrhldcumfpgwyb "

# A query is a set of alternatives, each a set of trigrams that must all occur.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


@dataclass(frozen=True)
class Facts:
    """What is known of the strings that a part of an expression matches: all of them
    (``exact``), or how they begin and end and which trigrams they hold."""

    exact: frozenset[str] | None
    begins: frozenset[str]
    ends: frozenset[str]
    query: Query


def _strings(found: Iterable[str]) -> Facts:
    exact = frozenset(found)
    return Facts(exact, exact, exact, _holding_one_of(exact))


UNKNOWN = Facts(None, frozenset([""]), frozenset([""]), ANYTHING)


def _simplest(query: Iterable[frozenset[str]]) -> Query:
    """Without alternatives that demand more than another one."""
    query = frozenset(query)
    return frozenset(a for a in query if not any(b < a for b in query))


def _holding_one_of(strings: Iterable[str]) -> Query:
    return _simplest(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > MOST:  # one of them alone is still necessary
        return max(a, b, key=lambda query: min(len(grams) for grams in query))
    return _simplest(x | y for x in a for y in b)


def _joined(first: frozenset[str], then: frozenset[str]) -> frozenset[str] | None:
    return frozenset(x + y for x in first for y in then) if len(first) * len(then) <= MOST else None


def _followed(a: Facts, b: Facts) -> Facts:
    middle = _joined(a.ends, b.begins)
    if middle is None:
        return Facts(None, a.begins, b.ends, _both(a.query, b.query))
    if a.exact is not None and b.exact is not None:
        return _strings(middle)
    begins = a.begins if a.exact is None else middle
    ends = b.ends if b.exact is None else middle
    return Facts(None, begins, ends, _both(_both(a.query, b.query), _holding_one_of(middle)))


def _either(parts: list[Facts]) -> Facts:
    exact = None if any(p.exact is None for p in parts) else frozenset().union(*[p.exact for p in parts])
    if exact is not None and len(exact) <= MOST:
        return _strings(exact)
    return Facts(None, frozenset().union(*[p.begins for p in parts]), frozenset().union(*[p.ends for p in parts]),
                 _simplest(frozenset().union(*[p.query for p in parts])))


def _letters(items: list) -> Facts:
    codes: set[int] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            codes.add(value)
        elif kind is op.RANGE and value[1] - value[0] < 2 * CLASS:
            codes.update(range(value[0], value[1] + 1))
        else:
            return UNKNOWN
    letters = {_lower(chr(c)) for c in codes}
    return _strings(letters) if len(letters) <= CLASS else UNKNOWN


def _lower(letter: str) -> str:
    return letter.lower() if letter.isascii() else letter


def _facts(parts: Iterable) -> Facts:
    return reduce(_followed, (_part_facts(kind, value) for kind, value in parts), _strings([""]))


def _part_facts(kind, value) -> Facts:
    if kind is op.LITERAL:
        return _strings([_lower(chr(value))])
    if kind is op.IN:
        return _letters(value)
    if kind is op.SUBPATTERN:
        return _facts(value[-1])
    if kind is op.BRANCH:
        return _either([_facts(branch) for branch in value[1]])
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return _strings([""])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        once = _facts(inner)
        if most == 1:
            return once if least else _either([_strings([""]), once])
        if least == 0:
            return UNKNOWN
        return Facts(None, once.begins, once.ends, once.query)
    return UNKNOWN


def required_trigrams(pattern: str) -> Query:
    """Alternatives of trigrams: every text that ``pattern`` matches holds all trigrams of one of
    them, once A-Z are in lower case. An empty alternative means that any text may match."""
    return _facts(_parser.parse(pattern)).query


def rarest(query: Query, most: int = 2) -> Query:
    """``query`` with no more than ``most`` trigrams in each alternative: those with the fewest letters
    that are common in prose. It demands less, so no match is lost, and needs a smaller index."""
    return _simplest(frozenset(sorted(grams, key=lambda gram: (sum(c in COMMON for c in gram), gram))[:most]) for grams in query)
