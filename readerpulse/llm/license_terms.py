"""Known licences, and parsing and evaluation of SPDX licence expressions."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum


class Terms(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    PROPRIETARY = 6


# Maps each label (the lowercase SPDX identifier without its version) to the licence's terms
# and the phrases that identify it in notices.
LICENSES = {
    "agpl": (Terms.COPYLEFT, ("affero general public license", "gnu agpl")),
    "apache": (Terms.PERMISSIVE, ("apache license", "apache software license")),
    "bsd": (
        Terms.PERMISSIVE,
        ("bsd license", "redistribution and use in source and binary forms"),
    ),
    "cc-by": (Terms.PERMISSIVE, ("cc by", "creative commons attribution")),
    "cc-by-nc": (
        Terms.RESTRICTED,
        ("cc by nc", "creative commons attribution noncommercial"),
    ),
    "cc-by-nc-nd": (Terms.RESTRICTED, ("cc by nc nd",)),
    "cc-by-nc-sa": (Terms.RESTRICTED, ("cc by nc sa",)),
    "cc-by-nd": (
        Terms.RESTRICTED,
        ("cc by nd", "creative commons attribution noderivatives"),
    ),
    "cc-by-sa": (
        Terms.COPYLEFT,
        ("cc by sa", "creative commons attribution sharealike"),
    ),
    "cc0": (Terms.PUBLIC_DOMAIN, ("cc0 1.0", "public domain dedication")),
    "epl": (Terms.WEAK_COPYLEFT, ("eclipse public license",)),
    "gpl": (Terms.COPYLEFT, ("general public license", "gnu gpl")),
    "isc": (Terms.PERMISSIVE, ("isc license",)),
    "lgpl": (Terms.WEAK_COPYLEFT, ("lesser general public license", "gnu lgpl")),
    "mit": (
        Terms.PERMISSIVE,
        ("mit license", "permission is hereby granted, free of charge"),
    ),
    "mpl": (Terms.WEAK_COPYLEFT, ("mozilla public license",)),
    "proprietary": (Terms.PROPRIETARY, ("all rights reserved",)),
    "unlicense": (Terms.PUBLIC_DOMAIN, ("free and unencumbered software",)),
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(
    r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.ASCII | re.IGNORECASE
)
_VERSION = re.compile(r"-[0-9].*|\+")


@dataclass(frozen=True)
class Grant:
    """The licences in an SPDX expression and the least restrictive ``terms`` it allows."""

    labels: frozenset[str]
    terms: Terms


def evaluate_expression(text: str, start: int = 0) -> Grant:
    """Evaluate the SPDX expression at offset ``start``. Raises ``ValueError`` if it is malformed.

    OR takes the less restrictive terms and AND the more restrictive. WITH adds an exception,
    which relaxes copyleft to weak copyleft. Parsing stops at the end of the line or at trailing
    text that is not part of the expression.
    """
    labels, stack = set(), []

    def resolve_terms(operand: str | Terms) -> Terms:
        if isinstance(operand, Terms):
            return operand
        labels.add(label := _VERSION.sub("", operand))
        return LICENSES[label][0] if label in LICENSES else Terms.UNKNOWN

    for token in to_postfix(_tokenize(text, start)):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    resolve_terms(left), resolve_terms(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            terms = resolve_terms(left)
            stack.append(Terms.WEAK_COPYLEFT if terms is Terms.COPYLEFT else terms)
        else:
            raise ValueError("WITH must join one licence and one exception")
    terms = resolve_terms(stack.pop())
    return Grant(frozenset(labels), terms)


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix order using Dijkstra's shunting-yard algorithm."""
    output = []
    operator_stack = []
    expect_operand = True
    for token in tokens:
        if expect_operand:
            if token == ")" or token in _PRECEDENCE:
                raise ValueError(f"a licence is missing before {token}")
            expect_operand = token == "("
            (operator_stack if expect_operand else output).append(token)
        elif token == ")" or token in _PRECEDENCE:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= _PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if expect_operand := token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                break
        else:
            break
    if expect_operand or "(" in operator_stack:
        raise ValueError("the expression is unfinished")
    return output + operator_stack[::-1]


def _tokenize(text: str, start: int) -> Iterator[str]:
    while match := _TOKEN.match(text, start):
        yield match[1].lower()
        start = match.end()
