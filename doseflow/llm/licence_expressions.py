"""Evaluate SPDX licence expressions such as `MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)`.

The shunting-yard algorithm converts the expression to postfix order. It evaluates to the terms on
which the work can be used: the less restrictive operand of an OR, the more restrictive of an AND.
"""

from __future__ import annotations

import re
from enum import IntEnum
from typing import NamedTuple


class LicenceTerms(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    RESERVED = 6


class Licence(NamedTuple):
    """The effective terms of an expression and the lowercase identifiers it contains."""

    terms: LicenceTerms
    identifiers: frozenset[str]


# Licence families, given as identifier prefixes. The longest matching prefix takes precedence.
_FAMILIES_BY_TERMS = {
    LicenceTerms.PUBLIC_DOMAIN: "0bsd cc0 pddl public-domain unlicense",
    LicenceTerms.PERMISSIVE: "apache artistic bsd bsl cc-by isc mit odc-by postgresql psf python zlib",
    LicenceTerms.WEAK_COPYLEFT: "cddl epl lgpl mpl",
    LicenceTerms.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl",
    LicenceTerms.RESTRICTED: "busl cc-by-nc cc-by-nd sspl",
    LicenceTerms.RESERVED: "reserved",
}
_TERMS_BY_FAMILY = {
    family: terms
    for terms, families in _FAMILIES_BY_TERMS.items()
    for family in families.split()
}

# Exceptions that let other works link to a copyleft work without inheriting its licence.
_LINKING_EXCEPTIONS = ("classpath-exception", "gcc-exception", "linux-syscall-note")

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[()]|[^\s()]+")
_IDENTIFIER_PATTERN = re.compile(r"[a-z0-9][a-z0-9.:-]*\+?")


def get_licence_terms(identifier: str) -> LicenceTerms:
    """Return the terms for a lowercase identifier such as `gpl-3.0-or-later`."""
    parts = identifier.rstrip("+").split("-", 3)
    prefixes = ("-".join(parts[:length]) for length in range(len(parts), 0, -1))
    return next(
        (_TERMS_BY_FAMILY[prefix] for prefix in prefixes if prefix in _TERMS_BY_FAMILY),
        LicenceTerms.UNKNOWN,
    )


def to_postfix(expression: str) -> list[str]:
    """Return the lowercase tokens in postfix order. Operator precedence is WITH > AND > OR."""
    output, operator_stack = [], []
    expects_operand = True
    for token in _TOKEN_PATTERN.findall(expression.lower()):
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            if not _IDENTIFIER_PATTERN.fullmatch(token):
                raise ValueError(f"{token!r} is no licence identifier")
            output.append(token)
            expects_operand = False
        else:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= _PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
                expects_operand = True
            elif not operator_stack:
                raise ValueError("unexpected ')'")
            else:
                operator_stack.pop()
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(expression: str) -> Licence:
    """Return the licence that `expression` grants. Raises `ValueError` if it is malformed."""
    postfix = to_postfix(expression)
    stack: list[LicenceTerms] = []
    for index, token in enumerate(postfix):
        if token not in _PRECEDENCE:
            stack.append(get_licence_terms(token))
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(min(left, right) if token == "or" else max(left, right))
        elif _PRECEDENCE.keys() & postfix[index - 2 : index]:
            raise ValueError("WITH joins one licence and one exception")
        else:
            has_linking_exception = left == LicenceTerms.COPYLEFT and postfix[
                index - 1
            ].startswith(_LINKING_EXCEPTIONS)
            stack.append(LicenceTerms.WEAK_COPYLEFT if has_linking_exception else left)
    return Licence(stack[0], frozenset(postfix).difference(_PRECEDENCE))
