"""Evaluate SPDX license expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"
# Restrictiveness of each license family, from 0 (unrestricted reuse) to 1 (no rights granted).
RESTRICTION_SCORES = {
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.6,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    UNKNOWN: 0.9,
    "proprietary": 1.0,
}
# Exceptions that let other works link to GPL code, as the LGPL does.
LINKING_EXCEPTIONS = ("classpath-exception", "gcc-exception", "linux-syscall-note")

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(r"\s*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")


class LicenseTerms(NamedTuple):
    """An evaluated expression: its license families and the lowest restriction score it allows."""

    labels: list[str]
    restriction: float
    expression: str | None


def evaluate_expression(line: str) -> LicenseTerms:
    """Evaluate the expression at the start of ``line``, treating a malformed one as unknown.

    OR takes the less restrictive operand's score and AND the more restrictive one's. WITH lowers
    the GPL score to the LGPL score if it names a linking exception.
    """
    try:
        tokens = list(_leading_tokens(line))
        stack: list[str | LicenseTerms] = []
        for token in _to_postfix(tokens):
            is_operator = token in _PRECEDENCE
            stack.append(
                _combine_terms(token, stack.pop(-2), stack.pop())
                if is_operator
                else token
            )
    except ValueError:
        return LicenseTerms([UNKNOWN], RESTRICTION_SCORES[UNKNOWN], None)
    normalised = " ".join(tokens).replace("( ", "(").replace(" )", ")")
    return _resolve_terms(stack.pop())._replace(expression=normalised)


def _leading_tokens(line: str) -> Iterator[str]:
    """Yield tokens while operands and operators alternate, ignoring any trailing text."""
    needs_operand, position = True, 0
    while match := _TOKEN_PATTERN.match(line, position):
        token = match[1].upper() if match[1].upper() in _PRECEDENCE else match[1]
        if needs_operand == (token in _PRECEDENCE or token == ")"):
            break
        yield token
        needs_operand = token in _PRECEDENCE or token == "("
        position = match.end()
    if needs_operand:
        raise ValueError("a license is missing")


def _to_postfix(tokens: list[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order with the shunting-yard algorithm."""
    operator_stack: list[str] = []
    for token in tokens:
        if token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        elif token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                yield operator_stack.pop()
            if not operator_stack:
                raise ValueError("a bracket was never opened")
            operator_stack.pop()
        else:
            yield token
    if "(" in operator_stack:
        raise ValueError("a bracket is never closed")
    yield from reversed(operator_stack)


def _combine_terms(
    operator: str, left: str | LicenseTerms, right: str | LicenseTerms
) -> LicenseTerms:
    if operator == "WITH":
        if not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("WITH joins one license and one exception")
        terms = _resolve_terms(left)
        has_linking_exception = terms.labels == ["gpl"] and right.lower().startswith(
            LINKING_EXCEPTIONS
        )
        return (
            terms._replace(restriction=RESTRICTION_SCORES["lgpl"])
            if has_linking_exception
            else terms
        )
    left = _resolve_terms(left)
    right = _resolve_terms(right)
    restriction = (min if operator == "OR" else max)(
        left.restriction, right.restriction
    )
    return LicenseTerms(sorted({*left.labels, *right.labels}), restriction, None)


def _resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    """Resolve a license identifier to its family's terms by longest prefix match."""
    if isinstance(operand, LicenseTerms):
        return operand
    families = (
        name
        for name in RESTRICTION_SCORES
        if re.match(rf"{name}(\b|v?\d)", operand.lower())
    )
    family = max(families, key=len, default=UNKNOWN)
    return LicenseTerms([family], RESTRICTION_SCORES[family], None)
