"""Parsing of SPDX license expressions and scoring of how much they restrict reuse."""

import re
from dataclasses import dataclass

PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
UNKNOWN = 0.5
COPYLEFT = 0.6
NETWORK_COPYLEFT = 0.7
LIMITED_USE = 0.9
RESERVED = 1.0

# Restriction score per license family. An identifier is matched to a family by its longest
# hyphen-delimited prefix.
FAMILIES = {
    "cc0": PUBLIC_DOMAIN,
    "public-domain": PUBLIC_DOMAIN,
    "unlicense": PUBLIC_DOMAIN,
    "0bsd": PUBLIC_DOMAIN,
    "apache": PERMISSIVE,
    "bsd": PERMISSIVE,
    "bsl": PERMISSIVE,
    "cc-by": PERMISSIVE,
    "isc": PERMISSIVE,
    "mit": PERMISSIVE,
    "zlib": PERMISSIVE,
    "cddl": WEAK_COPYLEFT,
    "epl": WEAK_COPYLEFT,
    "lgpl": WEAK_COPYLEFT,
    "mpl": WEAK_COPYLEFT,
    "cc-by-sa": COPYLEFT,
    "eupl": COPYLEFT,
    "gfdl": COPYLEFT,
    "gpl": COPYLEFT,
    "odbl": COPYLEFT,
    "agpl": NETWORK_COPYLEFT,
    "sspl": NETWORK_COPYLEFT,
    "busl": LIMITED_USE,
    "cc-by-nc": LIMITED_USE,
    "cc-by-nd": LIMITED_USE,
    "reserved": RESERVED,
}

# Exceptions that allow other code to be combined with copyleft code under its own license.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "ecos-exception",
    "font-exception",
    "freertos-exception",
    "gcc-exception",
    "libtool-exception",
    "linux-syscall-note",
    "llvm-exception",
    "universal-foss-exception",
    "wxwindows-exception",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


@dataclass(frozen=True)
class LicenseTerms:
    """An evaluated expression: its restriction score, license identifiers and end offset."""

    restriction: float
    licences: frozenset[str]
    end: int


def restriction(identifier: str) -> float:
    """Return a license's restriction score, from 0 (public domain) to 1 (all rights reserved)."""
    name = f"{identifier.rstrip('+')}-"
    matching_families = [family for family in FAMILIES if name.startswith(f"{family}-")]
    return FAMILIES[max(matching_families, key=len)] if matching_families else UNKNOWN


def evaluate(text: str, start: int = 0) -> LicenseTerms | None:
    """Evaluate the expression at offset `start` of lowercase text. Return None if it is malformed.

    OR lets the licensee choose, so it takes the least restrictive license; AND takes the most
    restrictive. A known linking exception after WITH downgrades copyleft to weak copyleft, and other
    exceptions have no effect. Parsing stops at the end of the line, or earlier if the expression is
    complete and no operator follows.
    """
    postfix, end = to_postfix(text, start)
    if not postfix:
        return None
    stack: list[tuple[float, str | None]] = []
    license_ids: list[str] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((restriction(token), token))
            license_ids.append(token)
            continue
        (right, right_name), (left, left_name) = stack.pop(), stack.pop()
        if token != "with":
            stack.append(((max if token == "and" else min)(left, right), None))
        elif left_name and right_name:
            license_ids.pop()
            is_downgraded = left == COPYLEFT and right_name.startswith(
                LINKING_EXCEPTIONS
            )
            stack.append((WEAK_COPYLEFT if is_downgraded else left, None))
        else:
            return None
    return LicenseTerms(stack[0][0], frozenset(license_ids), end)


def to_postfix(text: str, start: int = 0) -> tuple[list[str], int]:
    """Return an expression's tokens in postfix order (empty if malformed) and its end offset.

    Uses Dijkstra's shunting-yard algorithm. Precedence from highest to lowest is WITH, AND, OR.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    depth, needs_operand = 0, True
    while match := _TOKEN_PATTERN.match(text, start):
        token = match[1]
        if needs_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif needs_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            needs_operand = False
        elif not needs_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            needs_operand = True
        elif not needs_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
        start = match.end()
    return [] if needs_operand or depth else output + operator_stack[::-1], start
