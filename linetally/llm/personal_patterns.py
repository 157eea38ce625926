"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A code point range ``[start, end)`` in a text. ``base`` marks a fixed-pattern match."""

    kind: str
    start: int
    end: int
    base: bool = False


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


# Pattern and validator for each PII kind. (*SKIP) does not change the matches: it only prevents
# the engine from retrying a long non-matching run at each of its characters.
_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}

BASE_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and return those that pass validation."""
    if not any(character in text for character in "@0123456789"):
        return []
    return [
        Span(kind, *match.span(), base=True)
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
