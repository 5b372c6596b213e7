"""Detect email addresses, IPv4 addresses, card numbers and phone numbers in a single text.

Matches of each kind are leftmost-first and non-overlapping, and a match that fails validation is
discarded without being retried. Runtime is linear, even if the text is one very long word or number.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every text that contains an identifier matches this pattern.
PREFILTER_PATTERN = r"[0-9][\x20().-]*[0-9]|@"

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A range of code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return all identifiers in ``IDENTIFIER_KINDS`` order, then by position. Kinds may overlap."""
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    return [*_find_emails(text)] + [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match.group())
    ]


def find_adjacent_identifiers(text: str, spans: Sequence[Span]) -> list[Span]:
    """Return identifiers detected only after masking ``spans``, with kinds prefixed ``adjacent_``.

    For example, a card number directly after an IP address initially fails validation because the
    match includes the last octet of the address.
    """
    adjacent_spans = []
    while spans:
        characters = list(text)
        for _, start, end in spans:
            characters[start:end] = "#" * (end - start)
        text = "".join(characters)
        spans = find_identifiers(text)
        adjacent_spans += [
            span._replace(kind=f"adjacent_{span.kind}") for span in spans
        ]
    return adjacent_spans


def normalize_identifier(text: str, span: Span) -> str:
    """Return a lowercase ``kind:value`` key, keeping only the digits of card and phone numbers."""
    value = text[span.start : span.end].lower()
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value}"


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
        min_start = match.end() if start < match.start() else match.start()


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15
