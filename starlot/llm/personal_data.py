"""Detect PII in text: email addresses, IP addresses, payment card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Every match contains one of these characters, so text without any of them can be skipped.
PII_PREFILTER_PATTERN = "[0-9@]"


class Span(NamedTuple):
    """A PII match covering code points ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches that pass validation, one PII kind at a time."""
    for kind, (required_substring, pattern, is_valid) in _DETECTORS.items():
        if required_substring in text:
            matches = pattern.finditer(text)
            yield from (
                Span(kind, *match.span())
                for match in matches
                if match[1] and is_valid(match[1])
            )


def normalise_entity(text: str, span: Span) -> str:
    """Return a canonical key for the entity in ``span``, independent of case and formatting."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


# Maps each kind to (required substring, pattern, validator). A second regex alternative consumes
# runs in which no match can start, keeping the search linear on very long words.
_DETECTORS = {
    "email": (
        "@",
        re.compile(
            r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]{20,}"
        ),
        bool,
    ),
    "ip": (".", re.compile(r"(?=[0-9])(?:([0-9]+(?:\.[0-9]+){3})|[0-9]+)"), _is_ip),
    "card": ("", re.compile(r"([0-9](?:[\x20-]?[0-9])+)"), _is_card),
    "phone": ("+", re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"), _is_phone),
}
PII_KINDS = tuple(_DETECTORS)
