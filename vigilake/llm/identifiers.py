"""Detect direct identifiers (PII) in text: email addresses, IPv4 addresses, payment card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A text span given as code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4_address(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_card_number(value: str) -> bool:
    digits = extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# A match is accepted if its capture group matched and it passes validation. Optional groups let a failed candidate
# be consumed whole instead of being retried from each character, which keeps the search linear.
_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        bool,
    ),
    "ip": (re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]+)?"), _is_ipv4_address),
    "card": (re.compile(r"[0-9]((?:[ -]?[0-9])++)"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

IDENTIFIER_KINDS = tuple(_DETECTORS)

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, sorted by start, then `IDENTIFIER_KINDS` order.

    Matches of the same kind never overlap, but matches of different kinds may.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
