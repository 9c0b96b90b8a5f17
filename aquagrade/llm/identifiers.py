"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from typing import NamedTuple

import regex

# Every text containing an identifier matches this pattern. Use it as a Spark prefilter to keep most texts out of Python.
IDENTIFIER_PREFILTER_PATTERN = r"@[A-Za-z0-9-]|[0-9][\x20().0-9-]{6}"

# The lookbehinds skip start positions already ruled out by an earlier attempt, which keeps the search linear.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
IDENTIFIER_KINDS = tuple(_PATTERNS)


class Identifier(NamedTuple):
    """A match with code point offsets (end exclusive). `entity` is the normalised key for the address or number."""

    kind: str
    start: int
    end: int
    entity: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the leftmost non-overlapping matches of each kind, sorted by start and then by `IDENTIFIER_KINDS` order.

    Invalid matches are dropped without retrying their substrings. IP octets must be at most 255, card numbers must
    have 12 to 19 digits and pass the Luhn check, and phone numbers must have 9 to 15 digits.
    """
    identifiers = [
        Identifier(kind, *match.span(), f"{kind}:{value}")
        for kind, pattern in _PATTERNS.items()
        for match in pattern.finditer(text)
        if (value := _normalise_if_valid(kind, match[0]))
    ]
    return sorted(identifiers, key=lambda identifier: identifier.start)


def _normalise_if_valid(kind: str, raw_value: str) -> str | None:
    if kind == "email":
        return raw_value.lower()
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in raw_value.split(".")]
        return (
            ".".join(octets)
            if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
            else None
        )
    digits = "".join(filter(str.isdigit, raw_value))
    is_valid = (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 12 <= len(digits) <= 19 and _passes_luhn(digits)
    )
    return digits if is_valid else None


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
