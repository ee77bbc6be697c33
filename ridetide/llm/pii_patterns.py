"""Regex patterns and validators for structured PII: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator

# The email pattern also consumes runs without a domain, and the IP pattern never starts inside a number. Neither
# changes which addresses match, but both keep the search linear on very long words.
_EMAIL = re.compile(rb"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

PATTERN_KINDS = ("email", "ip", "card", "phone")


def passes_luhn(digits: bytes) -> bool:
    """Return whether the digits pass the Luhn checksum used by card numbers."""
    values = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits.decode()))
    )
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def find_pattern_spans(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` byte spans for each kind's leftmost non-overlapping matches that pass validation."""
    checks = (_EMAIL, _is_email), (_IP, _is_ip), (_CARD, _is_card), (_PHONE, _is_phone)
    for kind, (pattern, is_valid) in zip(PATTERN_KINDS, checks):
        if kind != "email" or b"@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _extract_digits(match: bytes) -> bytes:
    return match.translate(None, b" ().+-")


def _is_email(match: bytes) -> bool:
    return b"@" in match


def _is_ip(match: bytes) -> bool:
    return all(int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in match.split(b"."))


def _is_card(match: bytes) -> bool:
    return 14 <= len(_extract_digits(match)) <= 19 and passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: bytes) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15
