"""Regex matching for standard PII formats, and validation rules for each kind of span."""

import re
import string
from collections.abc import Iterator

from jobtide.llm.tagger import Span

STANDARD_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STANDARD_KINDS, "ssn", "iban")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring at the first digit of a number gives the same matches in linear time.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT_SIGN_PATTERN = re.compile(r"\w ?(?:@|[\[(]at[\])]| at ) ?\w", re.IGNORECASE)
_TLD_PATTERN = re.compile(r"\w ?(?:\.|[\[(]dot[\])]| dot ) ?[a-z]{2,}$", re.IGNORECASE)
_EMAIL_MARKER_PATTERN = re.compile(r"[@\[(]| dot ", re.IGNORECASE)
_FORMAT_PATTERNS = {
    "ip": re.compile(r"(?:[0-9a-f]{0,4}:){3,7}[0-9a-f]{1,4}", re.IGNORECASE),
    "ssn": re.compile(r"\d{3}[ -]\d{2}[ -]\d{4}"),
    "iban": re.compile(r"[A-Z]{2}\d{2}(?: ?[A-Z\d]){11,30}"),
    "phone": re.compile(r"[\d+(][\d ().+/-]+\d"),
}


def find_standard_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card and international phone numbers, ordered by kind and start.

    Matches of each kind are leftmost and non-overlapping. Invalid matches are dropped entirely:
    IP octets must be at most 255, cards need 16 to 19 digits that pass the Luhn check, and phone
    numbers need 8 to 15 digits.
    """
    return [
        *_find_emails(text),
        *(Span("ip", *m.span()) for m in _IP_PATTERN.finditer(text) if _is_ipv4(m[0])),
        *(
            Span("card", *m.span())
            for m in _CARD_PATTERN.finditer(text)
            if _is_card(m[0], 16)
        ),
        *(
            Span("phone", *m.span())
            for m in _PHONE_PATTERN.finditer(text)
            if 8 <= len(_extract_digits(m[0])) <= 15
        ),
    ]


def is_plausible(kind: str, value: str) -> bool:
    """Check a tagged value against its kind's format. Kinds with no known format always pass."""
    if kind == "email":
        return all(
            pattern.search(value)
            for pattern in (_AT_SIGN_PATTERN, _TLD_PATTERN, _EMAIL_MARKER_PATTERN)
        )
    if kind == "card":
        return _is_card(value, 13)
    if kind == "ip" and _IP_PATTERN.fullmatch(value):
        return _is_ipv4(value)
    if kind == "phone" and not 9 <= len(_extract_digits(value)) <= 15:
        return False
    return kind not in _FORMAT_PATTERNS or bool(_FORMAT_PATTERNS[kind].fullmatch(value))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in values) % 10


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by extending domain matches left, avoiding quadratic time on long words."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdecimal, value))


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str, min_digits: int) -> bool:
    digits = _extract_digits(value)
    return min_digits <= len(digits) <= 19 and luhn_remainder(digits) == 0
