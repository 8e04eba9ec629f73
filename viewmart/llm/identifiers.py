"""Pattern-based detection of email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Callable, Iterator

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Prefilter: every IP, card or phone match lies within a match of this pattern.
_NUMERIC_CANDIDATE = re.compile(r"[+0-9][ ().0-9-]+")
# The lookbehind anchors to the first digit of a run, avoiding quadratic time on long runs.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})")


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return the kind, start and exclusive end of each identifier, sorted by start, then kind.

    Matches are leftmost and non-overlapping within a kind. Those that fail validation are dropped.
    """
    spans = [("email", *span) for span in _find_emails(text)]
    for candidate in _NUMERIC_CANDIDATE.finditer(text):
        for kind, pattern, is_valid in _NUMERIC_KINDS:
            matches = pattern.finditer(text, *candidate.span())
            spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return sorted(spans, key=lambda span: span[1])


def extract_digits(found: str) -> list[int]:
    """Return the ASCII digits in a string as integers."""
    return [int(char) for char in found if char in string.digits]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning back from each domain as almost any word could start one."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield start, search_start


def _is_ip(found: str) -> bool:
    return all(map(_OCTET.fullmatch, found.split(".")))


def _is_card(found: str) -> bool:
    digits = extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(extract_digits(found)) <= 15


_NUMERIC_KINDS: list[tuple[str, re.Pattern, Callable[[str], bool]]] = [
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
]
