"""Linear-time detection of unobfuscated email addresses, IPv4 addresses, card numbers and phone numbers.

Matches for each identifier type are leftmost and non-overlapping. A match that fails validation is discarded,
and its substrings are not rescanned.
"""

import re
from collections.abc import Callable, Iterator
from string import ascii_letters, digits

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Only match from the start of a digit run: a match that fails there would also fail inside the run.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return (type, start, end) for each identifier in the text, grouped by type."""
    spans_by_type = {
        "email": _find_email_spans(text),
        "ip": _find_valid_spans(_IP, _has_valid_octets, text),
        "card": _find_valid_spans(_CARD, _is_card_number, text),
        "phone": _find_valid_spans(
            _PHONE, lambda number: 9 <= sum(map(str.isdigit, number)) <= 15, text
        ),
    }
    return [
        (identifier_type, *span)
        for identifier_type, spans in spans_by_type.items()
        for span in spans
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each domain over its local part, since a forward search is quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


def _find_valid_spans(
    pattern: re.Pattern, is_valid: Callable[[str], bool], text: str
) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card_number(number: str) -> bool:
    """Return whether the number has 12 to 19 digits and passes the Luhn check."""
    reversed_digits = number.replace(" ", "").replace("-", "")[::-1]
    if not 12 <= len(reversed_digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed_digits)
        )
        % 10
        == 0
    )
