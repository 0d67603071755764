"""Detect PII that a regex and a validator can identify without context."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "secret")


class Span(NamedTuple):
    """A span of PII. Spans sort by start offset, then by their kind's index in ``KINDS``."""

    start: int
    kind: int
    end: int
    validated: bool = False


def _digits(match: bytes) -> list[int]:
    return [code - ord("0") for code in match if ord("0") <= code <= ord("9")]


def _is_valid_ip(match: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in match.split(b".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(match: bytes) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# One (prefilter, pattern, validator) rule per entry in PATTERN_KINDS. Only texts that match the prefilter are scanned.
# If a run of characters can't start a match, neither can its suffixes; (*SKIP) skips them to keep matching linear.
_RULES: list[tuple[regex.Pattern, regex.Pattern, Callable[[bytes], bool]]] = [
    (regex.compile(prefilter), regex.compile(pattern), validator)
    for prefilter, pattern, validator in [
        (rb"@", rb"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
        (rb"\.[0-9]", rb"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+", _is_valid_ip),
        (rb"", rb"[0-9](?:[ -]?[0-9])+", _is_valid_card),
        (
            rb"",
            rb"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(_digits(match)) <= 15,
        ),
    ]
]


def find_validated_spans(text: bytes) -> Iterator[Span]:
    """Yield byte spans for each kind's leftmost non-overlapping matches that pass validation. Failures are not retried."""
    for kind, (prefilter, pattern, validator) in enumerate(_RULES):
        for match in pattern.finditer(text) if prefilter.search(text) else ():
            if validator(match[0]):
                yield Span(match.start(), kind, match.end(), validated=True)
