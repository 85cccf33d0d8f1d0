"""Linear-time PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Every identifier contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"@|[0-9][ ().0-9-]{2}"


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip_address(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card_number(match: str) -> bool:
    """Check whether the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(match)
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


class _IdentifierMatcher:
    """A regex for one identifier type, with a validator for its matches.

    A pattern that fails at the start of a run of ``leading_chars`` fails throughout that run, so it is only tried at
    the start of a run and directly after a match.
    """

    def __init__(
        self,
        pattern: str,
        validator: Callable[[str], bool],
        leading_chars: str | None = None,
    ) -> None:
        self.passes = validator
        self._here = re.compile(pattern)
        self._further = (
            re.compile(f"(?<!{leading_chars}){pattern}")
            if leading_chars
            else self._here
        )

    def matches(self, text: str) -> Iterator[re.Match]:
        end = 0
        while match := self._here.match(text, end) or self._further.search(text, end):
            end = match.end()
            yield match


_MATCHERS = {
    "email": _IdentifierMatcher(
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        bool,
        "[A-Za-z0-9._%+-]",
    ),
    "ip": _IdentifierMatcher(r"[0-9]++(?:\.[0-9]++){3}", _is_ip_address, "[0-9]"),
    "card": _IdentifierMatcher(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _IdentifierMatcher(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(_extract_digits(match)) <= 15
    ),
}
IDENTIFIER_KINDS = tuple(_MATCHERS)


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    return [
        Span(kind, *match.span())
        for kind, matcher in _MATCHERS.items()
        for match in matcher.matches(text)
        if matcher.passes(match[0])
    ]


def normalise_entity(text: str, span: Span) -> str:
    """Return the canonical ``kind:value`` form of the identifier in a span."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"
