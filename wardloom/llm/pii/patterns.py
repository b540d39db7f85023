"""Strict base patterns and high-recall candidate generators for PII detection. All run in linear time."""

from __future__ import annotations

import re
import string
from collections import deque
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "secret")
# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

# Prefixes of well-known access key formats.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk_live_", "xoxb-")
# Texts that do not match this pattern have no base or candidate spans and can be skipped.
PREFILTER_PATTERN = "|".join([r"[0-9@=:]", r"(?i:[\[(]at[\])])", *KEY_PREFIXES])

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_ANY_AT = re.compile(
    r"(?:@|[\[(]at[\])]) ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++", re.IGNORECASE
)
_REVERSED_LOCAL_PART = re.compile(r" ?[\w.%+-]+")
_MAX_LOCAL_PART = 64
_COLON_GROUPS = re.compile(
    r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
)
_DIGIT_GROUP = re.compile(r"\+?\(?([0-9]+)")
_GROUP_SEPARATORS = {"", " ", ".", "-", ")", ") ", ")-"}
_MAX_GROUPS = 6
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([^\s"'=:,;&]{6,}(?<![.)]))""")
_LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}")


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0").rjust(3, "0") for octet in text.split("."))
    return bool(_IP.fullmatch(text)) and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per PII kind. Matches that fail validation are dropped, not retried.

    Email addresses must be ASCII with a dotted domain, and IP addresses must have four octets of at most 255. Card
    numbers need 16 to 19 digits that pass the Luhn check. Phone numbers need a plus sign and 8 to 15 digits.
    """
    # Scanning backwards from the @ finds the same addresses as trying every offset, without rescanning long words.
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        min_start = match.end() if start < match.start() else start
        if start < match.start():
            yield "email", start, match.end()
    yield from (
        ("ip", *match.span()) for match in _IP.finditer(text) if is_ipv4(match[0])
    )
    for match in _CARD.finditer(text):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    yield from (
        ("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 8 <= len(extract_digits(match[0])) <= 15
    )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every potential PII span, once for each kind it could be. Most candidates are false positives."""
    for match in _ANY_AT.finditer(text):
        before = text[max(match.start() - _MAX_LOCAL_PART - 1, 0) : match.start()]
        if local_part := _REVERSED_LOCAL_PART.match(before[::-1]):
            yield "email", match.start() - local_part.end(), match.end()
    if text.count(":") > 1:
        yield from (("ip", *match.span()) for match in _COLON_GROUPS.finditer(text))
    yield from _find_numeric_spans(text)
    secret_spans = {match.span(1) for match in _ASSIGNED_VALUE.finditer(text)}
    for match in _LONG_TOKEN.finditer(text):
        if extract_digits(match[0]) or match[0].startswith(KEY_PREFIXES):
            secret_spans.add(match.span())
    yield from (("secret", *bounds) for bounds in sorted(secret_spans))


def _find_numeric_spans(text: str) -> Iterator[Span]:
    """Yield each sequence of adjacent digit groups once per kind matching its digit count, plus IPv4 candidates."""
    recent_groups, end = deque(maxlen=_MAX_GROUPS), 0
    for group in _DIGIT_GROUP.finditer(text):
        if (
            group.start() - end > 2
            or text[end : group.start()] not in _GROUP_SEPARATORS
        ):
            recent_groups.clear()
        recent_groups.appendleft(group)
        end, n_digits = group.end(), 0
        for n_groups, first in enumerate(recent_groups, 1):
            n_digits += len(first[1])
            yield from (
                (kind, first.start(), end)
                for kind, counts in _DIGIT_COUNTS.items()
                if n_digits in counts
            )
            if n_groups == 4 and _IP.fullmatch(text[first.start(1) : end]):
                yield "ip", first.start(1), end
