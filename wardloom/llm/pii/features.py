"""Tree model features for a candidate PII span, based on its format and surrounding characters."""

from __future__ import annotations

import ipaddress
import re

from wardloom.llm.pii.patterns import (
    KEY_PREFIXES,
    PII_KINDS,
    Span,
    is_ipv4,
    passes_luhn,
)

_DIGITS = re.compile("[0-9]+")
_HEX = re.compile("[0-9A-Fa-f]+")
_MARKS = " -.:()_/@["


def features(text: str, span: Span) -> list[float]:
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - 2, 0) : start]
    after = text[end : end + 2]
    digit_groups = _DIGITS.findall(value) or [""]
    group_lengths = [len(group) for group in digit_groups]
    digits = "".join(digit_groups)
    return [
        *(kind == pii_kind for pii_kind in PII_KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        len(digit_groups),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[:1] or -1),
        kind == "card" and passes_luhn(digits),
        kind == "ip" and not (is_ipv4(value) or _is_ipv6(value)),
        value.startswith("+"),
        value.startswith(KEY_PREFIXES),
        value[-1].isalpha(),
        value.isalpha() and value[1:].islower(),
        value.islower(),
        value.isupper(),
        bool(_HEX.fullmatch(value)),
        len(set(value)) / len(value),
        value.count("(") == value.count(")"),
        *(value.count(separator) for separator in _MARKS),
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:2])),
    ]


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _character_class(character: str) -> int:
    if not character or character.isspace():
        return 0
    return (
        1
        if character.isalpha()
        else 4 if character.isdigit() else 3 if character in "+-.()" else 2
    )
