"""Generate labelled PII training data by injecting synthetic PII and hard negatives into unlabelled corpus text.

All values are randomly generated from templates; none come from real people.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wardloom.llm.pii.patterns import Span, extract_digits, passes_luhn
from wardloom.llm.rows import sampling_key
from wardloom.llm.text import to_valid_utf8

# Template placeholders: {d4} expands to four digits, {a3-8} to three to eight lowercase letters, and so on.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "a": string.ascii_lowercase,
    "x": "0123456789abcdef",
    "K": string.ascii_uppercase + "234567",
    "w": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%*",
}
_PLACEHOLDER = re.compile(r"\{(\w)(\d+)(?:-(\d+))?\}")

# Context keywords for each PII kind.
_CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write correo courriel",
    "ip": "ip ipv6 host client address from",
    "card": "card visa mastercard amex payment tarjeta carte karte",
    "phone": "phone tel telephone call mobile cell fax teléfono téléphone telefon",
    "ssn": "ssn social security taxpayer",
    "secret": "password passwd pwd passphrase secret token key apikey bearer contraseña passwort",
}
# Templates for values that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "{a3-9}@{a4-9}.{a2-3}",
        "{a3-8}.{d2}@{a4}{d1}.{a7}.{a3}",
        "{a2-4}é{a2-5}@{a4-9}.{a2}",
        "{a3-9} @ {a4-9}.{a3}",
        "{a3-9} [at] {a4-9} [dot] {a3}",
        "{a3-6}.{a3-7}(at){a4-9}.{a2}",
        "{a3-9}{d2}[at]{a4-9}[dot]{a3}",
    ),
    "ip": (
        "1{d2}.{d2}.1{d2}.{d1-2}",
        "2{x3}:{x3-4}:{x1-4}:{x1-4}:{x4}:{x2-4}:{x4}:{x1-4}",
        "2{x3}:{x3-4}::{x1-4}:{x4}",
    ),
    "card": (
        "4{d15}",
        "5{d15}",
        "4{d3} {d4} {d4} {d4}",
        "5{d3}-{d4}-{d4}-{d4}",
        "37{d2} {d6} {d5}",
        "34{d13}",
    ),
    "phone": (
        "+1 ({n1}{d2}) {n1}{d2}-{d4}",
        "+{n1}{d1} {d2-3} {d3-4} {d4}",
        "+{n1}{d10}",
        "+33 {n1} {d2} {d2} {d2} {d2}",
        "({n1}{d2}) {n1}{d2}-{d4}",
        "{n1}{d2}-{n1}{d2}-{d4}",
        "{n1}{d2}.{n1}{d2}.{d4}",
        "0{n1} {d2} {d2} {d2} {d2}",
        "0{n1}{d1} {d4} {d4}",
        "0{d3-4} {d6-7}",
    ),
    "ssn": ("{d3}-{d2}-{d4}",),
    "secret": (
        "AKIA{K16}",
        "ASIA{K16}",
        "AIza{w35}",
        "ghp_{w36}",
        "sk_live_{w24}",
        "xoxb-{w12}-{w24}",
    ),
}
# Templates for values that are PII only when next to a context keyword.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "phone": ("{n1}{d8-9}", "{n1}{d2}-{d4}", "{n1}{d2} {d3} {d3-4}"),
    "ssn": ("{d9}", "{d3} {d2} {d4}"),
    "secret": (
        "{x16-24}",
        "{x32}",
        "{x40}",
        "{x64}",
        "{w16-40}",
        "{p8-16}",
        "{a5-9}{d1-4}",
    ),
}
# Templates for non-PII values that resemble PII, keyed by their context keywords.
_HARD_NEGATIVE_TEMPLATES = {
    "on since": (
        "20{d2}-0{n1}-1{d1}",
        "1{d1}.0{n1}.19{d2}",
        "19{d2}-20{d2}",
        "20{d2}-0{n1}-2{d1} 1{d1}:3{d1}:0{d1}",
    ),
    "at until": ("1{d1}:2{d1}:4{d1}", "{n1}:0{d1}:5{d1}"),
    "order invoice tracking serial id": (
        "{d7-12}",
        "{d9}",
        "1{d12-18}",
        "{d3}-{d7}-{d7}",
        "{d4}-{d5-6}",
        "{K3}{d13}",
    ),
    "order tracking serial": (
        "{n1}{d15}",
        "4{d15}",
        "5{d3} {d4} {d4} {d4}",
        "4{d3}-{d4}-{d4}-{d4}",
    ),
    "isbn": ("978-{d1}-{d3}-{d5}-{d1}", "978{d10}", "{d1}-{d3}-{d5}-{d1}"),
    "version build": (
        "{d1-2}.{d1}.{n1}{d3}.{d2-3}",
        "{a4-8}@{d1}.{d1-2}.{d1}",
        "{a4-9}-{a4-9}-{d1}-{a3}{d2}_{d2}",
    ),
    "total population": (
        "{n1} {d3} {d3}",
        "{n1}{d1}.{d3}.{d3}",
        "{d1-3}.{d6-12}",
        "{d5-7}.{d2}",
        "1{d9}",
    ),
    "scores years": (
        "{n1}{d1} {d2} {d2} {d2} {d1-2} {d1-3}",
        "19{d2} 19{d2} 20{d2} 20{d2}",
        "{d1} {d1-3} {d2-4} {d1-2}",
    ),
    "commit sha checksum": ("{x40}", "{x32}", "{x64}", "{x8}-{x4}-{x4}-{x4}-{x12}"),
    "color name note type status": (
        "{a6-12}",
        "{a4-8}_{a4-8}",
        "{d3-4}px{a1-2}",
        "https://{a5-9}.{a3}/{a3-9}/{d1-4}",
    ),
}
_PREFIX_TEMPLATES = ("{} ", "{}: ", "{}=", '{} = "', "{} is ")
_SUFFIX_TEMPLATES = (" ({})", " is the {}", " was her {}")
_SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"


def generate_synthetic_examples(
    docs: DataFrame, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate about ``count`` rows of ``text`` and ground-truth ``spans`` from a uniform sample of ``docs``.

    Sampled documents supply the filler text, so null or empty texts produce values without filler. Duplicate rows
    produce duplicate examples, and empty input produces empty output.
    """
    n_docs = max(docs.count(), 1)
    per_doc = -(-count // n_docs)
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))
    is_sampled = F.pmod("draw", F.lit(n_docs * per_doc)) < count
    sampled_docs = docs.select(
        sampling_key(seed).alias("draw"), to_valid_utf8().alias("text")
    ).where(is_sampled)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = []
            for key, text in zip(batch["draw"].to_pylist(), batch["text"].to_pylist()):
                words, rng = [
                    word for word in (text or "").split() if _is_safe_filler_word(word)
                ], random.Random(key)
                examples += [
                    dict(zip(schema.names, _generate_example(words, rng)))
                    for _ in range(per_doc)
                ]
            yield pa.RecordBatch.from_pylist(examples, schema)

    return sampled_docs.mapInArrow(generate_batches, _SCHEMA)


def _generate_example(words: list[str], rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = _sample_filler_text(words, rng), []
    for _ in range(3):
        kind, keyword, value = _generate_value(rng)
        if (
            words and rng.random() < 0.15
        ):  # Context keywords are often followed by ordinary text
            kind, keyword, value = (
                None,
                rng.choice(_CONTEXT_KEYWORDS["secret"].split()),
                rng.choice(words),
            )
        elif (
            words and not keyword and rng.random() < 0.3
        ):  # Make the model rely on the keyword, not its template
            keyword = rng.choice(words)
        prefix, suffix = (
            (rng.choice(_PREFIX_TEMPLATES), "")
            if rng.random() < 0.75
            else ("", rng.choice(_SUFFIX_TEMPLATES))
        )
        prefix, suffix = (
            template.format(keyword) if keyword else "" for template in (prefix, suffix)
        )
        text += prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + suffix + '"' * prefix.endswith('"')
        text += rng.choice([" ", " ", " ", ". ", ", ", "\n"]) + _sample_filler_text(
            words, rng
        )
    return text.rstrip(), spans


def _sample_filler_text(words: list[str], rng: random.Random) -> str:
    start = rng.randrange(len(words) + 1)
    return "".join(f"{word} " for word in words[start : start + rng.randrange(8)])


def _is_safe_filler_word(word: str) -> bool:
    """Return whether a word is short and alphabetic, so using it as filler cannot introduce unlabelled PII."""
    return len(word) < 16 and word.rstrip(".,;!?").isalpha()


def _generate_value(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random PII kind (None for a hard negative), a context keyword (possibly empty) and a value."""
    templates = rng.choices(
        [
            _UNAMBIGUOUS_TEMPLATES,
            _CONTEXT_DEPENDENT_TEMPLATES,
            _HARD_NEGATIVE_TEMPLATES,
        ],
        [4, 2, 5],
    )[0]
    category = rng.choice(list(templates))
    kind = None if templates is _HARD_NEGATIVE_TEMPLATES else category

    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    value = _PLACEHOLDER.sub(expand_placeholder, rng.choice(templates[category]))
    # Set the last digit so that card numbers pass the Luhn check and 16-digit hard negatives fail it.
    if kind == "card" or (
        kind is None and len(extract_digits(value)) == 16 and value[-1].isdigit()
    ):
        candidates = (value[:-1] + check_digit for check_digit in string.digits)
        value = next(
            number
            for number in candidates
            if passes_luhn(extract_digits(number)) == (kind == "card")
        )
    include_keyword = templates is _CONTEXT_DEPENDENT_TEMPLATES or rng.random() < 0.5
    keyword = rng.choice((_CONTEXT_KEYWORDS[kind] if kind else category).split())
    return kind, keyword if include_keyword else "", value
