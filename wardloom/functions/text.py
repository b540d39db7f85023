"""Column expressions for names, email addresses and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return F.concat(first, F.lit(" "), last)


def email_domain(email: Column) -> Column:
    """Return the substring after the first ``@``, or null if there is no ``@``."""
    at_position = F.instr(email, "@")
    return F.when(at_position > 0, F.substr(email, at_position + 1))


def folded(text: Column) -> Column:
    """Trim spaces and lowercase the text, preserving accents and Unicode normalization form."""
    return F.lower(F.trim(text))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters and combining marks, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)
