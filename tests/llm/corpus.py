"""Small synthetic test corpora, with words generated from random letters."""

from __future__ import annotations

import io
import random
import re
import string
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key tie size range draw block shard digest identity fingerprint copy statistics verdict kept matches
    spans features values in_target taken target source_key a.b""".split()

_VOCABULARY = [
    "".join(random.Random(n).choices(string.ascii_lowercase, k=3 + n % 7))
    for n in range(5000)
]


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=n_words))


LONG_TEXT = generate_text(-1, 30_000)
EDGE_CASE_ROWS = [
    (-5, None, "odd"),
    (-4, "", None),
    (-3, " \t\n\r\x0b\x0c", "odd"),
    (-2, "Ünï\N{NO-BREAK SPACE}CODE 😀\x00 \x1c#*$%&|<>\nsame\nsame\nsame \n\n\n", ""),
    (-1, "x" * 100_000, "odd"),
    (2**40, LONG_TEXT, "odd"),
    (None, generate_text(-2, 60), None),
    (None, None, None),
    *[(2**41, generate_text(-3, 70), "odd")] * 2,
    (2**42, "la " * 200, "odd"),
]


def create_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from (id, text, optional source) rows, with extra columns to test name collisions."""
    docs = create_df(spark, "doc_id bigint, text string, source string", rows).coalesce(
        2
    )
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def count_column_shuffles(column: str, df: DataFrame) -> int:
    """Count the shuffles in the physical plan whose input includes the column."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan.getvalue()))


def in_order(rows: list) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
