"""Column expressions for monetary amounts. Values stay decimal throughout and are never converted to floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_literal(value: Decimal | str | float) -> Column:
    """Build a decimal literal from the string form of ``value``, so that ``1.15`` is exactly 115/100."""
    return F.lit(Decimal(str(value)))


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places, half away from zero."""
    return F.round(amount, 2)


def format_money(amount: Column) -> Column:
    """Print an amount of any size as ``$1,234,567.80``, with no lone zero before the point: ``$.50``."""
    formatted = F.regexp_replace(
        F.format_number(round_to_cents(amount), 2), r"^(-?)0\.", "$1."
    )
    return F.concat(F.lit("$"), formatted)
