"""Date arithmetic on timezone-naive timestamps.

Stored timestamps have no time zone, so every day has 24 hours. Several built-ins (``date_trunc``, ``timestamp_diff``,
``date_format``, ``lit(datetime)``) convert through the session time zone, which shifts results at daylight saving
transitions. The expressions here avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = {
    "en": "January February March April May June July August September October November December".split(),
    "es": "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre".split(),
}


def timestamp(value: datetime | date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    if getattr(value, "tzinfo", None):
        raise ValueError(
            f"stored times have no zone, so {value} cannot be compared with them"
        )
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def hours(count: int) -> Column:
    return F.expr(f"INTERVAL {int(count)} HOURS")


def whole_days(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``, truncating toward zero (23:00 to 01:00 is 0)."""
    return F.extract(F.lit("DAY"), end - start)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def completed_years(start: Column, end: Column) -> Column:
    """Count full years from ``start`` to ``end``. The result is negative if ``end`` is earlier.

    In non-leap years, the anniversary of 29 February falls on 1 March.
    """

    def to_yyyymmdd(date_col: Column) -> Column:
        return (
            F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
        )

    return ((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10_000).cast("int")


def month_start(time: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(time.cast("date"), "month")


def hour_start(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz") + hours(1) * F.hour(time)


def first_midnight_from(time: Column) -> Column:
    """Return the date of the first midnight at or after ``time``."""
    return F.date_add((time - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def month_name(month: Column, language: str = "en") -> Column:
    """Return the full name of ``month`` (1 to 12) in one of the ``MONTH_NAMES`` languages."""
    return F.element_at(F.lit(MONTH_NAMES[language]), month)
