"""Shared views of the admissions table, so that jobs define and bill stays consistently."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.functions.dates import timestamp, whole_days
from wardloom.operators.joins import lookup
from wardloom.schema import MONEY_TOTAL


def finished_stays(admissions: DataFrame) -> DataFrame:
    """Return stays that have both dates, with discharge at or after admission."""
    return admissions.filter("discharge_date >= admission_date")


def billed_stays(
    admissions: DataFrame,
    rooms: DataFrame,
    *extra_columns: str,
    doctors: DataFrame | None = None,
) -> DataFrame:
    """Return stays with both dates and a matching room, billed per full 24 hours at the room's current rate.

    The result includes the stay's ``extra_columns``, the room columns, ``billed_days`` and ``amount``. If ``doctors``
    is given, only stays with a matching doctor are returned, along with the doctor's ``department_id``.
    """
    dimensions = {"room_id": rooms}
    if doctors is not None:
        dimensions = {
            "doctor_id": doctors.select("doctor_id", "department_id"),
            **dimensions,
        }
    billed_days = whole_days(F.col("admission_date"), F.col("discharge_date"))
    discharged_df = admissions.filter(
        "admission_date IS NOT NULL AND discharge_date IS NOT NULL"
    )
    stays_df = lookup(
        discharged_df.select(
            *extra_columns, *dimensions, billed_days.alias("billed_days")
        ),
        dimensions,
    )
    return stays_df.withColumn("amount", F.expr("billed_days * daily_rate"))


def billing_totals() -> list[Column]:
    """Return the ``stay_count``, ``billed_days`` and ``revenue`` aggregates for ``billed_stays``."""
    return [
        F.count("*").alias("stay_count"),
        F.sum("billed_days").alias("billed_days"),
        F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
    ]


def stay_intervals(
    admissions: DataFrame,
    *extra_columns: Column | str,
    open_until: datetime | None = None,
) -> DataFrame:
    """Project stays that have an admission date to the ``id``, ``start`` and ``end`` used by interval operators.

    An open stay ends at ``open_until``, or has a null end if that is not given.
    """
    end = (
        F.col("discharge_date")
        if open_until is None
        else F.coalesce("discharge_date", timestamp(open_until))
    )
    return admissions.filter("admission_date IS NOT NULL").select(
        *extra_columns,
        F.col("admission_id").alias("id"),
        F.col("admission_date").alias("start"),
        end.alias("end"),
    )
