"""Temporal analysis of each patient's appointments and stays.

The data is heavily skewed towards the placeholder patient for unidentified walk-ins, so every job here uses a
sweep-line operator from ``wardloom.operators.temporal`` instead of a pairwise join of each patient's rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import hours, whole_days
from wardloom.operators.temporal import (
    asof_join,
    count_covering_intervals,
    with_chain_start,
)
from wardloom.plans.stays import finished_stays, stay_intervals
from wardloom.schema import COMPLETED, DEFAULT_AS_OF
from wardloom.sources.database import Source, load_snapshot


def last_visit_before_admission(spark: SparkSession, source: Source) -> DataFrame:
    """Join each admission to its patient's latest completed appointment at or before it; ties go to the lower id."""
    tables = load_snapshot(spark, source)
    visits = (
        tables["appointments"]
        .filter(F.col("status") == COMPLETED)
        .selectExpr(
            "patient_id",
            "appointment_id",
            "date_time AS visit_time",
            "doctor_id AS visit_doctor_id",
        )
    )
    joined = asof_join(
        tables["admissions"].select(
            "admission_id", "patient_id", "doctor_id", "admission_date"
        ),
        visits,
        "patient_id",
        row_id="admission_id",
        row_time="admission_date",
        history_time="visit_time",
        preference=F.bitwise_not("appointment_id"),
        values=["appointment_id", "visit_time", "visit_doctor_id"],
    )
    return joined.selectExpr(
        "admission_id",
        "patient_id",
        "appointment_id",
        "visit_time",
        "visit_doctor_id = doctor_id AS same_doctor",
    )


def readmissions_30_days(
    spark: SparkSession, source: Source, *, within_days: int = 30
) -> DataFrame:
    """For each discharge, find the patient's next admission and flag readmissions within ``within_days``.

    The next admission must start strictly after the discharge, so overlapping stays and transfers do not count.
    """
    admissions = load_snapshot(spark, source)["admissions"]
    joined = asof_join(
        finished_stays(admissions).select(
            "admission_id", "patient_id", "discharge_date"
        ),
        admissions.selectExpr(
            "patient_id",
            "admission_id AS next_admission_id",
            "admission_date AS next_start",
        ),
        "patient_id",
        row_id="admission_id",
        row_time="discharge_date",
        history_time="next_start",
        preference=F.bitwise_not("next_admission_id"),
        values=["next_admission_id", "next_start"],
        forward=True,
        strict=True,
    )
    discharge = F.col("discharge_date")
    next_start = F.col("next_start")
    return joined.select(
        "admission_id",
        "patient_id",
        "next_admission_id",
        whole_days(discharge, next_start).alias("days_to_next"),
        F.coalesce(
            next_start - discharge <= hours(24 * within_days), F.lit(False)
        ).alias("readmitted"),
    )


def appointments_during_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Find appointments that occur while the patient is admitted, with the number of stays covering each."""
    tables = load_snapshot(spark, source)
    with_stay_counts = count_covering_intervals(
        tables["appointments"].select(
            "appointment_id", "patient_id", "date_time", "status"
        ),
        stay_intervals(tables["admissions"], "patient_id").filter(
            "end IS NULL OR end > start"
        ),
        "patient_id",
        point_id="appointment_id",
        point_time="date_time",
        name="stay_count",
    )
    return with_stay_counts.filter("stay_count > 0")


def care_episodes(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into episodes; open stays end at ``as_of``."""
    admissions = load_snapshot(spark, source)["admissions"]
    is_open = F.col("discharge_date").isNull().alias("is_open")
    stays = stay_intervals(admissions, "patient_id", is_open, open_until=as_of).filter(
        "end >= start"
    )
    return (
        with_chain_start(stays, "patient_id", "episode_start")
        .groupBy("patient_id", "episode_start")
        .agg(
            F.max("end").alias("episode_end"),
            F.count("*").alias("stay_count"),
            F.bool_or("is_open").alias("is_open"),
        )
    )
