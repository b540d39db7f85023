"""Reports on appointments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardloom.functions.dates import month_name, timestamp
from wardloom.operators.joins import lookup
from wardloom.operators.running import RunningSum, with_running_aggregates
from wardloom.plans.rewrites import read_appointment_partitions
from wardloom.schema import COMPLETED
from wardloom.sources.database import Snapshot, Source, load_snapshot
from wardloom.sources.layouts import (
    build_month_partition_filter,
    build_status_partition_filter,
)


def completed_per_doctor(tables: Snapshot) -> DataFrame:
    """Return ``doctor_id`` and ``completed_count`` for doctors with at least one completed appointment."""
    completed = read_appointment_partitions(
        tables, build_status_partition_filter(COMPLETED)
    ).filter(F.col("status") == COMPLETED)
    return completed.groupBy("doctor_id").agg(F.count("*").alias("completed_count"))


def appointment_details(spark: SparkSession, source: Source) -> DataFrame:
    """List appointments with patient and doctor names, excluding those with no matching patient or doctor."""
    tables = load_snapshot(spark, source)
    patients = tables["patients"].selectExpr(
        "patient_id", "first_name AS nombre_paciente", "last_name AS apellido_paciente"
    )
    doctors = tables["doctors"].selectExpr(
        "doctor_id", "first_name AS nombre_doctor", "last_name AS apellido_doctor"
    )
    return lookup(
        tables["appointments"], {"patient_id": patients, "doctor_id": doctors}
    ).selectExpr(
        "appointment_id",
        "nombre_paciente",
        "apellido_paciente",
        "date_time AS fecha_cita",
        "status AS estado",
        "nombre_doctor",
        "apellido_doctor",
    )


def busy_doctors(
    spark: SparkSession, source: Source, *, threshold: int = 1700
) -> DataFrame:
    """Find the doctors with more than ``threshold`` completed appointments, busiest first."""
    tables = load_snapshot(spark, source)
    above_threshold = completed_per_doctor(tables).filter(
        F.col("completed_count") > threshold
    )
    return (
        above_threshold.join(tables["doctors"], "doctor_id")
        .selectExpr(
            "first_name",
            "last_name",
            "license_number",
            "completed_count AS total_citas_completadas",
        )
        .orderBy(F.desc("total_citas_completadas"))
    )


def patient_visit_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each patient's appointments from newest to oldest, breaking ties by ascending id."""
    tables = load_snapshot(spark, source)
    numbered = with_running_aggregates(
        tables["appointments"].drop("doctor_id"),
        ["patient_id"],
        ["date_time", F.bitwise_not("appointment_id")],
        {"orden_cita": RunningSum(F.lit(1), backward=True)},
        joined_with=tables["patients"].select("patient_id", "first_name", "last_name"),
    )
    return numbered.selectExpr(
        "appointment_id",
        "first_name",
        "last_name",
        "date_time AS fecha_cita",
        "status",
        "orden_cita",
    )


def monthly_appointment_share(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = datetime(2023, 1, 1),
    end: datetime = datetime(2023, 12, 31),
    language: str = "en",
) -> DataFrame:
    """Count appointments per month between ``start`` and ``end``, with each month's percentage of the total.

    Both bounds are inclusive timestamps, so the default range excludes 31 December after 00:00. Ranges longer than a
    year aggregate the same calendar month across years.
    """
    appointments = read_appointment_partitions(
        load_snapshot(spark, source), build_month_partition_filter(start, end)
    )
    monthly_counts = (
        appointments.filter(
            F.col("date_time").between(timestamp(start), timestamp(end))
        )
        .groupBy(F.month("date_time").alias("numero_mes"))
        .agg(F.count("*").alias("total_citas"))
        .withColumn(
            "overall", F.sum("total_citas").over(Window.partitionBy())
        )  # Global window over at most 12 rows
    )
    # Use integer division for exact half-up rounding; decimal division would round twice.
    basis_points = F.expr("(20000 * total_citas + overall) DIV (2 * overall)")
    return monthly_counts.select(
        "numero_mes",
        month_name(F.col("numero_mes"), language).alias("mes"),
        "total_citas",
        (basis_points.cast("decimal(5,0)") / 100)
        .cast("decimal(5,2)")
        .alias("porcentaje_anual"),
    ).orderBy("numero_mes")
