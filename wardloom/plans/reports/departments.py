"""Reports on departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardloom.functions.money import format_money
from wardloom.plans.reports.appointments import completed_per_doctor
from wardloom.plans.stays import billed_stays
from wardloom.sources.database import Source, load_snapshot


def department_performance(
    spark: SparkSession, source: Source, *, top: int = 15
) -> DataFrame:
    """Rank the ``top`` departments by revenue from stays, with their completed appointment counts.

    Each stay is attributed to the admitting doctor's department. Departments with no billed stays rank last,
    after those with zero revenue. Ties are broken by ascending id.
    """
    tables = load_snapshot(spark, source)
    # Pre-aggregate each fact table to one row per doctor before combining them to avoid join fan-out.
    revenue = (
        billed_stays(tables["admissions"], tables["rooms"], "doctor_id")
        .groupBy("doctor_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    totals = (
        completed_per_doctor(tables)
        .unionByName(revenue, allowMissingColumns=True)
        .join(tables["doctors"], "doctor_id")
        .groupBy("department_id")
        .agg(
            F.sum("completed_count").alias("completed_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    sort_keys = [F.desc_nulls_last("revenue"), "department_id"]
    top_departments = (
        tables["departments"]
        .join(totals, "department_id", "left")
        .orderBy(*sort_keys)
        .limit(top)
    )
    return top_departments.select(
        F.row_number()
        .over(Window.orderBy(*sort_keys))
        .alias("sort_position"),  # Global window, at most ``top`` rows
        F.col("name").alias("departamento"),
        F.col("location").alias("ubicacion"),
        F.coalesce("completed_count", F.lit(0)).alias("citas_atendidas"),
        format_money(F.coalesce("revenue", F.lit(0))).alias("facturacion_estancias"),
    )


def active_departments(spark: SparkSession, source: Source) -> DataFrame:
    """List active departments. A null ``is_active`` flag is treated as inactive."""
    return load_snapshot(spark, source)["departments"].filter("is_active")
