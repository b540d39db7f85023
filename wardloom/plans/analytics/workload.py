"""Appointment workload by doctor and department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardloom.functions.dates import month_start
from wardloom.operators.joins import lookup
from wardloom.operators.sizes import materialize_if_large
from wardloom.plans.reports.appointments import completed_per_doctor
from wardloom.schema import CANCELLED, COMPLETED, SCHEDULED
from wardloom.sources.database import Source, load_snapshot


def rank_doctors_in_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each department's doctors by completed appointments; ties share a rank and leave a gap (1, 1, 3).

    Ranks are computed over a department's distinct counts rather than its doctors. A department with n appointments
    has at most about sqrt(2n) distinct counts, so window partitions stay small even for very large departments.
    """
    tables = load_snapshot(spark, source)
    doctors = materialize_if_large(
        tables["doctors"]
        .select("doctor_id", "department_id")
        .join(completed_per_doctor(tables), "doctor_id", "left")
        .fillna({"completed_count": 0})
    )
    higher_counts_window = (
        Window.partitionBy("department_id")
        .orderBy(F.desc("completed_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_key = ("department_id", "completed_count")
    rank = F.coalesce(F.sum("count").over(higher_counts_window), F.lit(0)) + 1
    ranks = (
        doctors.groupBy(*rank_key).count().select(*rank_key, rank.alias("doctor_rank"))
    )
    return lookup(doctors, {rank_key: ranks}).select(
        "doctor_id", *rank_key, "doctor_rank"
    )


def doctor_monthly_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count each doctor's monthly appointments by status, with the month-over-month change and a running total.

    A month without appointments has no row and is treated as 0 when computing the next month's change.
    """
    status = F.col("status")
    monthly_counts = (
        load_snapshot(spark, source)["appointments"]
        .groupBy("doctor_id", month_start(F.col("date_time")).alias("month_start"))
        .agg(
            F.count_if(status == SCHEDULED).alias("scheduled_count"),
            F.count_if(status == COMPLETED).alias("completed_count"),
            F.count_if(status == CANCELLED).alias("cancelled_count"),
            F.count_if(
                status.isNull() | ~status.isin(SCHEDULED, COMPLETED, CANCELLED)
            ).alias("other_count"),
            F.count("*").alias("total_count"),
        )
    )
    window = Window.partitionBy("doctor_id").orderBy("month_start")  # one row per month
    is_consecutive_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    prev_count = F.when(
        is_consecutive_month, F.lag("total_count").over(window)
    ).otherwise(0)
    return monthly_counts.withColumns(
        {
            "change_from_previous": F.col("total_count") - prev_count,
            "running_total": F.sum("total_count").over(window),
        }
    )


def doctor_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find the times at which a doctor has non-cancelled appointments with more than one patient."""
    return (
        load_snapshot(spark, source)["appointments"]
        .filter(~F.col("status").eqNullSafe(CANCELLED))
        .groupBy("doctor_id", "date_time")
        .agg(
            F.count("*").alias("appointment_count"),
            F.count_distinct("patient_id").alias("patient_count"),
            F.min("appointment_id").alias("first_appointment_id"),
        )
        .filter("patient_count > 1")
    )


def approx_distinct_patients(
    spark: SparkSession, source: Source, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct patients each department books, per month and overall (period ``all``).

    One pass builds a HyperLogLog sketch of ``2 ** sketch_bits`` registers per department and month; the default
    has a standard error of 0.8%. Only sketches are shuffled, and monthly sketches are merged for the overall estimate.
    """
    tables = load_snapshot(spark, source)
    appointments = tables["appointments"].select("doctor_id", "patient_id", "date_time")
    monthly_sketches = (
        lookup(
            appointments,
            {"doctor_id": tables["doctors"].select("doctor_id", "department_id")},
        )
        .groupBy("department_id", month_start(F.col("date_time")).alias("month"))
        .agg(
            F.count("*").alias("appointments"),
            F.hll_sketch_agg("patient_id", sketch_bits).alias("patients"),
        )
    )
    period = F.explode(
        F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    )
    return (
        monthly_sketches.withColumn("period", period)
        .groupBy("department_id", "period")
        .agg(
            F.sum("appointments").alias("appointment_count"),
            F.hll_union_agg("patients").alias("patients"),
        )
        # Union the sketch with itself so that the estimate depends only on its registers, not on insertion order.
        .withColumn(
            "patient_estimate",
            F.hll_sketch_estimate(F.hll_union("patients", "patients")),
        )
        .drop("patients")
    )
