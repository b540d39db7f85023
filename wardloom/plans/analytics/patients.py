"""Patient summaries and care history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import whole_days
from wardloom.operators.joins import lookup
from wardloom.operators.sets import difference, intersection
from wardloom.schema import CANCELLED, COMPLETED, MONEY_TOTAL
from wardloom.sources.database import Snapshot, Source, load_snapshot


def patient_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each patient's appointments, latest completed visit, stays and billed amount in one row."""
    tables = load_snapshot(spark, source)
    # Invert the id so that max() breaks timestamp ties by the lowest id.
    visit = F.struct("date_time", F.bitwise_not("appointment_id"), "doctor_id")
    appointment_stats = (
        tables["appointments"]
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("appointment_count"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled_count"),
            F.max(F.when(F.col("status") == COMPLETED, visit)).alias("latest"),
        )
    )
    admissions = tables["admissions"].select(
        "patient_id", "room_id", "admission_date", "discharge_date"
    )
    stay_stats = (
        lookup(
            admissions,
            {"room_id": tables["rooms"].select("room_id", "daily_rate")},
            "left",
        )
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("admission_count"),
            F.count_if(F.col("discharge_date").isNull()).alias("open_stay_count"),
            F.sum(
                whole_days(F.col("admission_date"), F.col("discharge_date"))
                * F.col("daily_rate")
            ).alias("billed"),
        )
    )
    return (
        tables["patients"]
        .join(appointment_stats, "patient_id", "left")
        .join(stay_stats, "patient_id", "left")
        .select(
            "patient_id",
            F.zeroifnull("appointment_count").alias("appointment_count"),
            F.zeroifnull("cancelled_count").alias("cancelled_count"),
            F.col("latest.date_time").alias("last_visit"),
            F.col("latest.doctor_id").alias("last_doctor_id"),
            F.zeroifnull("admission_count").alias("admission_count"),
            F.zeroifnull("open_stay_count").alias("open_stay_count"),
            F.zeroifnull("billed").cast(MONEY_TOTAL).alias("billed"),
        )
    )


def with_activity_counts(patients: DataFrame, tables: Snapshot) -> DataFrame:
    """Add each patient's ``appointment_count`` and ``admission_count``, defaulting to 0."""
    count_columns = {
        "appointments": "appointment_count",
        "admissions": "admission_count",
    }
    for table, column in count_columns.items():
        counts = tables[table].groupBy("patient_id").agg(F.count("*").alias(column))
        patients = patients.join(counts, "patient_id", "left").withColumn(
            column, F.zeroifnull(column)
        )
    return patients


def shared_person_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find the full names that occur among both doctors and patients."""
    tables = load_snapshot(spark, source)
    name_columns = ["first_name", "last_name"]
    return intersection(
        tables["doctors"].select(name_columns), tables["patients"].select(name_columns)
    )


def outpatient_only_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find the patient-doctor pairs that have an appointment but no admission."""
    tables = load_snapshot(spark, source)
    key_columns = ["patient_id", "doctor_id"]
    return difference(
        tables["appointments"].select(key_columns),
        tables["admissions"].select(key_columns),
    )
