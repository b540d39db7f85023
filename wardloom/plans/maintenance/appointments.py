"""Jobs that cancel, delete, audit and archive appointments."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import timestamp
from wardloom.functions.text import full_name
from wardloom.operators.changes import (
    conform_to_schema,
    delete,
    delete_matching,
    fill_defaults,
    update_matching,
    with_sequential_ids,
)
from wardloom.operators.joins import lookup
from wardloom.operators.sizes import materialize_if_large
from wardloom.operators.validation import (
    IntegrityError,
    split_valid_and_rejected,
    with_rejection_reason,
)
from wardloom.plans.rewrites import (
    read_appointment_partitions,
    apply_stored_layout,
    rewrite_appointments,
)
from wardloom.schema import (
    APPOINTMENTS,
    APPOINTMENTS_ARCHIVE,
    CANCELLATION_AUDIT,
    CANCELLED,
    COMPLETED,
    DEFAULT_AS_OF,
    INTENSIVE_CARE,
    SCHEDULED,
    TIMESTAMP,
)
from wardloom.sources.database import (
    FIRST_RUN,
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
)
from wardloom.sources.layouts import (
    build_month_partition_filter,
    build_status_partition_filter,
)


def cancel_building_appointments(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    location: str = "Edificio C",
    run_id: str | None = None,
) -> DataFrame:
    """Cancel the scheduled appointments of all doctors at ``location``. Returns the appointments table."""

    def plan(snapshot: Snapshot) -> Change:
        return _cancel_scheduled(snapshot, _doctors_at(snapshot, location))

    return Database(spark, source, target).apply(
        "cancel_building_appointments", plan, run_id
    )["appointments"]


def cancel_for_icu_patients(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 1,
    run_id: str | None = None,
) -> DataFrame:
    """Cancel the scheduled appointments of patients recently admitted to the ICU. Returns the appointments table.

    The lookback window covers admissions after midnight ``months`` calendar months before ``as_of``, including those
    of patients who have since been discharged.
    """

    def plan(snapshot: Snapshot) -> Change:
        cutoff = F.add_months(timestamp(as_of), -months).cast(TIMESTAMP)
        recent_admissions = (
            snapshot["admissions"]
            .filter(F.col("admission_date") > cutoff)
            .select("room_id", "patient_id")
        )
        icu_rooms = (
            snapshot["rooms"]
            .filter(F.col("room_type") == INTENSIVE_CARE)
            .select("room_id")
        )
        patient_ids = lookup(
            recent_admissions, {"room_id": icu_rooms}, "left_semi"
        ).select("patient_id")
        return _cancel_scheduled(snapshot, patient_ids)

    return Database(spark, source, target).apply(
        "cancel_for_icu_patients", plan, run_id
    )["appointments"]


def purge_building_cancellations(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    location: str = "Edificio D",
    run_id: str | None = None,
) -> DataFrame:
    """Delete the cancelled appointments of all doctors at ``location``. Returns the appointments table."""

    def plan(snapshot: Snapshot) -> Change:
        doctor_ids = materialize_if_large(_doctors_at(snapshot, location))
        is_cancelled = F.col("status") == CANCELLED
        purge = partial(delete_matching, keys=doctor_ids, where=is_cancelled)
        return rewrite_appointments(
            snapshot,
            build_status_partition_filter(CANCELLED),
            is_cancelled,
            doctor_ids,
            purge,
        )

    return Database(spark, source, target).apply(
        "purge_building_cancellations", plan, run_id
    )["appointments"]


def _doctors_at(snapshot: Snapshot, location: str) -> DataFrame:
    departments = (
        snapshot["departments"]
        .filter(F.col("location") == location)
        .select("department_id")
    )
    doctors = snapshot["doctors"].select("doctor_id", "department_id")
    return lookup(doctors, {"department_id": departments}, "left_semi").select(
        "doctor_id"
    )


def _cancel_scheduled(snapshot: Snapshot, keys: DataFrame) -> Change:
    is_scheduled = F.col("status") == SCHEDULED
    updates = {"status": F.lit(CANCELLED)}
    keys = materialize_if_large(keys.distinct())
    cancel = partial(update_matching, keys=keys, where=is_scheduled, values=updates)
    return rewrite_appointments(
        snapshot, build_status_partition_filter(SCHEDULED), is_scheduled, keys, cancel
    )


def remove_repeated_bookings(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Deduplicate appointments on all non-key columns, keeping the lowest id.

    Returns the remaining appointments, with the number of duplicates dropped for each in ``copies_removed``.
    """

    def plan(snapshot: Snapshot) -> Change:
        deduplicated_df = (
            snapshot["appointments"]
            .groupBy(*APPOINTMENTS.value_columns)
            .agg(
                F.min("appointment_id").alias("appointment_id"),
                (F.count("*") - 1).alias("copies_removed"),
            )
            .select(*APPOINTMENTS.columns, "copies_removed")
        )
        return Change(
            replace={
                "appointments": apply_stored_layout(
                    snapshot, APPOINTMENTS, deduplicated_df
                )
            }
        )

    return (
        Database(spark, source, target)
        .apply("remove_repeated_bookings", plan, run_id)
        .annotated("appointments")
    )


def audit_cancelled_appointments(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    before: datetime = datetime(2023, 6, 1),
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str = FIRST_RUN,
) -> DataFrame:
    """Append cancelled appointments earlier than ``before`` to the audit table. Returns the audit table.

    Each row includes the patient's and doctor's full names. Names that exceed the column length are never truncated;
    those rows are written to ``rejected_audit_rows``.
    """

    def plan(snapshot: Snapshot) -> Change:
        name_expr = full_name(F.col("first_name"), F.col("last_name"))
        name_lookups = {
            "patient_id": snapshot["patients"].select(
                "patient_id", name_expr.alias("patient_full_name")
            ),
            "doctor_id": snapshot["doctors"].select(
                "doctor_id", name_expr.alias("doctor_full_name")
            ),
        }
        partition_filter, row_filter = _filters_before(before, CANCELLED)
        cancelled_df = read_appointment_partitions(snapshot, partition_filter).filter(
            row_filter
        )
        audit_df = lookup(cancelled_df, name_lookups).selectExpr(
            "appointment_id AS original_appt_id",
            "patient_full_name",
            "doctor_full_name",
            "date_time AS scheduled_date",
        )
        audit = CANCELLATION_AUDIT
        numbered_df = with_sequential_ids(
            with_rejection_reason(audit_df, audit),
            snapshot[audit.name],
            audit,
            ["original_appt_id"],
            F.col("reason").isNull(),
        )
        valid_df, rejected_df = split_valid_and_rejected(
            fill_defaults(numbered_df, audit, timestamp(as_of))
        )
        return Change(
            append={
                audit.name: conform_to_schema(valid_df, audit),
                "rejected_audit_rows": rejected_df.drop(audit.key),
            }
        )

    return Database(spark, source, target).apply(
        "audit_cancelled_appointments", plan, run_id
    )[CANCELLATION_AUDIT.name]


def archive_appointments(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    before: datetime = datetime(2023, 4, 1),
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Move completed and cancelled appointments earlier than ``before`` to the archive, preserving their ids.

    Returns the union of live and archived rows, labelled by ``stored_in``. Raises ``IntegrityError`` without moving
    any rows if one of the ids already exists in the archive.
    """

    def plan(snapshot: Snapshot) -> Change:
        archive, (partition_filter, row_filter) = APPOINTMENTS_ARCHIVE, _filters_before(
            before, COMPLETED, CANCELLED
        )
        to_archive_df = fill_defaults(
            read_appointment_partitions(snapshot, partition_filter).filter(row_filter),
            archive,
            timestamp(as_of),
        )
        conflict = to_archive_df.join(
            snapshot[archive.name], archive.key, "left_semi"
        ).first()
        if conflict:
            raise IntegrityError(
                f"appointment {conflict.appointment_id} is already in {archive.name}"
            )
        deletion = rewrite_appointments(
            snapshot,
            partition_filter,
            row_filter,
            None,
            lambda df: delete(df, row_filter),
        )
        return deletion | Change(
            append={archive.name: conform_to_schema(to_archive_df, archive)}
        )

    after = Database(spark, source, target).apply("archive_appointments", plan, run_id)
    archived_df = after[APPOINTMENTS_ARCHIVE.name].withColumn(
        "stored_in", F.lit("archive")
    )
    return (
        after["appointments"]
        .withColumn("stored_in", F.lit("live"))
        .unionByName(archived_df, allowMissingColumns=True)
    )


def _filters_before(cutoff: datetime, *statuses: str) -> tuple[Column, Column]:
    """Return the partition filter and row filter for appointments before ``cutoff`` with one of ``statuses``."""
    partition_filter = build_month_partition_filter(
        None, cutoff - timedelta.resolution
    ) & build_status_partition_filter(*statuses)
    return partition_filter, (F.col("date_time") < timestamp(cutoff)) & F.col(
        "status"
    ).isin(*statuses)
