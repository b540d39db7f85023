"""Jobs that process ``intake_requests``: one per request kind, and one for the whole queue.

Each run publishes its output atomically: the new patients, appointments and admissions, the rejected requests with
their reasons, and the log. Logged requests are never reprocessed, so jobs are idempotent and can be restarted or
rerun as requests arrive. A run with no new requests publishes nothing. Each job returns its entries from the log,
which records the resulting appointment ``status``, so building the result does not scan any large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.plans.intake import kinds
from wardloom.plans.intake.queue import plan_intake
from wardloom.plans.logs import INTAKE_LOG
from wardloom.sources.database import Change, Database, Folder, Snapshot, Source

_ADMISSION_COLUMNS = (
    "admission_id",
    "effective_at AS admission_date",
    "diagnosis",
    "patient_id",
    "room_id",
    "doctor_id",
)


def admit_from_appointments(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Atomically complete each requested appointment and admit its patient to intensive care.

    Outcomes: ``admitted``, ``unknown_appointment`` and ``no_room``.
    """
    log = _process_requests(kinds.FROM_APPOINTMENT, Database(spark, source, target))
    return log.selectExpr(
        "request_id",
        "requested_appointment_id AS appointment_id",
        "outcome",
        "status",
        *_ADMISSION_COLUMNS,
    )


def admit_with_fallback(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Register each new patient and admit them to their preferred room, or to a general room if it does not exist.

    Outcomes: ``preferred``, ``fallback``, ``invalid_patient``, ``duplicate_dni`` and ``unavailable``.
    """
    log = _process_requests(kinds.WITH_FALLBACK, Database(spark, source, target))
    return log.selectExpr(
        "request_id", "dni", "outcome", *_ADMISSION_COLUMNS, "room_type"
    )


def admit_by_natural_key(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Admit patients by identity document (``dni``) and room number, and return the rate from the same room lookup.

    Outcomes: ``admitted``, ``unknown_patient``, ``unknown_room`` and ``no_doctor``.
    """
    log = _process_requests(kinds.BY_NATURAL_KEY, Database(spark, source, target))
    return log.selectExpr("request_id", "outcome", *_ADMISSION_COLUMNS, "daily_rate")


def register_and_book(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Atomically register each new patient and book their first appointment.

    Outcomes: ``booked``, ``invalid_patient``, ``duplicate_dni``, ``missing_doctor`` and ``unknown_doctor``.
    """
    return _process_requests(
        kinds.REGISTER_AND_BOOK, Database(spark, source, target)
    ).selectExpr(
        "request_id",
        "dni",
        "outcome",
        "appointment_id",
        "effective_at AS date_time",
        "status",
        "patient_id",
        "doctor_id",
    )


def process_intake_queue(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Process requests of all kinds in id order, so that later requests see patients registered by earlier ones.

    Returns one row per request, showing whether it was accepted and how many rows it inserted into each table.
    """

    def plan(tables: Snapshot) -> Change | None:
        return plan_intake(tables, tables["intake_requests"], kinds.ALL_KINDS)

    log = Database(spark, source, target).apply("process_intake_queue", plan)[
        INTAKE_LOG
    ]
    return log.selectExpr(
        "request_id",
        "request_kind",
        "accepted",
        "int(registers) AS patients_added",
        "int(appointment_id IS NOT NULL) AS appointments_added",
        "int(admission_id IS NOT NULL) AS admissions_added",
    )


def _process_requests(kind: kinds.RequestKind, database: Database) -> DataFrame:
    kind_filter = F.col("request_kind") == kind.name

    def plan(tables: Snapshot) -> Change | None:
        return plan_intake(
            tables, tables["intake_requests"].filter(kind_filter), [kind]
        )

    return database.apply(kind.name, plan)[INTAKE_LOG].filter(kind_filter)
