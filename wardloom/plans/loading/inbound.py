"""Ingestion pipeline that applies all pending inbound data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardloom.operators.joins import lookup
from wardloom.plans.intake.jobs import process_intake_queue
from wardloom.plans.loading.admissions import append_admissions, record_discharges
from wardloom.plans.loading.patients import upsert_patients
from wardloom.plans.logs import ADMISSION_LOG, INTAKE_LOG
from wardloom.plans.maintenance.rooms import upsert_rooms
from wardloom.sources.database import FIRST_RUN, Folder, Source, load_snapshot
from wardloom.sources.scratch import generate_scratch_path
from wardloom.streaming.feed import stream_merge_appointments


def inbound_run(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    run_id: str = FIRST_RUN,
) -> DataFrame:
    """Apply the change feed, discharge notices, new admissions, price list, patient records and request queue in order.

    Each job reads the output of the previous jobs, commits independently and has its own table of rejected rows.
    Rerunning with the same ``target`` and ``run_id`` resumes after the last commit; use a new id when new data has
    arrived. Returns all resulting admissions with the patient's ``dni``, an ``origin`` of ``stored``, ``staged`` or
    ``request``, and an ``origin_id`` holding the admission, row or request id respectively.
    """
    source_snapshot = load_snapshot(spark, source)
    target = target or generate_scratch_path(spark, "database")
    stream_merge_appointments(spark, source_snapshot, target)
    record_discharges(spark, source_snapshot, target, run_id=f"inbound {run_id}")
    append_admissions(spark, source_snapshot, target)
    upsert_rooms(spark, source_snapshot, target, run_id=f"inbound {run_id}")
    upsert_patients(spark, source_snapshot, target, run_id=f"inbound {run_id}")
    process_intake_queue(spark, source_snapshot, target)

    tables = load_snapshot(spark, target)
    staged_df = tables[ADMISSION_LOG].selectExpr(
        "admission_id", "'staged' AS origin", "row_id AS origin_id"
    )
    requested_df = (
        tables[INTAKE_LOG]
        .selectExpr("admission_id", "'request'", "request_id")
        .dropna()
    )
    lookup_tables = {
        "admission_id": staged_df.union(requested_df),
        "patient_id": tables["patients"].select("patient_id", "dni"),
    }
    return lookup(tables["admissions"], lookup_tables, "left").selectExpr(
        "coalesce(origin, 'stored') AS origin",
        "coalesce(origin_id, admission_id) AS origin_id",
        "admission_id",
        "admission_date",
        "discharge_date",
        "dni",
    )
