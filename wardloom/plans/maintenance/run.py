"""Orchestration of the periodic maintenance run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardloom.plans.maintenance import appointments, departments, patients, rooms
from wardloom.schema import DEFAULT_AS_OF
from wardloom.sources.database import Folder, Source, load_snapshot
from wardloom.sources.scratch import generate_scratch_path


def maintenance_run(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the eleven maintenance jobs in order, each on the output of the previous steps.

    Each step is published separately under a run id derived from ``as_of``. A rerun with the same ``target`` and
    ``as_of`` resumes after the last published step, so audit rows and price increases are never duplicated. Rejected
    steps are also skipped, because they would run out of order; call the job directly to retry one. Returns the final
    live and archived appointments.
    """
    source_snapshot = load_snapshot(spark, source)
    target = target or generate_scratch_path(spark, "database")
    run_id = f"maintenance {as_of.isoformat()}"
    rejected_runs = load_snapshot(spark, target).manifest.refusals
    steps = {
        appointments.audit_cancelled_appointments: {"as_of": as_of},
        rooms.insert_rooms: {},
        rooms.upsert_rooms: {},
        appointments.cancel_building_appointments: {},
        rooms.reprice_rooms: {},
        patients.migrate_email_domain: {},
        appointments.cancel_for_icu_patients: {"as_of": as_of},
        patients.delete_orphan_patients: {},
        appointments.purge_building_cancellations: {},
        departments.soft_delete_department: {},
    }
    for step, options in steps.items():
        if run_id not in rejected_runs.get(step.__name__, []):
            step(spark, source_snapshot, target, run_id=run_id, **options)
    return appointments.archive_appointments(
        spark, source_snapshot, target, as_of=as_of, run_id=run_id
    )
