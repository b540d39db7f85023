"""Logs that track which inputs the loading jobs have processed. They are reset along with their target table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import functions as F

from wardloom.plans.intake.kinds import ALL_KINDS
from wardloom.schema import ADMISSIONS, APPOINTMENTS, PATIENTS, Table
from wardloom.sources.database import Change, Snapshot

PATIENT_LOG = "patient_append_log"
REJECTED_PATIENTS = "rejected_new_patients"
ADMISSION_LOG = "admission_append_log"
REJECTED_STAYS = "rejected_new_admissions"
# Every processed request, with its outcome and what it wrote.
INTAKE_LOG = "intake_log"
REJECTED_REQUESTS = "rejected_intake_requests"
APPOINTMENT_VERSIONS = "appointment_versions"
# The outcome of each CSV file, load rejection reasons, and the id assigned to each ``export_lines`` record.
CSV_LEDGER, CSV_REFUSALS, LOADED_EXPORT_RECORDS = _CSV_LOGS = (
    "csv_ledger",
    "csv_refusals",
    "loaded_export_records",
)

_LOGS = {
    PATIENTS: (PATIENT_LOG, REJECTED_PATIENTS),
    ADMISSIONS: (ADMISSION_LOG, REJECTED_STAYS),
    APPOINTMENTS: (APPOINTMENT_VERSIONS,),
}


def reset_load_logs(tables: Snapshot, reset_tables: Collection[Table]) -> Change:
    """Build the log reset to commit when truncating or overwriting tables, so that their inputs can be reloaded."""
    existing_tables = tables.manifest.tables
    logs_to_clear = [
        tables.described(log)
        for table in reset_tables
        for log in _LOGS.get(table, ())
        if log in existing_tables
    ]
    request_kinds = [
        kind.name
        for kind in ALL_KINDS
        if any(table in reset_tables for table in kind.adds_to)
    ]
    request_logs = [
        log
        for log in (INTAKE_LOG, REJECTED_REQUESTS)
        if request_kinds and log in existing_tables
    ]
    file_logs = [log for log in _CSV_LOGS if log in existing_tables]
    table_names = [table.name for table in reset_tables]
    return Change(
        clear=logs_to_clear,
        replace={
            log: tables[log].filter(~F.col("request_kind").isin(request_kinds))
            for log in request_logs
        }
        | {
            log: tables[log].filter(~F.col("table_name").isin(table_names))
            for log in file_logs
        },
    )
