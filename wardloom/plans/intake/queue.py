"""Process a batch of intake requests with the same result as processing them sequentially in id order.

The only dependency between requests is that a registration makes its dni visible to later requests. Each request's
eligibility to register a patient is independent of the others, so the eligible request with the lowest id performs
the registration. This takes one aggregation; the remaining steps are lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wardloom.operators.changes import conform_to_schema, update_matching
from wardloom.operators.joins import lookup, push_down_key_filter
from wardloom.operators.numbering import highest_id, number_rows
from wardloom.operators.sizes import materialize_if_large
from wardloom.operators.validation import reason, row_rules
from wardloom.plans.intake.kinds import (
    BY_NATURAL_KEY,
    FROM_APPOINTMENT,
    REGISTRATION_REJECTION_RULES,
    RequestKind,
)
from wardloom.plans.logs import INTAKE_LOG, REJECTED_REQUESTS
from wardloom.plans.rewrites import prepare_for_append, rewrite_appointments
from wardloom.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    APPOINTMENTS_ARCHIVE,
    COMPLETED,
    GENERAL,
    INTAKE_REQUESTS,
    INTENSIVE_CARE,
    PATIENTS,
    SCHEDULED,
    Table,
)
from wardloom.sources.database import Change, Snapshot
from wardloom.sources.layouts import (
    MONTH,
    partition_by_month_and_status,
    build_status_partition_filter,
)
from wardloom.sources.scratch import materialize

_ROOM_STRUCT = "struct(room_id, room_type, daily_rate)"
_ROOM_STRUCT_TYPE = (
    "struct<room_id: bigint, room_type: string, daily_rate: decimal(10,2)>"
)


def plan_intake(
    tables: Snapshot, requests: DataFrame, kinds: Sequence[RequestKind]
) -> Change | None:
    """Build the change that applies the ``requests`` not yet in the log. Kinds not in ``kinds`` are rejected."""
    # Resent requests are exact duplicates, so distinct() is enough to deduplicate them.
    pending = materialize_if_large(
        tables.not_yet_in(INTAKE_LOG, requests.distinct(), "request_id")
    )
    is_empty = (pending if INTAKE_LOG in tables else requests).isEmpty()
    if is_empty and INTAKE_LOG in tables:
        return None
    resolved = _with_registrations(
        _resolve_references(pending.limit(0) if is_empty else pending, tables, kinds),
        kinds,
    )
    decisions = _with_ids(_decide_outcomes(resolved, kinds), tables, kinds)

    completion_condition = f"accepted AND request_kind = '{FROM_APPOINTMENT.name}'"
    log = decisions.selectExpr(
        "request_id",
        "request_kind",
        "dni",
        "appointment_id AS requested_appointment_id",
        "outcome",
        "accepted",
        "registers",
        "IF(accepted, requested_at, NULL) AS effective_at",
        "new_appointment_id AS appointment_id",
        f"IF({completion_condition}, '{COMPLETED}', nvl2(new_appointment_id, '{SCHEDULED}', NULL)) AS status",
        "new_admission_id AS admission_id",
        "patient_id",
        "chosen.doctor_id",
        "chosen.diagnosis",
        "chosen.room.*",
    )
    rejected = decisions.filter("NOT accepted").selectExpr(
        *INTAKE_REQUESTS.columns, "outcome AS reason", "person_faults"
    )
    if is_empty:
        return Change(
            clear=[
                Table.like(INTAKE_LOG, log.schema),
                Table.like(REJECTED_REQUESTS, rejected.schema),
            ]
        )

    admission_dates = {
        "admission_date": F.col("effective_at"),
        "discharge_date": F.lit(None),
    }
    new_rows = {
        PATIENTS: decisions.filter("registers"),
        APPOINTMENTS: log.filter("appointment_id IS NOT NULL").withColumn(
            "date_time", F.col("effective_at")
        ),
        ADMISSIONS: log.filter("admission_id IS NOT NULL").withColumns(admission_dates),
    }
    appends = {
        table.name: prepare_for_append(tables, table, new_rows[table])
        for kind in kinds
        for table in kind.adds_to
    }
    appends |= {INTAKE_LOG: log, REJECTED_REQUESTS: rejected}
    if FROM_APPOINTMENT not in kinds:
        return Change(append=appends)

    completed_ids = (
        decisions.filter(completion_condition).select("appointment_id").distinct()
    )
    is_open = ~F.col("status").eqNullSafe(COMPLETED)
    mark_completed = partial(
        update_matching,
        keys=completed_ids,
        where=is_open,
        values={"status": F.lit(COMPLETED)},
    )
    status_change = rewrite_appointments(
        tables,
        ~build_status_partition_filter(COMPLETED),
        is_open,
        completed_ids,
        mark_completed,
    )
    if "appointments" in appends and "appointments" in status_change.append:
        rewritten = status_change.append["appointments"]
        new_appointments = conform_to_schema(new_rows[APPOINTMENTS], APPOINTMENTS)
        new_appointments = (
            partition_by_month_and_status(new_appointments)
            if MONTH in rewritten.columns
            else new_appointments
        )
        appends["appointments"] = rewritten.unionByName(new_appointments)
    return status_change | Change(append=appends)


def _resolve_references(
    requests: DataFrame, tables: Snapshot, kinds: Sequence[RequestKind]
) -> DataFrame:
    """Join requests to the rows they reference and add validation errors (``person_faults``) for registrations."""
    rooms = tables["rooms"]
    doctors = tables["doctors"]
    lookup_keys = {column for kind in kinds for column in kind.looks_up}

    def group_by_natural_key(df: DataFrame, column: str) -> GroupedData:
        return (
            push_down_key_filter(df, column, requests) if column in lookup_keys else df
        ).groupBy(column)

    # If a stored dni or room number is duplicated, use the lowest id so the join does not duplicate the request.
    lookup_tables = {
        "dni": group_by_natural_key(tables["patients"], "dni").agg(
            F.min("patient_id").alias("stored_patient_id")
        ),
        "appointment_id": tables["appointments"].selectExpr(
            "appointment_id", "struct(patient_id, doctor_id) AS visit"
        ),
        "room_id": rooms.selectExpr("room_id", f"{_ROOM_STRUCT} AS room_by_id"),
        "room_number": group_by_natural_key(rooms, "room_number").agg(
            F.expr(f"min({_ROOM_STRUCT}) AS room_by_number")
        ),
        "doctor_id": doctors.selectExpr("doctor_id", "doctor_id AS named_doctor_id"),
    }
    required_lookups = {
        column: lookup_tables[column] for kind in kinds for column in kind.looks_up
    }

    def get_first_room(room_type: str) -> Column:
        return (
            rooms.filter(F.col("room_type") == room_type)
            .selectExpr(f"min({_ROOM_STRUCT})")
            .scalar()
        )

    defaults = {
        "icu_room": get_first_room(INTENSIVE_CARE),
        "general_room": get_first_room(GENERAL),
        "duty_doctor_id": doctors.agg(F.min("doctor_id")).scalar(),
    }
    return (
        lookup(requests, required_lookups, "left")
        .withColumns(defaults)
        .withColumn(
            "wants_to_register",
            F.expr(_case_by_kind_sql(kinds, lambda kind: str(kind.registers), "false")),
        )
        .withColumn(
            "person_faults",
            F.when(F.col("wants_to_register"), reason(row_rules(PATIENTS))),
        )
    )


def _with_registrations(resolved: DataFrame, kinds: Sequence[RequestKind]) -> DataFrame:
    """Add ``registered_by``: the id of the earliest request eligible to register the dni, or null if none is."""
    registration_kinds = [kind for kind in kinds if kind.registers]
    if not registration_kinds:
        return resolved.withColumn("registered_by", F.lit(None).cast("bigint"))
    resolved = materialize_if_large(resolved)
    registrations = (
        resolved.filter(
            "wants_to_register AND person_faults IS NULL AND stored_patient_id IS NULL"
        )
        .filter(
            f"{_case_by_kind_sql(registration_kinds, lambda kind: _first_match_sql(kind.obstacles))} IS NULL"
        )
        .groupBy("dni")
        .agg(F.min("request_id").alias("registered_by"))
    )
    return lookup(resolved, {"dni": registrations}, "left")


def _decide_outcomes(resolved: DataFrame, kinds: Sequence[RequestKind]) -> DataFrame:
    """Determine each request's outcome and, if it is accepted, the values for its new row (``chosen``)."""

    def build_values_sql(kind: RequestKind) -> str:
        return (
            f"struct(bigint({kind.patient_id}) AS patient_id, {kind.doctor_id} AS doctor_id, "
            f"CAST({kind.room or 'NULL'} AS {_ROOM_STRUCT_TYPE}) AS room, string({kind.diagnosis}) AS diagnosis)"
        )

    def build_rejection_sql(kind: RequestKind) -> str:
        return _first_match_sql(
            {
                **(REGISTRATION_REJECTION_RULES if kind.registers else {}),
                **kind.obstacles,
            }
        )

    return resolved.withColumn(
        "obstacle",
        F.expr(_case_by_kind_sql(kinds, build_rejection_sql, "'unknown_kind'")),
    ).selectExpr(
        *INTAKE_REQUESTS.columns,
        "person_faults",
        "registered_by",
        "obstacle IS NULL AS accepted",
        "obstacle IS NULL AND wants_to_register AS registers",
        f"coalesce(obstacle, {_case_by_kind_sql(kinds, lambda kind: kind.success)}) AS outcome",
        f"IF(obstacle IS NULL, {_case_by_kind_sql(kinds, build_values_sql)}, NULL) AS chosen",
    )


def _with_ids(
    decisions: DataFrame, tables: Snapshot, kinds: Sequence[RequestKind]
) -> DataFrame:
    """Add ``patient_id``, ``new_appointment_id`` and ``new_admission_id``.

    The n-th accepted request gets the maximum id plus n in each table it inserts into, so one row number serves all
    three tables and ids follow request order. The ids of archived appointments are never reused.
    """

    def get_max_id(table: Table, *other_tables: Table) -> Column:
        if not any(table in kind.adds_to for kind in kinds):
            return F.lit(0)
        return highest_id(
            table.key, *(tables[id_table.name] for id_table in (table, *other_tables))
        )

    max_ids = {
        "last_patient": get_max_id(PATIENTS),
        "last_appointment": get_max_id(APPOINTMENTS, APPOINTMENTS_ARCHIVE),
        "last_admission": get_max_id(ADMISSIONS),
    }
    numbered = number_rows(
        decisions.withColumns(max_ids), "turn", ["request_id"], where=F.col("accepted")
    ).selectExpr(
        "*",
        "IF(registers, last_patient + turn, chosen.patient_id) AS patient_id",
        "IF(chosen.room IS NULL, last_appointment + turn, NULL) AS new_appointment_id",
        "IF(chosen.room IS NOT NULL, last_admission + turn, NULL) AS new_admission_id",
    )
    if BY_NATURAL_KEY not in kinds or not any(kind.registers for kind in kinds):
        return numbered
    # An admission by dni may reference a patient registered in this run, whose id was only just assigned.
    new_patients = numbered.filter("registers").select("dni", "patient_id")
    needs_patient_id = F.expr("accepted AND patient_id IS NULL")
    backfilled = materialize(
        lookup(
            numbered.filter(needs_patient_id).drop("patient_id"),
            {"dni": new_patients},
            "left",
        )
    )
    return numbered.filter(~needs_patient_id).unionByName(backfilled)


def _first_match_sql(rules: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN '{outcome}'" for outcome, condition in rules.items()
    )
    return f"CASE {branches} END"


def _case_by_kind_sql(
    kinds: Sequence[RequestKind],
    build_sql: Callable[[RequestKind], str],
    otherwise: str = "NULL",
) -> str:
    branches = " ".join(f"WHEN '{kind.name}' THEN {build_sql(kind)}" for kind in kinds)
    return f"CASE request_kind {branches} ELSE {otherwise} END"
