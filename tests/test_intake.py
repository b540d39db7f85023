from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.helpers import (
    append_parquet_file,
    parse_datetime,
    collect_tables,
    collect_sorted_rows,
    stopped_at_publication,
    write_database,
)
from wardloom.plans.intake.jobs import (
    admit_by_natural_key,
    admit_with_fallback,
    process_intake_queue,
    register_and_book,
)
from wardloom.plans.loading.inbound import inbound_run
from wardloom.schema import INTAKE_REQUESTS
from wardloom.sources.database import load_snapshot

NOON = parse_datetime("2023-11-02 12:00")
DOCTOR = (5, "A", "B", "L", None, 1)


def request(request_id, request_kind, **values):
    patient_defaults = {
        "dni": "N-1",
        "first_name": "A",
        "last_name": "B",
        "birth_date": date(2000, 1, 1),
    }
    return {
        "request_id": request_id,
        "request_kind": request_kind,
        "requested_at": NOON,
        **patient_defaults,
        **values,
    }


def reference_intake(tables):
    """Process the queue sequentially. Return the new patients, admissions and appointments, and completed appointment IDs."""
    patient_key_by_dni = {patient[1]: patient[0] for patient in tables["patients"]}
    appointments_by_id = {
        appointment[0]: appointment for appointment in tables["appointments"]
    }
    doctor_ids = {doctor[0] for doctor in tables["doctors"]}
    room_id_by_number = {room[1]: room[0] for room in tables["rooms"]}
    min_room_id_by_type = {
        room[2]: room[0] for room in sorted(tables["rooms"], reverse=True)
    }
    new_patients = []
    new_admissions = []
    new_appointments = []
    completed_ids = set()
    for row in sorted(set(tables["intake_requests"])):
        req = SimpleNamespace(**dict(zip(INTAKE_REQUESTS.columns, row)))
        length_limits = [
            (req.dni, 20),
            (req.first_name, 50),
            (req.last_name, 50),
            (req.email or "", 100),
        ]
        can_register = (
            all(
                text is not None and len(text) <= limit for text, limit in length_limits
            )
            and req.birth_date
            and req.gender in (None, "M", "F", "O")
            and req.dni not in patient_key_by_dni
        )
        if (
            req.request_kind == "from_appointment"
            and req.appointment_id in appointments_by_id
        ):
            *_, patient_id, doctor_id = appointments_by_id[req.appointment_id]
            diagnosis = "Ingreso de Urgencia - Derivado de Consulta"
            new_admissions.append(
                (
                    req.requested_at,
                    diagnosis,
                    patient_id,
                    min_room_id_by_type["UCI"],
                    doctor_id,
                )
            )
            completed_ids.add(req.appointment_id)
        elif (
            req.request_kind == "by_natural_key"
            and req.dni in patient_key_by_dni
            and req.room_number in room_id_by_number
        ):
            diagnosis = "Ingreso Bloqueado Seguro"
            new_admissions.append(
                (
                    req.requested_at,
                    diagnosis,
                    patient_key_by_dni[req.dni],
                    room_id_by_number[req.room_number],
                    min(doctor_ids),
                )
            )
        elif req.request_kind == "with_fallback" and can_register:
            preferred_room_exists = req.room_id in room_id_by_number.values()
            diagnosis = (
                "Observación Preferencial"
                if preferred_room_exists
                else "Observación Estándar (Fallback)"
            )
            room_id = (
                req.room_id if preferred_room_exists else min_room_id_by_type["General"]
            )
            new_admissions.append(
                (req.requested_at, diagnosis, req.dni, room_id, min(doctor_ids))
            )
            new_patients.append(row[4:10])
            patient_key_by_dni[req.dni] = req.dni
        elif (
            req.request_kind == "register_and_book"
            and can_register
            and req.doctor_id in doctor_ids
        ):
            new_appointments.append(
                (req.requested_at, "Programada", req.dni, req.doctor_id)
            )
            new_patients.append(row[4:10])
            patient_key_by_dni[req.dni] = req.dni
    return new_patients, new_admissions, new_appointments, completed_ids


def test_output_tables_match_sequential_reference(spark, awkward, awkward_rows, target):
    process_intake_queue(spark, awkward, target)
    expected_patients, expected_admissions, expected_appointments, completed_ids = (
        reference_intake(awkward_rows)
    )
    existing_rows, new_rows = {}, {}
    for name, rows in collect_tables(
        spark, target, "patients", "admissions", "appointments"
    ).items():
        assert len({row[0] for row in rows}) == len(rows)
        existing_rows[name], new_rows[name] = (
            rows[: len(awkward_rows[name])],
            rows[len(awkward_rows[name]) :],
        )
    dni_by_patient_id = {patient[0]: patient[1] for patient in new_rows["patients"]}

    assert existing_rows["patients"] == sorted(awkward_rows["patients"])
    assert existing_rows["admissions"] == sorted(awkward_rows["admissions"])
    assert existing_rows["appointments"] == [
        (
            appointment_id,
            date_time,
            "Completada" if appointment_id in completed_ids else status,
            *rest,
        )
        for appointment_id, date_time, status, *rest in sorted(
            awkward_rows["appointments"]
        )
    ]
    assert [patient[1:] for patient in new_rows["patients"]] == expected_patients
    assert [
        (*row[1:3], dni_by_patient_id[row[3]], row[4])
        for row in new_rows["appointments"]
    ] == expected_appointments
    assert [
        (row[1], row[3], dni_by_patient_id.get(row[4], row[4]), *row[5:])
        for row in new_rows["admissions"]
        if row[2] is None
    ] == expected_admissions
    assert any(
        row[1] == "Ingreso Bloqueado Seguro" and row[2] in dni_by_patient_id.values()
        for row in expected_admissions
    )


def test_requests_are_applied_exactly_once_across_restarts_and_reruns(spark, tmp_path):
    first_request = request(1, "register_and_book", doctor_id=5)
    source = write_database(tmp_path, doctors=[DOCTOR], intake_requests=[first_request])
    append_parquet_file(
        source, "appointments_archive", [(40, NOON, "Completada", 9, 5)]
    )
    with stopped_at_publication():
        register_and_book(spark, source, source)
    assert collect_tables(spark, source, "patients", "appointments") == {
        "patients": [],
        "appointments": [],
    }
    register_and_book(spark, source, source)

    new_requests = [
        request(2, "register_and_book", doctor_id=5),
        request(3, "register_and_book", doctor_id=5, dni="N-2"),
    ]
    append_parquet_file(source, "intake_requests", [first_request, *new_requests])
    log_df = register_and_book(spark, source, source)
    assert collect_sorted_rows(log_df, "request_id", "outcome") == [
        (1, "booked"),
        (2, "duplicate_dni"),
        (3, "booked"),
    ]
    assert collect_sorted_rows(
        load_snapshot(spark, source)["appointments"], "appointment_id", "patient_id"
    ) == [(41, 1), (42, 2)]


@pytest.mark.parametrize(
    ("doctors", "room_type", "reasons"),
    [
        (
            [],
            "General",
            ["no_room", "unavailable", "no_doctor", "unknown_doctor", "unknown_kind"],
        ),
        ([DOCTOR], "Privada", ["no_room", "unavailable", "unknown_kind"]),
    ],
)
def test_missing_room_or_doctor_rejects_request_without_partial_writes(
    spark, tmp_path, target, doctors, room_type, reasons
):
    source = write_database(
        tmp_path,
        doctors=doctors,
        rooms=[(1, "R", room_type, Decimal(1))],
        patients=[(1, "D-1")],
        appointments=[(1, NOON, None, 1, 5)],
        intake_requests=[
            request(1, "from_appointment", appointment_id=1),
            request(2, "with_fallback", room_id=99),
            request(3, "by_natural_key", dni="D-1", room_number="R"),
            request(4, "register_and_book", doctor_id=5),
            request(5, "transfer"),
        ],
    )
    process_intake_queue(spark, source, target)
    snapshot = load_snapshot(spark, target)
    assert [
        reason
        for _, reason in collect_sorted_rows(
            snapshot["rejected_intake_requests"], "request_id", "reason"
        )
    ] == reasons
    assert collect_sorted_rows(snapshot["appointments"], "status") == [(None,)] + [
        ("Programada",)
    ] * len(doctors)
    assert (snapshot["patients"].count(), snapshot["admissions"].count()) == (
        1 + len(doctors),
        len(doctors),
    )


def test_duplicate_natural_keys_do_not_duplicate_admission(spark, tmp_path):
    source = write_database(
        tmp_path,
        doctors=[DOCTOR],
        patients=[(2, "N-1"), (1, "N-1")],
        rooms=[(4, "R", "UCI", Decimal(1)), (3, "R", "UCI", Decimal(9))],
        intake_requests=[request(1, "by_natural_key", room_number="R")],
    )
    assert collect_sorted_rows(
        admit_by_natural_key(spark, source), "patient_id", "room_id", "daily_rate"
    ) == [(1, 3, 9)]


def test_new_patient_gets_preferred_room_or_falls_back_to_general(
    spark, at_any_size, tmp_path
):
    room_preferences = [("A", 2), ("B", 404), ("C", None), ("A", 2), (None, 2)]
    requests = [
        request(request_id, "with_fallback", dni=dni, room_id=room_id)
        for request_id, (dni, room_id) in enumerate(room_preferences, start=1)
    ]
    rooms = [(1, "R1", "General", Decimal(1)), (2, "R2", "Privada", Decimal(2))]
    source = write_database(
        tmp_path, doctors=[DOCTOR], rooms=rooms, intake_requests=requests * 2
    )
    assert collect_sorted_rows(
        admit_with_fallback(spark, source, source),
        "request_id",
        "outcome",
        "room_id",
        "diagnosis",
    ) == [
        (1, "preferred", 2, "Observación Preferencial"),
        (2, "fallback", 1, "Observación Estándar (Fallback)"),
        (3, "fallback", 1, "Observación Estándar (Fallback)"),
        (4, "duplicate_dni", None, None),
        (5, "invalid_patient", None, None),
    ]
    assert collect_sorted_rows(load_snapshot(spark, source)["patients"], "dni") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_inbound_run_applies_upstream_changes_before_requests_and_resumes_after_each_commit(
    spark, tmp_path, target
):
    patient_fields = ("A", "B", date(2000, 1, 1))
    discharge_date = parse_datetime("2023-11-03")
    source = write_database(
        tmp_path / "source",
        doctors=[DOCTOR],
        patients=[(1, "First", *patient_fields), (2, "Second", *patient_fields)],
        rooms=[(1, "R1", "General", Decimal(1))],
        appointments=[(1, NOON, None, 1, 5), (2, NOON, None, 1, 5)],
        admissions=[(10, NOON, None, "", 1, 1, 5)],
        appointment_feed=[
            (1, NOON, NOON, "delete", 1),
            (2, NOON, NOON, "update", 2, NOON, None, 2, 5),
        ],
        staged_admissions=[
            (1, 10, None, discharge_date),
            (2, 11, None, discharge_date),
            (3, None, NOON, None, "", 2, 1, 5),
        ],
        room_changes=[(1, NOON, "R2", "UCI", Decimal(2))],
        staged_patients=[(1, None, "Third", *patient_fields)],
        intake_requests=[
            *(request(n, "from_appointment", appointment_id=n) for n in (1, 2)),
            request(3, "by_natural_key", dni="Third", room_number="R2"),
        ],
    )
    for _ in range(6):
        with stopped_at_publication(just_after=True):
            inbound_run(spark, source, target)
    assert collect_sorted_rows(inbound_run(spark, source, target)) == [
        ("request", 2, 12, NOON, None, "Second"),
        ("request", 3, 13, NOON, None, "Third"),
        ("staged", 3, 11, NOON, None, "Second"),
        ("stored", 10, 10, NOON, discharge_date, "First"),
    ]
    snapshot = load_snapshot(spark, target)
    assert snapshot.manifest.version == 6 and collect_sorted_rows(
        snapshot["rejected_discharge_notices"], "row_id"
    ) == [(2,)]
