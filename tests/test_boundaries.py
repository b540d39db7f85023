"""Check job output against hand-computed results for boundary cases: ties, nulls and back-to-back stays."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.helpers import parse_datetime, collect_sorted_rows, write_database
from wardloom.catalog import JOBS

ONE_MICROSECOND = timedelta(microseconds=1)
BORN = date(2000, 1, 1)
NOW = parse_datetime("2023-11-01")
SEP_1, SEP_3, SEP_4, OCT_4, OCT_31 = (
    parse_datetime(f"2023-{day}")
    for day in ("09-01", "09-03", "09-04", "10-04", "10-31")
)

DATABASE = {
    "departments": [
        (1, "Norte", "Edificio C", True),
        (2, "Sur", None, False),
        (3, "Este", "Edificio D", None),
    ],
    "doctors": [
        (1, "Ana", "Paz", "L1", None, 1),
        (2, "Li", "Paz", "L2", None, 1),
        (3, "Li", "Wu", "L3", None, 1),
    ]
    + [(4, "Eva", "Sol", "L4", None, 2), (5, "Eva", "Sol", "L5", None, 3)],
    "patients": [
        (1, "a-1", "Ana", "Paz", BORN, None, "a@example.com"),
        (2, "A 1", "li", "Wu", date(2005, 11, 2), None, "b@c@d"),
        (3, "c", " LI", "wu ", date(2005, 11, 2), None, ""),
        (4, "d", "Li", "Sol", date(1957, 11, 2), None, None),
    ],
    "rooms": [
        (1, "R1", "UCI", Decimal(100)),
        (2, "R2", "UCI", Decimal(10)),
        (3, "R3", "General", Decimal(0)),
    ],
    "appointments": [
        (1, SEP_1, "Completada", 1, 1),
        (2, SEP_1, "Completada", 1, 2),
        (3, SEP_1, None, 2, 1),
        (4, SEP_1, None, 2, 1),
        (5, SEP_4, "Programada", 1, 1),
        (6, parse_datetime("2023-03-31 23:59:59"), "Cancelada", 1, 5),
    ],
    "admissions": [
        (1, SEP_1, SEP_3, "Fractura2FIEBRE fiebre", 1, 1, 1),
        (2, SEP_3, SEP_4, "fracturas, fiebre", 1, 1, 4),
        (3, OCT_4, OCT_4, "", 1, 2, 1),
        (4, OCT_31, None, "", 2, 2, 1),
        (5, SEP_3 - ONE_MICROSECOND, SEP_3, "", 2, 1, 1),
        (6, None, SEP_1, "", 3, 3, 1),
    ],
    "room_changes": [
        (1, SEP_1, "R1", "UCI", Decimal(1)),
        (2, SEP_1, "R1", "UCI", Decimal("19.995")),
        (3, SEP_3, "R1", "UCI", Decimal("20.004")),
        (4, SEP_4, "R1", "Privada", Decimal(20)),
        *[(5, OCT_4, "R2", "UCI", Decimal("-0.005"))] * 2,
    ],
    "staged_patients": [
        (1, 1, "a-1", "A", "B", BORN),
        (2, 1, "c", "A", "B", BORN, "MF"),
        (3, None, "new", "", "B", BORN),
        (4, None, "new", "A", None, BORN),
    ],
    "staged_admissions": [
        (1, None, None, SEP_1, "", 1, 1, 1, None, NOW),
        (
            2,
            None,
            SEP_3,
            SEP_1,
            "",
            1,
            1,
            1,
            ["admission_date", None, "discharge_date", "diagnosis"],
            NOW,
        ),
        (3, 9, SEP_3, SEP_3 - ONE_MICROSECOND, "", 8, None, 9, [], NOW),
    ],
    "load_lines": [
        (1, 1, "departments", "1,A,NULL,True"),
        (2, 1, "departments", '2,"A",NULL,True'),
        (3, 1, "doctors", "1,A,B,L,NULL,3"),
        (4, 1, "departments", "3,B,NULL,true"),
        (5, 2, "departments", "3,A,NULL,True"),
        (6, 2, "wards", "1"),
        (7, 2, "patients", '1,"NULL",,B,2000-01-01,NULL,NULL'),
        (8, 2, "appointments", "2023-09-01 00:00:00,NULL,1,NULL"),
    ],
}

# Maps each job name to the columns to compare and the complete list of expected rows.
EXPECTED = {
    "readmissions_30_days": (
        "admission_id next_admission_id days_to_next readmitted",
        [
            (1, 3, 31, False),
            (2, 3, 30, True),
            (3, None, None, False),
            (5, 4, 58, False),
        ],
    ),
    "care_episodes": (
        "patient_id episode_start episode_end stay_count is_open",
        [(1, SEP_1, SEP_4, 2, False), (1, OCT_4, OCT_4, 1, False)]
        + [(2, SEP_3 - ONE_MICROSECOND, SEP_3, 1, False), (2, OCT_31, NOW, 1, True)],
    ),
    "daily_bed_census": (
        "census_date room_type stay_count rooms_in_use occupancy",
        [
            (date(2023, *day), "UCI", 1, 1, 0.5)
            for day in [(9, 1), (9, 2), (9, 3), (10, 31), (11, 1)]
        ],
    ),
    "free_rooms": ("room_id free_since", [(1, SEP_4), (3, SEP_1)]),
    "room_overlap_audit": (
        "admission_id room_id overlap_count",
        [(1, 1, 1), (5, 1, 1)],
    ),
    "room_rate_history": (
        "room_number valid_from valid_to room_type daily_rate",
        [("R1", SEP_1, SEP_4, "UCI", 20), ("R1", SEP_4, None, "Privada", 20)],
    ),
    "rebill_stays_at_dated_rates": (
        "admission_id billed_days change_id dated_rate dated_amount current_amount",
        [
            (1, 2, 2, 20, 40, 200),
            (2, 1, 3, 20, 20, 100),
            (3, 0, None, 10, 0, 0),
            (5, 0, 2, 20, 0, 0),
        ],
    ),
    "revenue_rollup": (
        "detail_level location department_id room_type stay_count billed_days revenue",
        [
            (0, None, None, None, 4, 3, 300),
            (1, None, None, None, 1, 1, 100),
            (1, "Edificio C", None, None, 3, 2, 200),
        ]
        + [(2, None, 2, None, 1, 1, 100), (2, "Edificio C", 1, None, 3, 2, 200)]
        + [(3, None, 2, "UCI", 1, 1, 100), (3, "Edificio C", 1, "UCI", 3, 2, 200)],
    ),
    "stay_length_statistics": (
        "department_id stay_count p90_hours max_hours",
        [(1, 3, 48, 48), (2, 1, 24, 24)],
    ),
    "appointments_during_stays": ("appointment_id stay_count", [(1, 1), (2, 1)]),
    "last_visit_before_admission": (
        "admission_id appointment_id same_doctor",
        [
            (1, 1, True),
            (2, 1, False),
            (3, 1, True),
            (4, None, None),
            (5, None, None),
            (6, None, None),
        ],
    ),
    "doctor_double_bookings": (
        "doctor_id appointment_count patient_count first_appointment_id",
        [(1, 3, 2, 1)],
    ),
    "rank_doctors_in_department": (
        "doctor_id doctor_rank",
        [(1, 1), (2, 1), (3, 3), (4, 1), (5, 1)],
    ),
    "doctor_monthly_workload": (
        "doctor_id other_count total_count change_from_previous running_total",
        [(1, 2, 4, 4, 4), (2, 0, 1, 1, 1), (5, 0, 1, 1, 1)],
    ),
    "patient_summary": (
        "patient_id appointment_count cancelled_count last_doctor_id admission_count open_stay_count billed",
        [
            (1, 4, 1, 1, 3, 0, 300),
            (2, 2, 0, None, 2, 1, 0),
            (3, 0, 0, None, 1, 0, 0),
            (4, 0, 0, None, 0, 0, 0),
        ],
    ),
    "search_diagnoses": ("admission_id match_count", [(1, 3)]),
    "shared_person_names": ("first_name last_name", [("Ana", "Paz")]),
    "outpatient_only_pairs": ("patient_id doctor_id", [(1, 2), (1, 5)]),
    "duplicate_patient_clusters": (
        "patient_id cluster_id cluster_size",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    ),
    "appointment_details": (
        "appointment_id nombre_paciente nombre_doctor",
        [
            (1, "Ana", "Ana"),
            (2, "Ana", "Li"),
            (3, "li", "Ana"),
            (4, "li", "Ana"),
            (5, "Ana", "Ana"),
            (6, "Ana", "Eva"),
        ],
    ),
    "department_performance": (
        "departamento citas_atendidas",
        [("Este", 0), ("Norte", 2), ("Sur", 0)],
    ),
    "people_directory": ("tipo_persona", [("Doctor",)] * 4 + [("Paciente",)] * 4),
    "patient_age_groups": (
        "edad grupo_etario",
        [(17, "Pediátrico")] * 2 + [(23, "Adulto"), (65, "Adulto")],
    ),
    "patient_email_domains": (
        "dominio",
        [(None,), (None,), ("c@d",), ("example.com",)],
    ),
    "monthly_appointment_share": (
        "numero_mes porcentaje_anual",
        [(3, Decimal("16.67")), (9, Decimal("83.33"))],
    ),
    "admission_rate_total": ("total_rate", [(320,)]),
    "admission_rate_by_room_type": ("room_type total_rate", [("UCI", 320)]),
    "reconciled_rate_report": ("room_type total_rate", [(None, 320), ("UCI", 320)]),
    "check_primary_keys": (
        "table_name kind key_value row_count first_row_id last_row_id",
        [
            ("staged_admissions", "missing", None, 2, 1, 2),
            ("staged_patients", "missing", None, 2, 3, 4),
        ]
        + [("staged_patients", "repeated", 1, 2, 1, 2)],
    ),
    "check_unique_dni": (
        "row_id staged_count stored_patient_id held_by_other",
        [(2, 1, 3, True), (3, 2, None, False), (4, 2, None, False)],
    ),
    "check_row_rules": (
        "row_key kind column_name",
        [
            (2, "bounds", "gender"),
            (2, "check", "discharge_date"),
            (2, "check", "gender"),
        ]
        + [
            (3, "check", "discharge_date"),
            (3, "not_null", "room_id"),
            (4, "not_null", "last_name"),
        ]
        + [(5, "check", "daily_rate")],
    ),
    "check_foreign_keys": (
        "row_id constraint_name missing_id",
        [(3, "fk_adm_doctor", 9), (3, "fk_adm_patient", 8)],
    ),
    "check_delete_restrict": (
        "parent_id constraint_name child_count",
        [(2, "fk_doctor_dept", 1), (4, "fk_adm_doctor", 1)],
    ),
    "apply_defaults": (
        "row_id admission_date discharge_date defaulted",
        [
            (1, None, SEP_1, False),
            (2, NOW, None, True),
            (3, SEP_3, SEP_3 - ONE_MICROSECOND, False),
        ],
    ),
    "assign_surrogate_keys": (
        "row_id admission_id assigned",
        [(1, 10, True), (2, 11, True), (3, 9, False)],
    ),
    "append_admissions": (
        "admission_id admission_date discharge_date",
        [(7, None, SEP_1), (8, NOW, None)],
    ),
    "append_patients": (
        "row_id outcome patient_id",
        [(3, "appended", 5), (4, "invalid", None)],
    ),
    "validate_database": (
        "line_id kind column_name",
        [
            (1, "unique", "name"),
            (2, "unique", "name"),
            (3, "foreign_key", "department_id"),
            (4, "malformed", ""),
        ]
        + [(6, "malformed", ""), (8, "not_null", "doctor_id")],
    ),
    "load_patients_csv": ("dni first_name gender", [("NULL", "", None)]),
    "load_appointments_csv": ("line_id appointment_id status", [(8, 1, None)]),
    "upsert_rooms": (
        "room_id daily_rate outcome",
        [(1, 20, "updated"), (2, 10, "untouched"), (3, 0, "untouched")],
    ),
    "remove_repeated_bookings": (
        "appointment_id copies_removed",
        [(1, 0), (2, 0), (3, 1), (5, 0), (6, 0)],
    ),
    "cancel_building_appointments": (
        "status",
        [(None,)] * 2 + [("Cancelada",)] * 2 + [("Completada",)] * 2,
    ),
    "cancel_for_icu_patients": (
        "status",
        [(None,)] * 2 + [("Cancelada",)] * 2 + [("Completada",)] * 2,
    ),
    "purge_building_cancellations": ("appointment_id", [(1,), (2,), (3,), (4,), (5,)]),
    "archive_appointments": (
        "stored_in archived_at",
        [("archive", NOW)] + [("live", None)] * 5,
    ),
    "diff_database_versions": (
        "table_name row_key column_name change_kind old_value new_value",
        [
            ("appointments", "5", "status", "update", "Programada", "Cancelada"),
            ("appointments", "6", "", "delete", None, None),
            (
                "patients",
                "1",
                "email",
                "update",
                "a@example.com",
                "a@hospital-central.org",
            ),
            ("patients", "4", "", "delete", None, None),
            *(
                ("rooms", f"F-10{number}", "", "insert", None, None)
                for number in range(1, 6)
            ),
            ("rooms", "R1", "daily_rate", "update", "100.00", "22.00"),
            ("rooms", "R1", "room_type", "update", "UCI", "Privada"),
            ("rooms", "R2", "daily_rate", "update", "10.00", "11.50"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a completed future with each selected job's rows. Small jobs mostly wait, so run them concurrently."""
    source = write_database(tmp_path_factory.mktemp("boundaries"), **DATABASE)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name):
        return collect_sorted_rows(
            JOBS[name](spark, source), *EXPECTED[name][0].split()
        )

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in reversed(selected_jobs)}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED[name][1]
