from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import (
    append_parquet_file,
    parse_datetime,
    collect_tables,
    collect_sorted_rows,
    stopped_at_publication,
    write_database,
)
from wardloom.operators.validation import IntegrityError
from wardloom.plans.maintenance import appointments, departments, patients, rooms
from wardloom.plans.maintenance.run import maintenance_run
from wardloom.plans.maintenance.storage import compact_tables
from wardloom.plans.maintenance.tables import (
    create_tables,
    rehearse_creation,
    rehearse_truncations,
    truncate_tables,
)
from wardloom.schema import TABLES
from wardloom.sources.database import Change, Database, load_snapshot
from wardloom.sources.layouts import PARTITION_COLUMN

ROOM = (7, "R-7", "General", Decimal("100.10"))
MAX_RATE_ROOM = (8, "R-8", "UCI", Decimal("99999999.99"))


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (appointments.cancel_building_appointments, ["appointments"]),
        (appointments.cancel_for_icu_patients, ["appointments"]),
        (appointments.purge_building_cancellations, ["appointments"]),
        (appointments.remove_repeated_bookings, ["appointments"]),
        (appointments.archive_appointments, ["appointments", "appointments_archive"]),
        (patients.migrate_email_domain, ["patients"]),
        (rooms.insert_rooms, ["rooms"]),
        (rooms.upsert_rooms, ["rooms", "rejected_room_changes"]),
        (rooms.reprice_rooms, ["rooms"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_modifies_table_and_is_idempotent(spark, awkward, target, job, tables):
    job(spark, awkward, target)
    after_first_run = collect_tables(spark, target, *tables)
    assert (
        after_first_run[tables[0]]
        != collect_tables(spark, awkward, tables[0])[tables[0]]
    )
    job(spark, awkward, target)
    assert collect_tables(spark, target, *tables) == after_first_run


def test_new_run_id_reapplies_price_increase(spark, tmp_path, target):
    source = write_database(tmp_path, rooms=[ROOM])
    assert rooms.reprice_rooms(spark, source, target).first().daily_rate == Decimal(
        "105.11"
    )
    assert rooms.reprice_rooms(
        spark, source, target, run_id="2024"
    ).first().daily_rate == Decimal("110.37")


def test_single_rate_overflow_aborts_repricing(spark, tmp_path, target):
    source = write_database(tmp_path, rooms=[ROOM, MAX_RATE_ROOM])
    assert collect_sorted_rows(rooms.reprice_rooms(spark, source, target)) == [
        ROOM,
        MAX_RATE_ROOM,
    ]
    assert collect_sorted_rows(
        load_snapshot(spark, target)["refused_room_rates"], "room_id", "reason"
    ) == [(8, "bounds:daily_rate")]


def test_overflowing_budget_row_is_quarantined(spark, tmp_path, target):
    budget = rooms.project_standard_room_budget(
        spark, write_database(tmp_path, rooms=[ROOM, MAX_RATE_ROOM]), target
    )
    assert collect_sorted_rows(budget) == [
        (1, "R-7", Decimal("100.10"), Decimal("16.02"), Decimal("116.12"))
    ]
    assert collect_sorted_rows(
        load_snapshot(spark, target)["rejected_budget_rows"], "reason"
    ) == [("bounds:total_estimated",)]


@pytest.mark.parametrize(
    ("second", "reasons"),
    [
        (("R-7", "UCI", Decimal(1)), ["unique:room_number"]),
        (("N-1", "UCI", Decimal(1)), ["unique:room_number"] * 2),
        (("N-2", "Suite", Decimal(-1)), ["check:room_type, check:daily_rate"]),
    ],
)
def test_single_invalid_room_aborts_insert(spark, tmp_path, target, second, reasons):
    source = write_database(tmp_path, rooms=[ROOM])
    assert collect_sorted_rows(
        rooms.insert_rooms(
            spark, source, target, rooms=[("N-1", "UCI", Decimal(5)), second]
        )
    ) == [ROOM]
    assert [
        row.reason
        for row in load_snapshot(spark, target)["refused_new_rooms"].collect()
    ] == reasons


def test_listed_rooms_are_upserted_and_rerun_writes_nothing(spark, tmp_path, target):
    source = write_database(tmp_path, rooms=[ROOM, MAX_RATE_ROOM])
    updates = [("r-7", "UCI", Decimal("2.005")), ("R-7", "Privada", Decimal(3))]
    for outcome in ("inserted", "updated"):
        assert collect_sorted_rows(
            rooms.upsert_listed_rooms(spark, source, target, rooms=updates)
        ) == [
            (7, "R-7", "Privada", 3, "updated"),
            (*MAX_RATE_ROOM, "untouched"),
            (9, "r-7", "UCI", Decimal("2.01"), outcome),
        ]
    assert load_snapshot(spark, target).manifest.version == 1


@pytest.mark.parametrize(
    ("second", "reasons"),
    [
        (("R-7", "UCI", Decimal(5)), ["unique:room_number"] * 2),
        (("N-2", "Suite", Decimal(1)), ["check:room_type"]),
        (("N-2", "UCI", Decimal("99999999.995")), ["bounds:daily_rate"]),
    ],
)
def test_duplicate_room_number_or_invalid_room_aborts_upsert(
    spark, tmp_path, target, second, reasons
):
    source = write_database(tmp_path, rooms=[ROOM])
    updates = [("R-7", "UCI", Decimal(5)), second]
    assert collect_sorted_rows(
        rooms.upsert_listed_rooms(spark, source, target, rooms=updates)
    ) == [(*ROOM, "untouched")]
    assert [
        row.reason
        for row in load_snapshot(spark, target)["refused_listed_rooms"].collect()
    ] == reasons


def test_single_overlong_email_aborts_migration(spark, tmp_path, target):
    patient_rows = [
        (n, str(n), "A", "B", date(2000, 1, 1), None, "x" * n + "@example.com")
        for n in (79, 80)
    ]
    assert (
        collect_sorted_rows(
            patients.migrate_email_domain(
                spark, write_database(tmp_path, patients=patient_rows), target
            )
        )
        == patient_rows
    )
    assert collect_sorted_rows(
        load_snapshot(spark, target)["refused_emails"], "patient_id", "reason"
    ) == [(80, "bounds:email")]


def test_orphan_deletion_keeps_patients_with_appointments_or_admissions(
    spark, tmp_path
):
    source = write_database(
        tmp_path,
        patients=[(1,), (2,), (3,)],
        appointments=[{"patient_id": 1}] * 2,
        admissions=[{"patient_id": 3}],
    )
    assert collect_sorted_rows(
        patients.delete_orphan_patients(spark, source), "patient_id"
    ) == [(1,), (3,)]


def test_merge_duplicates_preserves_child_rows_and_remaps_foreign_keys(
    spark, as_if_huge, tmp_path, target
):
    patient_rows = [(1, "a-1"), (2, "A 1"), (3, "other")]
    appointment_rows = [(n, None, None, [2, 2, 1, 3, 9][n % 5]) for n in range(100)]
    admission_rows = [(1, None, None, "", 2)]
    source = write_database(
        tmp_path / "source",
        patients=patient_rows,
        appointments=appointment_rows,
        admissions=admission_rows,
    )
    with stopped_at_publication():
        patients.merge_duplicate_patients(spark, source, source)
    assert load_snapshot(spark, source)["patients"].count() == 3
    assert collect_sorted_rows(
        patients.merge_duplicate_patients(spark, source, target)
    ) == [
        ("admissions", 1, 1, 2),
        *(
            ("appointments", key, 1 if patient == 2 else patient, patient)
            for key, _, _, patient in appointment_rows
        ),
        ("patients", 1, 1, 1),
        ("patients", 3, 3, 3),
    ]
    assert collect_sorted_rows(
        load_snapshot(spark, target)["merged_patients"], "patient_id", "survivor_id"
    ) == [(2, 1)]


def test_merge_duplicates_keeps_unaffected_files_and_rerun_commits_nothing(
    spark, tmp_path, target
):
    source = write_database(
        tmp_path / "source", patients=[(3, "other")], appointments=[(1, None, None, 3)]
    )
    unaffected_files = {
        name: load_snapshot(spark, source).files(name)
        for name in ("patients", "appointments", "admissions")
    }
    append_parquet_file(source, "patients", [(1, "a-1"), (2, "A 1")])
    append_parquet_file(source, "appointments", [(2, None, None, 2)])
    first, second = (
        collect_sorted_rows(patients.merge_duplicate_patients(spark, source, target))
        for _ in range(2)
    )
    tables = load_snapshot(spark, target)
    assert (
        first == second
        and ("appointments", 2, 1, 2) in first
        and tables.manifest.version == 1
    )
    assert all(
        set(files) <= set(tables.files(name))
        for name, files in unaffected_files.items()
    )


def test_soft_deleted_department_stays_in_table(spark, tmp_path, target):
    source = write_database(
        tmp_path,
        departments=[
            (9, "A", None, True),
            (10, "B", None, True),
            (11, "C", None, None),
        ],
    )
    assert collect_sorted_rows(
        departments.soft_delete_department(spark, source, target), "department_id"
    ) == [(9,)]
    assert [row[3] for row in collect_tables(spark, target)["departments"]] == [
        True,
        False,
        None,
    ]


def test_audit_quarantines_overlong_names_and_appends_on_new_run_id(
    spark, awkward, target
):
    count = appointments.audit_cancelled_appointments(
        spark, awkward, target, before=parse_datetime("2030-01-01")
    ).count()
    rejected = load_snapshot(spark, target)["rejected_audit_rows"].collect()
    assert rejected and all(
        max(len(row.patient_full_name), len(row.doctor_full_name)) == 101
        for row in rejected
    )
    rerun_df = appointments.audit_cancelled_appointments(
        spark, awkward, target, before=parse_datetime("2030-01-01"), run_id="again"
    )
    assert collect_sorted_rows(rerun_df, "audit_id") == [
        (n,) for n in range(1, 2 * count + 1)
    ]


def test_archive_raises_on_already_archived_id(spark, tmp_path):
    old_appointment = (1, parse_datetime("2023-01-01"), "Completada", 1, 1)
    source = write_database(tmp_path, appointments=[old_appointment])
    append_parquet_file(source, "appointments_archive", [old_appointment])
    with pytest.raises(IntegrityError, match="appointment 1"):
        appointments.archive_appointments(spark, source, source)
    assert collect_tables(spark, source, "appointments") == {
        "appointments": [old_appointment]
    }


def test_maintenance_run_resumed_after_each_commit_matches_uninterrupted_run(
    spark, awkward, tmp_path
):
    baseline_target = str(tmp_path / "straight")
    interrupted_target = str(tmp_path / "interrupted")
    maintenance_run(spark, awkward, baseline_target)
    with stopped_at_publication():
        maintenance_run(spark, awkward, interrupted_target)
    for _ in range(11):
        with stopped_at_publication(just_after=True):
            maintenance_run(spark, awkward, interrupted_target)
    maintenance_run(spark, awkward, interrupted_target)
    assert load_snapshot(spark, interrupted_target).manifest.version == 11
    assert collect_tables(spark, interrupted_target) == collect_tables(
        spark, baseline_target
    )


def test_create_tables_adds_only_missing_tables(spark, tmp_path):
    append_parquet_file(tmp_path, "rooms", [ROOM])
    states = set(
        collect_sorted_rows(
            create_tables(spark, tmp_path, tmp_path),
            "table_name",
            "created",
            "row_count",
        )
    )
    assert len(states) == 9 and {
        state for state in states if state[1:] != (True, 0)
    } == {("rooms", False, 1)}
    assert all(
        load_snapshot(spark, tmp_path)[name].schema == TABLES[name].schema
        for name, _, _ in states
    )
    assert create_tables(spark, tmp_path, tmp_path).filter("created").count() == 0
    assert load_snapshot(spark, tmp_path).manifest.version == 1


def test_create_dry_run_reports_declared_schema_for_new_and_existing_tables(
    spark, hospital
):
    report_df = rehearse_creation(spark, hospital)
    state_dfs = [
        report_df.filter(f"start_state = '{state}'") for state in ("empty", "stored")
    ]
    new, existing = (
        collect_sorted_rows(df.drop("start_state", "created", "row_count"))
        for df in state_dfs
    )
    assert new == existing and len(new) == 33
    assert [row[1:] for row in new if row[0] == "doctors"] == [
        ("department_id", 6, "bigint", True, False, None, "departments", False),
        ("doctor_id", 1, "bigint", True, True, None, None, False),
        ("first_name", 2, "string", True, False, 50, None, False),
        ("hire_date", 5, "date", False, False, None, None, True),
        ("last_name", 3, "string", True, False, 50, None, False),
        ("license_number", 4, "string", True, True, 20, None, False),
    ]
    appointment_id_df = report_df.filter("column_name = 'appointment_id'")
    assert collect_sorted_rows(appointment_id_df, "created", "row_count") == [
        (False, 40_000),
        (True, 0),
    ]


def test_truncate_dry_run_starts_each_request_from_source(spark, tmp_path):
    source = write_database(
        tmp_path,
        rooms=[ROOM],
        patients=[(4,), (9,)],
        admissions=[(3,)],
        appointments=[(6,)],
    )
    report_df = rehearse_truncations(
        spark, source, requests=["rooms", "appointments"]
    ).filter("rows_before > 0")
    assert collect_sorted_rows(report_df) == [
        ("appointments", "admissions", False, 1, 1, 4),
        ("appointments", "appointments", True, 1, 0, 1),
        ("appointments", "patients", False, 2, 2, 10),
        ("appointments", "rooms", False, 1, 1, 8),
        ("rooms", "admissions", True, 1, 0, 1),
        ("rooms", "appointments", False, 1, 1, 7),
        ("rooms", "patients", False, 2, 2, 10),
        ("rooms", "rooms", True, 1, 0, 1),
    ]


def test_truncate_cascades_only_to_dependent_tables(spark, awkward, target):
    truncated = dict(
        truncate_tables(spark, awkward, target, names=["departments"]).collect()
    )
    assert truncated == dict.fromkeys(
        ["departments", "doctors", "appointments", "admissions"], 0
    )
    assert collect_tables(spark, target, "patients", "rooms") == collect_tables(
        spark, awkward, "patients", "rooms"
    )
    with pytest.raises(ValueError, match="wards"):
        truncate_tables(spark, awkward, target, names=["wards"])


def test_compaction_merges_directories_and_preserves_rows(spark, target):
    database = Database(spark, target, target)
    for partition in (1, 1, 2):
        df = spark.range(3)
        change = Change(
            append={
                "plain": df,
                "parted": df.selectExpr("id", f"{partition} AS {PARTITION_COLUMN}"),
            }
        )
        before = database.apply("fill", lambda tables, change=change: change)
    compact_tables(spark, target, target, most_folders=1)
    after = load_snapshot(spark, target)
    assert collect_tables(spark, after) == collect_tables(spark, before)
    assert [len(after.stored(name).folders) for name in ("plain", "parted")] == [1, 2]
    assert after.stored("parted").folders_for([2]) == before.stored(
        "parted"
    ).folders_for([2])
