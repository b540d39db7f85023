"""Tests for the loading jobs. All corrupt records are synthetic test data."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.helpers import (
    LARGE_TABLE_CONF,
    parse_datetime,
    configured,
    collect_tables,
    connect_duckdb,
    collect_sorted_rows,
    stopped_at_publication,
    write_database,
)
from wardloom.operators.validation import IntegrityError
from wardloom.plans.loading import admissions, copies, deliveries, patients
from wardloom.plans.quality.stored import check_stored_tables
from wardloom.schema import CORE_TABLES
from wardloom.sources.database import load_snapshot

CORE_TABLE_NAMES = [table.name for table in CORE_TABLES]


@pytest.mark.parametrize(
    ("job", "table", "rejected"),
    [
        (patients.append_patients, "patients", "rejected_new_patients"),
        (admissions.append_admissions, "admissions", "rejected_new_admissions"),
    ],
)
def test_each_row_is_appended_or_rejected_exactly_once(
    spark, awkward, awkward_rows, target, job, table, rejected
):
    with stopped_at_publication():
        job(spark, awkward, target)
    log = collect_sorted_rows(job(spark, awkward, target))
    assert collect_sorted_rows(job(spark, awkward, target)) == log

    tables = load_snapshot(spark, target)
    before = sorted(awkward_rows[table])
    after = collect_sorted_rows(tables[table])
    reasons = [row.reason for row in tables[rejected].collect()]
    assert after[: len(before)] == before and len(after) > len(before)
    assert all(reasons)
    assert len(after) - len(before) + len(reasons) == sum(
        row[1] is None for row in awkward_rows[f"staged_{table}"]
    )


def test_upsert_patients_is_idempotent(spark, awkward, target):
    assert {
        row.outcome
        for row in patients.upsert_patients(spark, awkward, target).collect()
    } == {
        "inserted",
        "updated",
        "unchanged",
    }
    after_first_run = collect_tables(
        spark, target, "patients", "rejected_patient_records"
    )
    assert {
        row.outcome
        for row in patients.upsert_patients(spark, awkward, target).collect()
    } == {"unchanged"}
    assert collect_tables(spark, target, *after_first_run) == after_first_run


def test_invalid_discharge_notice_does_not_override_earlier_valid_notice(
    spark, tmp_path, target
):
    notices = [
        (1, 5, None, parse_datetime("2023-01-03")),
        (2, 5, None, parse_datetime("2023-01-01")),
        (3, 6, None, parse_datetime("2023-01-03")),
        (4, 5),
    ]
    source = write_database(
        tmp_path,
        admissions=[(5, parse_datetime("2023-01-02"))],
        staged_admissions=notices,
    )
    for _ in range(2):
        assert admissions.record_discharges(
            spark, source, target
        ).first().discharge_date == parse_datetime("2023-01-03")
    assert collect_sorted_rows(
        load_snapshot(spark, target)["rejected_discharge_notices"], "row_id", "reason"
    ) == [
        (2, "check:discharge_date"),
        (3, "foreign_key:admission_id"),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (deliveries.load_patients_csv, "patients"),
        (deliveries.load_appointments_csv, "appointments"),
    ],
)
def test_each_record_is_loaded_or_quarantined_with_raw_text(
    spark, awkward, awkward_rows, target, job, table
):
    loaded_ids = {row.line_id for row in job(spark, awkward, target).collect()}
    malformed = [
        (key, text)
        for key, _, name, text in awkward_rows["load_lines"]
        if name == table and key not in loaded_ids
    ]
    assert (
        malformed
        and collect_sorted_rows(
            load_snapshot(spark, target)[f"malformed_{table}"], "line_id", "csv_line"
        )
        == malformed
    )


def test_bulk_load_preserves_file_order_and_rejects_invalid_deliveries(
    spark, as_if_huge, awkward_rows, tmp_path, target
):
    lines = awkward_rows["load_lines"]
    valid_source = write_database(tmp_path / "sound", load_lines=lines)
    with stopped_at_publication(2):
        deliveries.bulk_load_all_or_nothing(spark, valid_source, target)
    assert collect_tables(spark, target) == dict.fromkeys(CORE_TABLE_NAMES, [])

    deliveries.bulk_load_all_or_nothing(spark, valid_source, target)
    loaded = collect_tables(spark, target, *CORE_TABLE_NAMES)
    timestamps = [
        parse_datetime(text.split(",")[0])
        for _, load_id, table, text in lines
        if (load_id, table) == (5, "appointments")
    ]
    assert [row[:2] for row in loaded["appointments"]] == list(
        enumerate(timestamps, start=1)
    )
    assert loaded["patients"] == [(7, "NULL", "", "Paz", date(2020, 2, 29), None, "")]
    assert loaded["rooms"] == [(1, "R1", "UCI", Decimal("100.01"))]

    duplicate_room_lines = [
        (1, 9, "rooms", "1,R1,UCI,1"),
        (2, 9, "rooms", "2,R1,UCI,1"),
    ]
    invalid_source = write_database(
        tmp_path / "faulty", load_lines=duplicate_room_lines
    )
    assert collect_sorted_rows(
        deliveries.bulk_load_all_or_nothing(spark, invalid_source, target)
    ) == [(9, "rooms", 2, False, 0)]
    assert collect_tables(spark, target, *CORE_TABLE_NAMES) == loaded
    assert collect_tables(spark, target, "load_refusals") == {
        "load_refusals": [(9, "rooms", "unique", "room_number", 2)]
    }


def test_csv_load_assigns_ids_in_natural_file_order_across_splits(
    spark, tmp_path, target
):
    files = {
        "departments/all.csv": "1,One,NULL,True\n",
        "doctors/all.csv": "1,A,B,L1,NULL,1\r\n",
        "patients/all.csv": "1,D1,A,B,2000-01-01,NULL,NULL",
        **{
            f"appointments/part{day}.csv": "".join(
                f"2023-01-{day:02} 00:{n:02}:00,NULL,1,1\n" for n in range(60)
            )
            for day in (9, 10)
        },
    }
    for name, text in files.items():
        path = tmp_path / "in" / "load_id=1" / f"target_table={name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert all(
            row.accepted
            for row in deliveries.load_csv_deliveries(
                spark, tmp_path / "in", target
            ).collect()
        )
    loaded = collect_sorted_rows(
        load_snapshot(spark, target)["appointments"], "date_time", "appointment_id"
    )
    assert [key for _, key in loaded] == list(range(1, 121))


def test_csv_export_round_trips_and_corrupt_export_is_rejected(
    spark, hospital, tmp_path, target
):
    export_dir = tmp_path / "export"
    copies.export_csv_round_trip(spark, hospital, export_dir)
    copies.load_csv_export(spark, export_dir, target)
    original = collect_tables(spark, hospital, *CORE_TABLE_NAMES)
    assert collect_tables(spark, target, *CORE_TABLE_NAMES) == original

    extra_file = Path(export_dir) / "rooms" / "extra.csv"
    extra_file.write_text("1,another,UCI,1\n")
    with pytest.raises(
        IntegrityError, match="rooms:primary_key:room_id is broken by 2 rows"
    ):
        copies.load_csv_export(spark, export_dir, target)
    extra_file.write_text("one,another,UCI,1\n")
    with pytest.raises(Exception, match="malformed:room_id in .*extra.csv"):
        copies.load_csv_export(spark, export_dir, target)
    assert load_snapshot(spark, target).manifest.version == 1


def test_sample_contains_exactly_the_rows_of_sampled_patients(
    spark, awkward, awkward_rows, target
):
    counts = collect_sorted_rows(
        copies.sample_consistent_database(spark, awkward, target, fraction=0.5)
    )
    sampled_ids = {row[0] for row in counts}
    expected = {name: sorted(awkward_rows[name]) for name in CORE_TABLE_NAMES}
    for name, patient_id_index in [
        ("patients", 0),
        ("appointments", 3),
        ("admissions", 4),
    ]:
        expected[name] = [
            row for row in expected[name] if row[patient_id_index] in sampled_ids
        ]
    assert collect_tables(spark, target, *CORE_TABLE_NAMES) == expected
    appointment_counts = Counter(row[3] for row in expected["appointments"])
    admission_counts = Counter(row[4] for row in expected["admissions"])
    assert counts == [
        (key, appointment_counts[key], admission_counts[key])
        for key in sorted(sampled_ids)
    ]
    with configured(spark, LARGE_TABLE_CONF):
        assert (
            collect_sorted_rows(
                copies.sample_consistent_database(spark, awkward, fraction=0.5)
            )
            == counts
        )


def test_samples_about_ten_percent_of_low_and_high_ids(spark, hospital):
    sampled_ids = {
        row.patient_id
        for row in copies.sample_consistent_database(spark, hospital).collect()
    }
    ids = [
        key
        for (key,) in connect_duckdb(hospital)
        .sql("SELECT patient_id FROM patients ORDER BY 1")
        .fetchall()
    ]
    for subset in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        assert abs(
            len(sampled_ids.intersection(subset)) - 0.1 * len(subset)
        ) <= 4 * math.sqrt(0.09 * len(subset))


def test_check_stored_tables_reports_every_constraint_violation_type(
    spark, at_any_size, tmp_path, target
):
    source = write_database(
        tmp_path,
        departments=[(1, "Same"), (2, "Same"), (3, "same", "x" * 51), (None, "Other")],
        doctors=[(1, "A", "B", "L1", None, 3), (1, "A", None, "L2", None, 4)],
        rooms=[(1, "R", "Suite", Decimal("-0.01"))],
        admissions=[
            (8, parse_datetime("2023-01-02"), parse_datetime("2023-01-01"), "", 1, 1, 1)
        ],
    )
    scorecard = collect_sorted_rows(check_stored_tables(spark, source, target))
    assert {
        ("departments", "unique", "name", 4, 2),
        ("patients", "check", "gender", 0, 0),
    } < set(scorecard)
    assert sum(row[-1] for row in scorecard) == 12
    violations_df = load_snapshot(spark, target)["stored_violations"]
    assert collect_sorted_rows(
        violations_df, "table_name", "row_key", "kind", "column_name"
    ) == [
        ("admissions", 8, "check", "discharge_date"),
        ("admissions", 8, "foreign_key", "patient_id"),
        ("departments", None, "primary_key", "department_id"),
        ("departments", 1, "unique", "name"),
        ("departments", 2, "unique", "name"),
        ("departments", 3, "bounds", "location"),
        ("doctors", 1, "foreign_key", "department_id"),
        ("doctors", 1, "not_null", "last_name"),
        ("doctors", 1, "primary_key", "doctor_id"),
        ("doctors", 1, "primary_key", "doctor_id"),
        ("rooms", 1, "check", "daily_rate"),
        ("rooms", 1, "check", "room_type"),
    ]
