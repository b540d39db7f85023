"""Tests for importing and appending CSV exports from other sites. The corrupt records are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from tests.helpers import (
    append_parquet_file,
    parse_datetime,
    configured,
    collect_tables,
    connect_duckdb,
    collect_sorted_rows,
    get_scan_split_conf,
    stopped_at_publication,
    write_database,
)
from wardloom.plans.loading.appends import append_csv_files, append_csv_to_table
from wardloom.plans.loading.copies import export_csv_round_trip
from wardloom.plans.loading.exports import import_csv_export
from wardloom.plans.maintenance.tables import truncate_tables
from wardloom.sources.database import load_snapshot

NOW = parse_datetime("2023-11-01")
EXISTING_ROWS = {
    "departments": [(7, "Old", None, None)],
    "doctors": [(3, "A", "Stored", "L3", None, 7)],
    "patients": [(5, "D5", "A", "B", date(2000, 1, 1), None, None)],
}


def export_lines(*files):
    """Build ``export_lines`` rows from (export ID, folder, space-separated columns, file ID, text) tuples."""
    line_ids = count(10, 10)
    return [
        (next(line_ids), export_id, folder, columns.split(), file_id, line)
        for export_id, folder, columns, file_id, text in files
        for line in text.split("\n")
    ]


def test_import_overwrites_tables_with_latest_valid_export_and_logs_rejections(
    spark, at_any_size, tmp_path, target
):
    lines = export_lines(
        (1, "departments", "name", 1, "Superseded"),
        (2, "departments", "name", 10, '"NULL"'),
        (2, "departments", "name", 9, "\N{BYTE ORDER MARK}First\n"),
        (
            2,
            "doctors",
            "department_id license_number last_name first_name",
            1,
            "3,L3,Paz,Ana",
        ),
        (
            2,
            "patients",
            "patient_id dni first_name last_name birth_date",
            1,
            "-4,D,A,B,2000-01-01",
        ),
        (2, "rooms", "room_number room_type daily_rate", 1, "R,UCI,1.005"),
        (
            2,
            "admissions",
            "diagnosis patient_id room_id doctor_id",
            1,
            '"a\r\n\nb,-4,1,1\n""c""",-4,1,1\n,-4,1,1',
        ),
        (3, "departments", "name", 1, '"cut\noff'),
        (3, "departments", "name", 2, "Fine"),
        (4, "departments", "name", 1, "Return\r"),
        (5, "departments", "name name", 1, "A,A"),
        (6, "wards", "name", 1, "A"),
        (
            7,
            "doctors",
            "first_name last_name license_number department_id",
            1,
            "A,B,L,7",
        ),
        (8, "departments", "department_id name", 1, "1,A\n1,B\nNULL,C"),
    )
    source = write_database(
        tmp_path / "source",
        **EXISTING_ROWS,
        appointments=[(1, NOW, None, 5, 3)],
        export_lines=lines,
    )
    assert collect_sorted_rows(import_csv_export(spark, source, target)) == [
        ("admissions", 1, 2, 'a\r\n\nb,-4,1,1\n"c"'),
        ("admissions", 2, 2, ""),
        ("departments", 1, 2, "\N{BYTE ORDER MARK}First"),
        ("departments", 2, 2, ""),
        ("departments", 3, 2, "NULL"),
        ("doctors", 1, 2, "Paz"),
        ("patients", -4, 2, "B"),
        ("rooms", 1, 2, "R"),
    ]
    target_tables = collect_tables(spark, target)
    assert target_tables["doctors"] == [(1, "Ana", "Paz", "L3", NOW.date(), 3)]
    assert target_tables["rooms"] == [(1, "R", "UCI", Decimal("1.01"))]
    assert target_tables["export_refusals"] == [
        (3, "departments", "malformed", "quoting", 1),
        (4, "departments", "malformed", "line_break", 1),
        (5, "departments", "malformed", "column_list", 1),
        (6, "wards", "malformed", "column_list", 1),
        (7, "doctors", "foreign_key", "department_id", 1),
        (8, "departments", "primary_key", "department_id", 3),
    ]


def test_import_preserves_existing_tables_when_no_export_is_valid(spark, tmp_path):
    source = write_database(
        tmp_path,
        **EXISTING_ROWS,
        export_lines=export_lines((1, "departments", "", 1, '"')),
    )
    expected = [
        ("departments", 7, None, "Old"),
        ("doctors", 3, None, "Stored"),
        ("patients", 5, None, "B"),
    ]
    assert collect_sorted_rows(import_csv_export(spark, source)) == expected


def test_import_of_realistic_export_matches_stdlib_csv_reader(spark, hospital):
    imported_rows = collect_sorted_rows(
        import_csv_export(spark, hospital).filter("table_name = 'admissions'"),
        "export_id",
        "label",
    )
    (export_id,) = {export_id for export_id, _ in imported_rows}
    sql = f"""SELECT arg_min(column_list, line_id), string_agg(line_text, chr(10) ORDER BY file_id, line_id)
              FROM export_lines WHERE export_id = {export_id} AND folder = 'admissions'"""
    ((columns, text),) = connect_duckdb(hospital).sql(sql).fetchall()
    records = csv.DictReader(io.StringIO(text, newline=""), columns)
    assert [label for _, label in imported_rows] == sorted(
        record["diagnosis"] for record in records
    )


def test_folder_appends_are_sequential_atomic_and_idempotent(spark, tmp_path, target):
    doctor_columns = "first_name last_name license_number department_id"
    lines = export_lines(
        (
            1,
            "appointments",
            "date_time patient_id doctor_id",
            1,
            "2024-01-01 10:00:00,5,4",
        ),
        (1, "doctors", doctor_columns, 1, '"Two\nlines",B,L4,9'),
        (1, "departments", "name", 2, "Second"),
        (1, "departments", "name", 1, "First"),
        (2, "departments", "name", 1, "Fine\nOld"),
        (2, "doctors", doctor_columns, 1, "A,B,L5,10"),
        (
            2,
            "patients",
            "patient_id dni first_name last_name birth_date",
            1,
            "5,D6,A,B,2000-01-01",
        ),
        (2, "wards", "name", 1, "A"),
        (3, "departments", "is_active department_id name", 1, "NULL,10,Late"),
    )
    source = write_database(tmp_path / "source", **EXISTING_ROWS, export_lines=lines)
    for just_after in (False, True):
        with stopped_at_publication(just_after=just_after):
            append_csv_to_table(spark, source, target)
    rejected = (False, None, None, None, None, None)
    assert collect_sorted_rows(append_csv_to_table(spark, source, target)) == [
        (10, 1, "appointments", True, 1, None, None, "Programada", None),
        (20, 1, "doctors", True, 4, None, NOW.date(), None, None),
        (40, 1, "departments", True, 9, True, None, None, None),
        (50, 1, "departments", True, 8, True, None, None, None),
        (60, 2, "departments", *rejected),
        (70, 2, "departments", *rejected),
        (80, 2, "doctors", *rejected),
        (90, 2, "patients", *rejected),
        (100, 2, "wards", *rejected),
        (110, 3, "departments", True, 10, None, None, None, None),
    ]
    assert collect_sorted_rows(
        load_snapshot(spark, target)["csv_refusals"], "load", "reason", "example"
    ) == [
        ("export_lines/2/departments", "unique:name", "Old"),
        ("export_lines/2/doctors", "foreign_key:department_id", "10"),
        ("export_lines/2/patients", "primary_key:patient_id", "5"),
        (
            "export_lines/2/wards",
            "malformed:column_list",
            "line 1 of export_lines/2/wards/1",
        ),
    ]


def test_rerun_loads_new_file_and_reports_line_added_to_loaded_file_as_not_loaded(
    spark, tmp_path, target
):
    def build_department_line(line_id, export_id, file_id, name):
        return line_id, export_id, "departments", ["name"], file_id, name

    source = write_database(
        tmp_path / "source",
        export_lines=[
            build_department_line(1, 1, 1, "A"),
            build_department_line(5, 2, 1, "B"),
        ],
    )
    append_csv_to_table(spark, source, target)
    append_parquet_file(
        source,
        "export_lines",
        [
            build_department_line(2, 1, 1, "Added line"),
            build_department_line(6, 2, 2, "Added file"),
        ],
    )
    for _ in range(2):
        outcomes = collect_sorted_rows(
            append_csv_to_table(spark, source, target), "line_id", "loaded", "row_id"
        )
        assert outcomes == [(1, True, 1), (2, False, None), (5, True, 2), (6, True, 3)]
    snapshot = load_snapshot(spark, target)
    assert collect_sorted_rows(snapshot["departments"], "department_id", "name") == [
        (1, "A"),
        (2, "B"),
        (3, "Added file"),
    ]
    assert collect_sorted_rows(
        snapshot["csv_ledger"].filter("outcome <> 'loaded'"), "path"
    ) == [("export_lines/1/departments/1",)]
    assert snapshot.manifest.version == 2


def test_million_line_record_is_preserved_by_export_import_and_append(spark, tmp_path):
    diagnosis = "x\n" * 1_000_000 + "end"
    patient_line = "5,D5,A,B,2000-01-01"
    lines = export_lines(
        (1, "departments", "department_id name", 1, "7,Old"),
        (
            1,
            "doctors",
            "doctor_id first_name last_name license_number department_id",
            1,
            "3,A,B,L3,7",
        ),
        (
            1,
            "patients",
            "patient_id dni first_name last_name birth_date",
            1,
            patient_line,
        ),
        (1, "rooms", "room_number room_type daily_rate", 1, "R,UCI,1"),
        (
            1,
            "admissions",
            "diagnosis patient_id room_id doctor_id",
            1,
            f'"{diagnosis}",5,1,3',
        ),
    )
    admissions = [(1, NOW, None, diagnosis, 5, 1, 3)]
    source = write_database(
        tmp_path / "source", **EXISTING_ROWS, admissions=admissions, export_lines=lines
    )
    with configured(spark, get_scan_split_conf(4)):
        assert collect_sorted_rows(export_csv_round_trip(spark, source)) == admissions
        assert collect_sorted_rows(
            import_csv_export(spark, source).filter("table_name = 'admissions'"),
            "export_id",
            "label",
        ) == [(1, diagnosis)]
        append_csv_to_table(spark, source, source)
    assert (
        collect_sorted_rows(load_snapshot(spark, source)["admissions"], "diagnosis")
        == [(diagnosis,)] * 2
    )


def test_fixed_file_loads_once_and_reloads_after_truncate(spark, tmp_path, target):
    source = write_database(tmp_path / "source", **EXISTING_ROWS)
    file = tmp_path / "new.csv"

    def append():
        return collect_sorted_rows(
            append_csv_files(
                spark, source, target, table="departments", columns=["name"], files=file
            )
        )

    file.write_text("New\nOne,too many\n")
    assert append() == [("departments", 1, False)]
    file.write_bytes(b"New\r\n")
    assert append() == append() == [("departments", 2, True)]
    truncate_tables(spark, source, target, names=["departments"])
    append()
    assert collect_sorted_rows(load_snapshot(spark, target)["departments"]) == [
        (1, "New", None, True)
    ]


@pytest.mark.parametrize("job", [import_csv_export, append_csv_to_table])
def test_empty_source_returns_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
