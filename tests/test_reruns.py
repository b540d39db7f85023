"""Tests that job reruns are idempotent and that small changes rewrite minimal data."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from tests.helpers import (
    SimulatedJobFailure,
    append_parquet_file,
    parse_datetime,
    collect_tables,
    collect_sorted_rows,
    stopped_at_publication,
    write_database,
)
from wardloom.plans.intake.jobs import admit_from_appointments, process_intake_queue
from wardloom.plans.loading.copies import export_csv_round_trip, read_exported_table
from wardloom.plans.loading.deliveries import bulk_load_all_or_nothing
from wardloom.plans.loading.patients import append_patients
from wardloom.plans.maintenance.appointments import (
    cancel_building_appointments,
    purge_building_cancellations,
)
from wardloom.plans.maintenance.rooms import reprice_rooms
from wardloom.plans.maintenance.run import maintenance_run
from wardloom.plans.maintenance.tables import truncate_tables
from wardloom.plans.maintenance.versions import compare_databases
from wardloom.plans.synthetic.jobs import populate
from wardloom.schema import ROOMS
from wardloom.sources.database import Change, Database, load_snapshot
from wardloom.sources.files import RemotePath

NOON = parse_datetime("2023-11-02 12:00")
ROOM = (7, "R-7", "General", Decimal("100.10"))
DEAREST_ROOM = (8, "R-8", "UCI", Decimal("99999999.99"))


def remove_max_rate_room(spark, source, target):
    Database(spark, source, target).apply(
        "mend",
        lambda tables: Change(
            replace={"rooms": tables["rooms"].filter("room_id <> 8")}
        ),
    )


def test_run_ids_never_expire_and_streams_store_only_latest_batch_id(
    spark, empty, target
):
    database = Database(spark, empty, target)
    with mock.patch.object(Database, "_publish"):
        for i in range(1200):
            database.apply("job", lambda tables: Change(), run_id=str(i))
            database.apply("stream", lambda tables: Change(), batch=i)
    database.apply("job", pytest.fail, run_id="0")
    assert database.apply("stream", pytest.fail, batch=0).manifest.batches == {
        "stream": 1199
    }


def test_rejected_rate_increase_succeeds_on_retry(spark, tmp_path, target):
    source = write_database(tmp_path, rooms=[ROOM, DEAREST_ROOM])
    reprice_rooms(spark, source, target)
    remove_max_rate_room(spark, source, target)
    for _ in range(2):
        assert collect_sorted_rows(
            reprice_rooms(spark, source, target), "daily_rate"
        ) == [(Decimal("105.11"),)]
    assert load_snapshot(spark, target)["refused_room_rates"].count() == 0


def test_resumed_maintenance_run_does_not_retry_rejected_change(
    spark, tmp_path, target
):
    source = write_database(tmp_path, rooms=[ROOM, DEAREST_ROOM])
    with stopped_at_publication(7):
        maintenance_run(spark, source, target)
    remove_max_rate_room(spark, source, target)
    maintenance_run(spark, source, target)
    assert ROOM in collect_tables(spark, target, "rooms")["rooms"]


@pytest.mark.parametrize(
    ("renew", "options"),
    [
        (truncate_tables, {"names": ["all"]}),
        (populate, {"tier": "leve"}),
        (bulk_load_all_or_nothing, {}),
    ],
)
def test_append_reinserts_rows_after_table_reset(
    spark, tmp_path, target, renew, options
):
    staged_patient = (1, None, "staged", "A", "B", date(2000, 1, 1))
    source = write_database(
        tmp_path,
        staged_patients=[staged_patient],
        load_lines=[(1, 1, "departments", "1,A,NULL,True")],
    )
    append_patients(spark, source, target)
    renew(spark, source, target, **options)
    (logged_row,) = collect_sorted_rows(
        append_patients(spark, source, target), "patient_id", "dni"
    )
    stored_rows = collect_sorted_rows(
        load_snapshot(spark, target)["patients"], "patient_id", "dni"
    )
    assert logged_row == stored_rows[-1] == (len(stored_rows), "staged")


def test_failed_export_can_be_retried_with_same_target(spark, tmp_path, target):
    source = write_database(tmp_path / "source", rooms=[ROOM])
    export_csv_round_trip(spark, source, target)
    append_parquet_file(source, "rooms", [DEAREST_ROOM])
    with mock.patch.object(
        RemotePath, "move_into", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        export_csv_round_trip(spark, source, target)
    assert collect_sorted_rows(read_exported_table(spark, target, ROOMS)) == [ROOM]
    export_csv_round_trip(spark, source, target)
    assert collect_sorted_rows(read_exported_table(spark, target, ROOMS)) == [
        ROOM,
        DEAREST_ROOM,
    ]


def test_empty_queue_writes_no_data_files(spark, tmp_path, target):
    source = write_database(tmp_path / "source", appointments=[(1, NOON, None, 1, 1)])
    for _ in range(2):
        assert process_intake_queue(spark, source, target).count() == 0
    assert (
        not list(Path(target).rglob("*.parquet"))
        and load_snapshot(spark, target).manifest.version == 1
    )


def test_admission_is_idempotent_and_rewrites_only_affected_appointment_file(
    spark, as_if_huge, tmp_path, target
):
    requests = [(1, "from_appointment", NOON, 2)]
    source = write_database(
        tmp_path / "a b",
        rooms=[DEAREST_ROOM],
        appointments=[(1, NOON)],
        intake_requests=requests,
    )
    (unaffected_file,) = load_snapshot(spark, source).files("appointments")
    append_parquet_file(source, "appointments", [(2, NOON, None, 1, 1), (3, NOON)])
    for _ in range(2):
        assert collect_sorted_rows(
            admit_from_appointments(spark, source, target), "status"
        ) == [("Completada",)]
    tables = load_snapshot(spark, target)
    assert tables.manifest.version == 1 and unaffected_file in tables.files(
        "appointments"
    )
    assert collect_sorted_rows(tables["appointments"], "appointment_id", "status") == [
        (1, None),
        (2, "Completada"),
        (3, None),
    ]
    changes_df = compare_databases(spark, source, newer=target).filter(
        "table_name = 'appointments'"
    )
    assert collect_sorted_rows(changes_df) == [
        ("appointments", "2", "status", "update", None, "Completada")
    ]


def test_only_first_change_rewrites_entire_appointments_table(
    spark, as_if_huge, tmp_path, target
):
    statuses = ["Programada", "Programada", "Completada", None]
    source = write_database(
        tmp_path / "source",
        departments=[(1, "A", "Edificio C")],
        doctors=[{"doctor_id": 0, "department_id": 1}],
        appointments=[(n, NOON, status, 1, n) for n, status in enumerate(statuses)],
    )
    cancel_building_appointments(spark, source, target)
    files_before_purge = set(load_snapshot(spark, target).files("appointments"))
    remaining_df = purge_building_cancellations(
        spark, source, target, location="Edificio C"
    )
    assert collect_sorted_rows(remaining_df, "appointment_id") == [(1,), (2,), (3,)]
    assert set(load_snapshot(spark, target).files("appointments")) == {
        file for file in files_before_purge if "Cancelada" not in file
    }
