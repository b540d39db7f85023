"""Tests that table layouts preserve results while reducing reads, shuffles and writes."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    LARGE_TABLE_CONF,
    FULL_PLAN_CONF,
    append_parquet_file,
    assert_matches_sql,
    parse_datetime,
    configured,
    collect_tables,
    executed_plans,
    get_executed_plan,
    collect_sorted_rows,
    find_shuffled_scans,
    stopped_at_publication,
    write_database,
)
from wardloom.catalog import JOBS
from wardloom.plans.intake.jobs import admit_from_appointments, register_and_book
from wardloom.plans.loading.admissions import append_admissions, record_discharges
from wardloom.plans.loading.appends import append_csv_files
from wardloom.plans.loading.patients import append_patients, upsert_patients
from wardloom.plans.maintenance.rooms import NEW_WING, upsert_rooms
from wardloom.plans.maintenance.run import maintenance_run
from wardloom.plans.maintenance.storage import compact_tables, organize_tables
from wardloom.plans.quality.staged import check_unique_dni
from wardloom.plans.reports.people import patient_lookup
from wardloom.plans.reports.rooms import room_lookup
from wardloom.plans.rewrites import read_appointment_partitions
from wardloom.sources.database import Change, Database, load_snapshot
from wardloom.sources.layouts import has_layout, build_month_partition_filter
from wardloom.sql import get_equivalent_sql
from wardloom.streaming.feed import stream_ingest_feed
from wardloom.streaming.totals import stream_department_revenue

LAYOUT_TABLES = ["appointments", "admissions", "patients", "rooms"]
NOON = parse_datetime("2023-10-02 12:00")


@pytest.fixture(scope="module")
def organized(spark, awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("organized") / "it's here")
    organize_tables(spark, awkward, output_dir)
    return output_dir


def test_organize_tables_preserves_rows_and_leaves_no_catalog_tables(
    spark, awkward, organized
):
    assert collect_tables(spark, organized, *LAYOUT_TABLES) == collect_tables(
        spark, awkward, *LAYOUT_TABLES
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize(
    "name", ["merge_duplicate_patients", "admit_from_appointments", "inbound_run"]
)
def test_multi_table_jobs_match_sql_on_organized_tables(
    spark, as_if_huge, awkward, organized, name
):
    assert_matches_sql(
        JOBS[name](spark, organized), awkward, get_equivalent_sql(JOBS[name])
    )


def test_maintenance_run_preserves_table_layouts(spark, awkward, organized, target):
    assert_matches_sql(
        maintenance_run(spark, organized, target),
        awkward,
        get_equivalent_sql(maintenance_run),
    )
    tables = load_snapshot(spark, target)
    unorganized_files = {
        name: [file for file in tables.files(name) if not has_layout(file)]
        for name in LAYOUT_TABLES
    }
    appended_rooms = collect_sorted_rows(
        tables.read("rooms", unorganized_files.pop("rooms")), "room_number"
    )
    assert not any(unorganized_files.values()) and appended_rooms == [
        room[:1] for room in NEW_WING
    ]


@pytest.mark.parametrize(
    ("append", "change", "table"),
    [
        (append_admissions, record_discharges, "admissions"),
        (append_patients, upsert_patients, "patients"),
    ],
)
def test_large_append_is_bucketed_and_not_shuffled_by_next_update(
    spark, organized, tmp_path, append, change, table
):
    small_target = f"{tmp_path}/small"
    large_target = f"{tmp_path}/large"
    append(spark, organized, small_target)
    assert not all(map(has_layout, load_snapshot(spark, small_target).files(table)))
    change(spark, small_target, small_target)
    with configured(spark, LARGE_TABLE_CONF):
        append(spark, organized, large_target)
        files = set(load_snapshot(spark, large_target).files(table))
        assert files > set(load_snapshot(spark, organized).files(table)) and all(
            map(has_layout, files)
        )
        with executed_plans(spark) as plans:
            change(spark, large_target, large_target)
    assert not [
        scan
        for plan in plans
        for scan in find_shuffled_scans(plan)
        if f"/{table}" in scan
    ]
    assert collect_tables(spark, large_target, table) == collect_tables(
        spark, small_target, table
    )


def test_large_intake_queue_preserves_patient_and_appointment_layouts(
    spark, as_if_huge, awkward, organized, target
):
    assert_matches_sql(
        register_and_book(spark, organized, target),
        awkward,
        get_equivalent_sql(register_and_book),
    )
    for name in ("patients", "appointments"):
        files = set(load_snapshot(spark, target).files(name))
        assert files > set(load_snapshot(spark, organized).files(name)) and all(
            map(has_layout, files)
        )


def test_large_csv_append_supports_partition_pruning(
    spark, as_if_huge, organized, tmp_path, target
):
    patient_id, doctor_id = (
        load_snapshot(spark, organized)["admissions"]
        .select("patient_id", "doctor_id")
        .first()
    )
    (csv_path := tmp_path / "visits.csv").write_text(
        "".join(
            f"2031-0{month}-01 09:00:00,{patient_id},{doctor_id}\n"
            for month in (1, 1, 2)
        )
    )
    columns = ["date_time", "patient_id", "doctor_id"]
    append_csv_files(
        spark, organized, target, table="appointments", columns=columns, files=csv_path
    )
    february = parse_datetime("2031-02-01 09:00")
    pruned_df = read_appointment_partitions(
        load_snapshot(spark, target), build_month_partition_filter(february, february)
    )
    assert collect_sorted_rows(pruned_df, "date_time", "status") == [
        (february, "Programada")
    ]


def test_upsert_rooms_rerun_writes_nothing(spark, awkward, target):
    first, second = (
        collect_sorted_rows(upsert_rooms(spark, awkward, target)) for _ in range(2)
    )
    assert (
        second
        == [(*room, outcome.replace("inserted", "updated")) for *room, outcome in first]
        != first
    )
    assert load_snapshot(spark, target).manifest.version == 1


@pytest.mark.parametrize(
    ("name", "pruning"),
    [
        (
            "monthly_appointment_share",
            r"in_month#\d+ >= 202301.*in_month#\d+ <= 202312",
        ),
        ("department_performance", r"in_status#\d+ = Completada"),
        (
            "archive_appointments",
            r"in_month#\d+ <= 202303.*in_status#\d+ IN \(Completada,Cancelada\)",
        ),
        (
            "audit_cancelled_appointments",
            r"in_month#\d+ <= 202305.*in_status#\d+ = Cancelada",
        ),
        ("purge_building_cancellations", r"in_status#\d+ = Cancelada"),
        ("cancel_building_appointments", r"in_status#\d+ = Programada"),
    ],
)
def test_jobs_prune_month_and_status_partitions(
    spark, awkward, organized, name, pruning
):
    with executed_plans(spark) as plans:
        result = JOBS[name](spark, organized)
        plans.append(get_executed_plan(result))
    assert any(
        re.search(rf"PartitionFilters: \[[^\]]*{pruning}", plan) for plan in plans
    )
    assert_matches_sql(result, awkward, get_equivalent_sql(JOBS[name]))


@pytest.mark.parametrize(
    "small_bytes", [0, 10**7], ids=["large_change", "small_change"]
)
@pytest.mark.parametrize(
    ("job", "table"), [(record_discharges, "admissions"), (upsert_patients, "patients")]
)
def test_keyed_update_does_not_shuffle_stored_rows_and_rerun_writes_nothing(
    spark, as_if_huge, awkward, organized, target, job, table, small_bytes
):
    more_partitions_than_buckets = {
        "spark.sql.shuffle.partitions": "11",
        "spark.wardloom.smallInputBytes": small_bytes,
    }
    with configured(spark, more_partitions_than_buckets), executed_plans(
        spark
    ) as plans:
        result = job(spark, organized, target)
        plans.append(get_executed_plan(result))
    assert (
        sum("Bucketed: true" in plan and "SortMergeJoin" in plan for plan in plans) == 2
    )
    shuffled_scans = [scan for plan in plans for scan in find_shuffled_scans(plan)]
    assert shuffled_scans and not [
        scan for scan in shuffled_scans if f"/{table}" in scan
    ]
    assert_matches_sql(result, awkward, get_equivalent_sql(job))

    files = sorted(Path(target).rglob("*"))
    assert collect_sorted_rows(
        job(spark, organized, target).drop("outcome")
    ) == collect_sorted_rows(result.drop("outcome"))
    assert sorted(Path(target).rglob("*")) == files


def test_large_update_buckets_rows_and_next_update_rewrites_only_affected_bucket(
    spark, as_if_huge, tmp_path
):
    admissions = [(key, NOON) for key in range(99)]
    source = write_database(
        tmp_path, admissions=admissions, staged_admissions=[(1, 1, None, NOON)]
    )
    append_parquet_file(source, "admissions", [(100, NOON), (101, NOON)])

    def discharge_and_list_rewritten_dirs(row_id, admission_id):
        append_parquet_file(
            source, "staged_admissions", [(row_id, admission_id, None, NOON)]
        )
        before = set(load_snapshot(spark, source).files("admissions"))
        record_discharges(spark, source, source)
        return [
            Path(file).parent.name
            for file in before - set(load_snapshot(spark, source).files("admissions"))
        ]

    assert discharge_and_list_rewritten_dirs(2, 2) == ["admissions.parquet"]
    assert [
        name.partition("=")[0] for name in discharge_and_list_rewritten_dirs(3, 3)
    ] == ["bucket_of_8_by_admission_id"]
    assert discharge_and_list_rewritten_dirs(4, 100) == ["admissions.parquet"]
    assert discharge_and_list_rewritten_dirs(5, 101) == [
        "bucket_of_8_by_admission_id=5"
    ]
    admissions = load_snapshot(spark, source)["admissions"]
    assert collect_sorted_rows(
        admissions.dropna(subset="discharge_date"), "admission_id"
    ) == [(1,), (2,), (3,), (100,), (101,)]
    assert admissions.count() == 101


def test_small_upsert_rewrites_only_file_with_changed_patient(spark, tmp_path, target):
    patients = [
        (key, f"D{key}", "A", "B", date(2000, 1, 1), None, None) for key in range(1, 5)
    ]
    staged = [
        (1, *patients[0]),
        (2, None, "D3", "New", *patients[2][3:]),
        (3, None, "D9", *patients[0][2:]),
    ]
    source = write_database(tmp_path, patients=patients[:2], staged_patients=staged)
    (unchanged_file,) = load_snapshot(spark, source).files("patients")
    append_parquet_file(source, "patients", patients[2:])
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            upsert_patients(spark, source, target), "patient_id", "outcome"
        )
    ]
    assert outcomes == ["unchanged", "unchanged", "updated", "unchanged", "inserted"]
    assert unchanged_file in load_snapshot(spark, target).files("patients")
    assert (
        collect_sorted_rows(upsert_patients(spark, source, target), "outcome")
        == [("unchanged",)] * 5
    )


@pytest.mark.parametrize(
    ("job", "status"),
    [(admit_from_appointments, "Completada"), (register_and_book, "Programada")],
)
def test_intake_jobs_report_written_status_without_scanning_appointments(
    spark, awkward, target, job, status
):
    with configured(spark, FULL_PLAN_CONF):
        result = job(spark, awkward, target)
        assert get_executed_plan(result).count(
            "FileScan"
        ) == 1 and "/intake_log" in get_executed_plan(result)
    reported = set(
        collect_sorted_rows(result.dropna(subset="status"), "appointment_id", "status")
    )
    assert {reported_status for _, reported_status in reported} == {status}
    assert reported <= set(
        collect_sorted_rows(
            load_snapshot(spark, target)["appointments"], "appointment_id", "status"
        )
    )


def measure_bytes_read(spark, action):
    statistics = (
        getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        .getGlobalStorageStatistics()
        .get("file")
    )
    # Disable vectored reads because Hadoop does not count them in bytesRead.
    with configured(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = statistics.getLong("bytesRead")
        result = action()
    return statistics.getLong("bytesRead") - bytes_before, result


@pytest.mark.parametrize("job", [room_lookup, patient_lookup, check_unique_dni])
def test_point_lookups_skip_most_row_groups_with_bloom_filters(spark, tmp_path, job):
    keys_df = spark.range(0, 320_000, numPartitions=32).select(
        "id", F.md5(F.col("id").cast("string")).alias("key")
    )
    lookup_keys = [key for _, key in keys_df.filter("id IN (5, 200000)").collect()] + [
        "8 absent"
    ]
    requests = [
        {"request_id": n, "row_id": n, "dni": key, "room_number": key}
        for n, key in enumerate(lookup_keys)
    ]
    source = write_database(
        tmp_path, intake_requests=requests, staged_patients=requests
    )
    name, columns = (
        ("rooms", ("room_id", "room_number"))
        if job is room_lookup
        else ("patients", ("patient_id", "dni"))
    )
    Database(spark, source, source).apply(
        "fill", lambda tables: Change(replace={name: keys_df.toDF(*columns)})
    )

    with configured(spark, {"spark.wardloom.smallInputBytes": "100000"}):
        bloom_bytes, bloom_rows = measure_bytes_read(
            spark, lambda: collect_sorted_rows(job(spark, source))
        )
        with configured(spark, {"parquet.filter.bloom.enabled": "false"}):
            baseline_bytes, baseline_rows = measure_bytes_read(
                spark, lambda: collect_sorted_rows(job(spark, source))
            )
    assert (
        bloom_rows == baseline_rows
        and len(bloom_rows) == 2
        and bloom_bytes < baseline_bytes / 3
    )


def test_compaction_reduces_file_count_preserves_rows_and_is_idempotent(
    spark, tmp_path, target
):
    source = write_database(tmp_path, rooms=[(1, "R")])
    for batch in range(12):
        append_parquet_file(
            source,
            "admissions",
            [(n, NOON, None, f"{hash((n, batch))} NULL") for n in range(500)] * 2,
        )

    def compact():
        report = compact_tables(
            spark, source, target, names=["rooms", "admissions"], file_bytes=60_000
        )
        return collect_sorted_rows(
            report,
            "table_name",
            "row_count",
            "rewritten",
            "files_before",
            "folders_after",
            "files_after",
        )

    with stopped_at_publication():
        compact()
    (*_, n_files), _ = first_report = compact()
    assert (
        first_report
        == [("admissions", 12_000, True, 13, 1, n_files), ("rooms", 1, False, 1, 1, 1)]
        and 1 < n_files < 6
    )
    assert compact()[0] == ("admissions", 12_000, False, n_files, 1, n_files)
    assert collect_tables(spark, target, "admissions") == collect_tables(
        spark, source, "admissions"
    )
    assert load_snapshot(spark, target).manifest.version == 1


def test_compaction_preserves_layout(spark, organized, target):
    append_admissions(spark, organized, target)
    before = collect_tables(spark, target, "admissions")
    assert collect_sorted_rows(
        compact_tables(spark, target, target, names=LAYOUT_TABLES).filter("rewritten"),
        "table_name",
    ) == [("admissions",)]
    assert all(
        "bucket_of_8" in file
        for file in load_snapshot(spark, target).files("admissions")
    )
    assert collect_tables(spark, target, "admissions") == before


def test_appends_and_micro_batches_stay_idempotent_after_compaction(
    spark, awkward, tmp_path
):
    def run_jobs_twice(target, after_each_job):
        for job in (
            stream_department_revenue,
            append_admissions,
            stream_ingest_feed,
        ) * 2:
            job(spark, awkward, target)
            after_each_job(target)
        return collect_tables(spark, target)

    def compact(target):
        compact_tables(
            spark,
            awkward,
            target,
            names=["admissions", "appointment_feed"],
            most_folders=0,
        )

    baseline = run_jobs_twice(f"{tmp_path}/plain", lambda target: None)
    compacted = run_jobs_twice(f"{tmp_path}/compacted", compact)
    assert compacted.pop("appointment_feed") and compacted == baseline
