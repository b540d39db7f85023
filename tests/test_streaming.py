"""Tests for the streaming jobs. The corrupt records are synthetic test data."""

import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pytest

from tests.helpers import (
    append_parquet_file,
    assert_matches_sql,
    parse_datetime,
    configured,
    collect_sorted_rows,
    stopped_at_publication,
    write_database,
)
from wardloom.plans.loading.admissions import append_admissions, record_discharges
from wardloom.plans.maintenance.storage import compact_tables
from wardloom.sources.database import Change, Database, load_snapshot
from wardloom.sql import get_equivalent_sql
from wardloom.streaming.csv_files import (
    stream_load_admissions_csv,
    watch_admission_files,
)
from wardloom.streaming.feed import (
    stream_ingest_feed,
    stream_merge_appointments,
    stream_quick_cancellations,
)
from wardloom.streaming.totals import (
    stream_department_activity,
    stream_department_revenue,
)

ONE_FILE_PER_BATCH = {"spark.wardloom.maxBatchBytes": "1"}
QUARANTINE_TABLES = {
    stream_ingest_feed: "rejected_appointment_events",
    stream_merge_appointments: "unmerged_appointment_events",
}


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (stream_ingest_feed, "appointment_feed"),
        (stream_merge_appointments, "appointment_feed"),
        (stream_quick_cancellations, "appointment_feed"),
        (stream_department_activity, "appointment_feed"),
        (stream_department_revenue, "admissions"),
    ],
)
def test_result_is_unaffected_by_batching_restarts_and_late_files(
    spark, awkward_rows, tmp_path, target, job, streamed
):
    rows = awkward_rows[streamed]
    source = write_database(
        tmp_path / "source", **{**awkward_rows, streamed: rows[0::3]}
    )
    append_parquet_file(source, streamed, rows[1::3])
    with configured(spark, ONE_FILE_PER_BATCH):
        with stopped_at_publication(just_after=True):
            job(spark, source, target)
        with stopped_at_publication():
            job(spark, source, target)
        append_parquet_file(source, streamed, rows[2::3])
        result_df = job(spark, source, target)
    assert_matches_sql(result_df, source, get_equivalent_sql(job))

    job(spark, source, target)
    tables = load_snapshot(spark, target)
    assert tables.manifest.version == 3
    if job in QUARANTINE_TABLES:
        valid_sql = get_equivalent_sql(stream_ingest_feed)
        invalid_sql = f"SELECT event_id FROM appointment_feed EXCEPT SELECT event_id FROM ({valid_sql})"
        assert_matches_sql(
            tables[QUARANTINE_TABLES[job]]
            .filter("reason IS NOT NULL")
            .select("event_id"),
            source,
            invalid_sql,
        )


def test_late_event_does_not_restore_deleted_row_or_rewrite_other_partitions(
    spark, tmp_path, target
):
    noon = parse_datetime("2023-11-02 12:00")
    other_partition_key = 5_000_000
    source = write_database(
        tmp_path / "source",
        patients=[(1,)],
        doctors=[(1,)],
        appointments=[(1, noon, None, 1, 1), (other_partition_key, noon, None, 1, 1)],
        appointment_feed=[(9, noon, noon, "delete", 1)],
    )

    def get_table_folders():
        return [
            load_snapshot(spark, target).stored(name).folders
            for name in ("appointments", "appointment_versions")
        ]

    stream_merge_appointments(spark, source, target)
    initial_folders = get_table_folders()
    stale_event = (8, noon, noon, "update", 1, noon, "Completada", 1, 1)
    invalid_event = (7, noon, noon, "update", other_partition_key)
    append_parquet_file(source, "appointment_feed", [stale_event, invalid_event])
    assert collect_sorted_rows(
        stream_merge_appointments(spark, source, target), "appointment_id"
    ) == [(other_partition_key,)]
    assert get_table_folders() == initial_folders

    newer_events = [
        (10, noon, noon, "insert", 1, noon, None, 1, 1),
        (11, noon, noon, "delete", other_partition_key),
    ]
    append_parquet_file(source, "appointment_feed", newer_events)
    assert collect_sorted_rows(
        stream_merge_appointments(spark, source, target), "appointment_id"
    ) == [(1,)]


def test_new_or_appended_stays_rewrite_only_affected_month_partition(
    spark, tmp_path, target
):
    def make_stay(admission_id, month):
        return (
            admission_id,
            parse_datetime(f"2023-{month}-01"),
            parse_datetime(f"2023-{month}-03"),
            "",
            1,
            1,
            1,
        )

    source = write_database(
        tmp_path / "source",
        doctors=[{"doctor_id": 1, "department_id": 1}],
        patients=[(1,)],
        rooms=[(1, "R", "UCI", Decimal(10))],
        admissions=[make_stay(1, "01"), make_stay(2, "02")],
    )
    stream_department_revenue(spark, source, target)
    january_folder, february_folder = (
        load_snapshot(spark, target).stored("department_revenue").folders
    )
    append_parquet_file(source, "admissions", [make_stay(3, "02")])
    assert [
        row[-1]
        for row in collect_sorted_rows(stream_department_revenue(spark, source, target))
    ] == [20, 40]
    folders = load_snapshot(spark, target).stored("department_revenue").folders
    assert january_folder in folders and february_folder not in folders

    append_parquet_file(source, "staged_admissions", [(1, *make_stay(None, "01"))])
    append_admissions(spark, source, target)
    for _ in range(2):
        assert [
            row[-1]
            for row in collect_sorted_rows(
                stream_department_revenue(spark, source, target)
            )
        ] == [40, 40]


def test_rewritten_table_cannot_be_streamed(spark, awkward, target):
    record_discharges(spark, awkward, target)
    with pytest.raises(ValueError, match="rewritten"):
        stream_department_revenue(spark, target)


def test_csv_records_are_loaded_or_quarantined_exactly_once_across_restarts(
    spark, awkward, awkward_rows, target
):
    with configured(spark, ONE_FILE_PER_BATCH):
        for commit_number, fail_after_commit in [(1, False), (2, True), (1, False)]:
            with stopped_at_publication(commit_number, just_after=fail_after_commit):
                stream_load_admissions_csv(spark, awkward, target)
        loaded_df = stream_load_admissions_csv(spark, awkward, target)
    assert_matches_sql(
        loaded_df, awkward, get_equivalent_sql(stream_load_admissions_csv)
    )
    records = [
        (load_id, csv_line)
        for _, load_id, table, csv_line in awkward_rows["load_lines"]
        if table == "admissions"
    ]
    malformed_records = collect_sorted_rows(
        load_snapshot(spark, target)["malformed_admissions"], "load_id", "csv_line"
    )
    assert set(malformed_records) <= set(records) and loaded_df.count() + len(
        malformed_records
    ) == len(records)


def test_new_lines_are_loaded_incrementally(spark, tmp_path, target):
    source = write_database(
        tmp_path / "source", load_lines=[(1, 1, "admissions", "NULL,NULL,a,1,1,1")]
    )
    stream_load_admissions_csv(spark, source, target)
    append_parquet_file(
        source,
        "load_lines",
        [(2, 1, "admissions", "NULL,NULL,a,1,1,1"), (3, 2, "admissions", "two\nlines")],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            stream_load_admissions_csv(spark, source, target), "diagnosis"
        ) == [("a",), ("a",)]
    assert collect_sorted_rows(
        load_snapshot(spark, target)["malformed_admissions"], "csv_line"
    ) == [("two\nlines",)]


def test_unclosed_quote_does_not_corrupt_next_record(spark, tmp_path, target):
    load_dir = Path(tmp_path / "inbox" / "load_id=3")
    load_dir.mkdir(parents=True)
    assert watch_admission_files(spark, load_dir.parent, target).count() == 0
    (load_dir / "a.csv").write_text('NULL,NULL,"open,1,1,1\nNULL,NULL,"NULL",1,1,1\n\n')
    assert collect_sorted_rows(
        watch_admission_files(spark, load_dir.parent, target)
    ) == [(3, None, None, "NULL", 1, 1, 1)]
    reasons = collect_sorted_rows(
        load_snapshot(spark, target)["malformed_admissions"], "reason"
    )
    assert reasons == [("malformed:field_count",), ("malformed:quoting",)]


def test_polling_stream_ingests_new_files_after_compaction(spark, tmp_path, target):
    noon = parse_datetime("2023-11-02 12:00")
    source = write_database(
        tmp_path / "source",
        appointment_feed=[(2, noon, noon, "update", 7, noon, "Cancelada")],
    )

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while load_snapshot(spark, target).manifest.version < version:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_quick_cancellations, spark, source, target, poll_seconds=1
        )
        try:
            wait_for_version(1)
            compact_tables(spark, source, target, most_folders=0)
            append_parquet_file(
                source, "appointment_feed", [(1, noon, noon, "insert", 7)]
            )
            wait_for_version(3)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(stream_future.result()) == [(1, 2, 7, noon, noon)]


def test_stream_raises_when_checkpoint_is_missing(spark, empty, target):
    Database(spark, empty, target).apply(
        "stream_ingest_feed", lambda tables: Change(), batch=0
    )
    with pytest.raises(FileNotFoundError, match="_streams"):
        stream_ingest_feed(spark, empty, target)
