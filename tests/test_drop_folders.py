"""Tests for exactly-once batch file ingestion. All personal data and invalid records are synthetic."""

import os
import random
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from tests.helpers import (
    collect_tables,
    counted_jobs,
    collect_sorted_rows,
    stopped_at_publication,
    write_database,
    executed_plans,
)
from tests.plain_loader import ReferenceLoader
from wardloom import cli
from wardloom.plans.loading import verdicts
from wardloom.plans.loading.appends import append_csv_files, load_drop_folders
from wardloom.plans.maintenance.storage import compact_tables
from wardloom.plans.maintenance.tables import create_tables
from wardloom.sources.database import load_snapshot

DOCTOR_COLUMNS = ["first_name", "last_name", "license_number", "department_id"]
EXISTING_ROWS = {
    "departments": [(7, "Old", None, None)],
    "doctors": [(3, "A", "B", "L3", None, 7)],
    "patients": [(5, "D5", "A", "B", date(2000, 1, 1), None, None)],
}


@pytest.fixture
def source(tmp_path):
    return write_database(tmp_path / "source", **EXISTING_ROWS)


@pytest.fixture
def drop(tmp_path):
    (tmp_path / "drop [1]").mkdir()
    return tmp_path / "drop [1]"


@pytest.fixture
def run(spark, source, target, drop):
    """Return a function that loads department names from the drop folder and reports each file's outcome."""

    def load_folder(folder=drop, **options):
        report_df = load_drop_folders(
            spark,
            source,
            target,
            folders=[(folder, "departments", ["name"])],
            **options,
        )
        return {
            Path(row.path).name: (row.outcome, row.is_loaded, row.min_id, row.max_id)
            for row in report_df.collect()
        }

    return load_folder


def names(spark, target):
    return [
        name
        for _, name, *_ in collect_tables(spark, target, "departments")["departments"]
    ]


def test_loads_new_files_in_natural_order_and_skips_loaded_files(
    spark, run, drop, target
):
    (drop / "f10 {a,b}%20.csv").write_text("C\n")
    (drop / "f9.csv").write_text('\N{BYTE ORDER MARK}A\r\n"B\nB"')
    (drop / "_uploading.csv").write_text("Half")
    assert run() == {
        "f9.csv": ("loaded", True, 8, 9),
        "f10 {a,b}%20.csv": ("loaded", True, 10, 10),
    }
    (drop / "f1.csv").write_text("D\n")
    rerun_outcomes = run()
    assert rerun_outcomes.pop("f1.csv") == ("loaded", True, 11, 11) and set(
        rerun_outcomes.values()
    ) == {("skipped", True, None, None)}
    compact_tables(spark, target, target)
    version = load_snapshot(spark, target).manifest.version
    assert (
        set(run().values())
        == set(run(reread=True).values())
        == {("skipped", True, None, None)}
    )
    assert names(spark, target) == ["Old", "A", "B\nB", "C", "D"]
    assert load_snapshot(spark, target).manifest.version == version


def test_equivalent_paths_do_not_reload_file(spark, run, drop, tmp_path, target):
    (drop / "a.csv").write_text("A\n")
    (tmp_path / "link").symlink_to(drop)
    run()
    equivalent_paths = [
        f"{drop}/",
        f"file://{drop}",
        f"{drop}//./../{drop.name}",
        os.path.relpath(drop),
        tmp_path / "link",
    ]
    for path in [*equivalent_paths, drop / "a.csv"]:
        assert run(path) == {"a.csv": ("skipped", True, None, None)}
    assert names(spark, target) == ["Old", "A"]


def test_modified_file_is_reported_as_changed_until_restored(spark, run, drop, target):
    file = drop / "a.csv"
    changed = ("changed", False, None, None)
    skipped = ("skipped", True, None, None)
    file.write_text("A\nB\n")
    run()
    file.write_text("A\nB\nC\n")
    assert run() == run() == {"a.csv": changed}
    file.write_text("A\nB\n")
    assert run() == {"a.csv": skipped}
    original_stat = file.stat()
    file.write_text("B\nA\n")
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert run(reread=True) == run() == {"a.csv": changed}
    assert names(spark, target) == ["Old", "A", "B"]


def test_rejected_file_logs_reasons_without_blocking_others_and_loads_once_fixed(
    spark, run, drop, target
):
    (drop / "1.csv").write_text(
        f'"Two\nlines"\nNULL\n{"x" * 101}\nPediatría\n', encoding="latin-1"
    )
    (drop / "2.csv").write_text("B\n")
    assert run() == {
        "1.csv": ("refused", False, None, None),
        "2.csv": ("loaded", True, 8, 8),
    }
    assert collect_sorted_rows(
        load_snapshot(spark, target)["csv_refusals"], "reason", "example"
    ) == [
        ("bounds:name", f"line 4 of file:{drop}/1.csv"),
        ("malformed:encoding", f"line 5 of file:{drop}/1.csv"),
        ("not_null:name", f"line 3 of file:{drop}/1.csv"),
    ]
    assert run()["1.csv"] == ("skipped", False, None, None)
    assert run(retry=True)["1.csv"] == ("refused", False, None, None)
    (drop / "1.csv").write_text("A\n")
    assert run()["1.csv"] == ("loaded", True, 9, 9)


def test_subfolder_loads_as_single_file_with_records_spanning_parts(
    spark, run, drop, target
):
    (drop / "big").mkdir()
    for part_number, text in {9: 'A\n"B\n', 10: "B\n", 11: 'B"\nC\n'}.items():
        (drop / "big" / f"part-{part_number}").write_text(text)
    assert run() == {"big": ("loaded", True, 8, 10)} and names(spark, target) == [
        "Old",
        "A",
        "B\nB\nB",
        "C",
    ]


@pytest.mark.parametrize("just_after", [False, True])
def test_file_loads_exactly_once_after_interrupted_run(
    spark, run, drop, target, just_after
):
    (drop / "a.csv").write_text("A\n")
    with stopped_at_publication(just_after=just_after):
        run()
    assert run()["a.csv"][:2] == ("skipped" if just_after else "loaded", True)
    assert names(spark, target) == ["Old", "A"]


def test_folder_append_loads_new_files_atomically(spark, source, drop, target):
    def append(files=drop):
        options = {
            "table": "appointments",
            "columns": ["date_time", "patient_id", "doctor_id"],
            "files": files,
        }
        return collect_sorted_rows(
            append_csv_files(spark, source, target, **options), "row_count", "loaded"
        )

    appointment_line = "2024-01-01 10:00:00,5,3\n"
    (drop / "1.csv").write_text(appointment_line)
    assert append() == append(f"{drop}/") == [(1, True)]
    (drop / "2.csv").write_text(appointment_line)
    (drop / "3.csv").write_text(appointment_line.replace(",3", ",4"))
    assert append() == [(1, False)]
    (drop / "3.csv").write_text(appointment_line * 2)
    assert append() == [(4, True)]
    loaded_df = load_snapshot(spark, target)["csv_ledger"].filter("outcome = 'loaded'")
    assert collect_sorted_rows(loaded_df, "min_id", "max_id") == [
        (1, 1),
        (2, 2),
        (3, 4),
    ]


def test_generated_ids_start_at_1_and_do_not_overflow(spark, drop, target):
    create_tables(spark, target, target)
    files = {
        "first": ("A", ["name"]),
        "last": (f"{2**63 - 1},B", ["department_id", "name"]),
        "over": ("C", ["name"]),
    }
    for name, (text, _) in files.items():
        (drop / name).write_text(text)
    folders = [
        f"{drop / name},departments,{' '.join(columns)}"
        for name, (_, columns) in files.items()
    ]
    argv = [
        "load_drop_folders",
        target,
        "--target",
        target,
        "--no-crlf",
        "--folders",
        *folders,
    ]
    report_df = cli.run(spark, cli.build_parser().parse_args(argv))
    assert collect_sorted_rows(report_df, "outcome", "max_id") == [
        ("loaded", 1),
        ("loaded", 2**63 - 1),
        ("refused", None),
    ]


def generate_random_loads(rng, num_loads):
    """Yield small CSV loads with collisions among explicit IDs, generated IDs, foreign keys and unique values."""
    for _ in range(num_loads):
        table = rng.choice(["departments", "doctors"])
        has_id_column = rng.random() < 0.5
        lines = []
        for _ in range(rng.randint(1, 3)):
            values = (
                f"N{rng.randrange(150)}"
                if table == "departments"
                else f"A,B,L{rng.randrange(150)},"
            )
            values += str(rng.randrange(-2, 25)) if table == "doctors" else ""
            lines.append(
                f"{rng.choice(['NULL', *range(-4, rng.choice([0, 15, 40]))])},"
                * has_id_column
                + values
            )
        columns = ["name"] if table == "departments" else DOCTOR_COLUMNS
        yield table, [f"{table[:-1]}_id"] * has_id_column + columns, lines


@pytest.mark.parametrize(
    ("seed", "stored", "graph_size"),
    [(1, EXISTING_ROWS, 10**6), (2, {}, 10**6), (3, {}, 200)],
)
def test_batch_validation_matches_sequential_loading(
    spark, at_any_size, tmp_path, seed, stored, graph_size
):
    source = write_database(tmp_path / "source", **stored)
    reference_loader = ReferenceLoader(stored)
    folders = []
    expected = []
    for index, (table, columns, lines) in enumerate(
        generate_random_loads(random.Random(seed), 90)
    ):
        (file := tmp_path / f"{index:02}.csv").write_text("\n".join(lines))
        folders.append((file, table, columns))
        ids = reference_loader.load(table, columns, lines)
        expected.append(
            (
                f"file:{file}",
                *(("loaded", min(ids), max(ids)) if ids else ("refused", None, None)),
            )
        )
    with mock.patch.object(verdicts, "MAX_GRAPH_SIZE", graph_size):
        report_df = load_drop_folders(spark, source, source, folders=folders)
    assert (
        collect_sorted_rows(report_df, "path", "outcome", "min_id", "max_id")
        == expected
    )
    assert collect_tables(spark, source, *reference_loader.rows) == {
        name: sorted(rows) for name, rows in reference_loader.rows.items()
    }
    assert len(reference_loader.rows["doctors"]) > 3 and (
        load_snapshot(spark, source).manifest.version > 1
    ) == (graph_size < 1000)


def test_job_count_does_not_scale_with_folders_and_key_columns_are_scanned_once(
    spark, source, tmp_path
):
    def profile_load(num_folders):
        folders = []
        for index in range(num_folders):
            (folder := tmp_path / f"{num_folders}-{index}").mkdir()
            (folder / "a.csv").write_text(f"A,B,New {index},7\n")
            folders.append((folder, "doctors", DOCTOR_COLUMNS))
        with counted_jobs(spark) as jobs, executed_plans(spark) as plans:
            report_df = load_drop_folders(spark, source, folders=folders)
        assert report_df.filter("outcome = 'loaded'").count() == num_folders
        scans = [
            line
            for plan in plans
            for line in plan.splitlines()
            if "FileScan" in line and source in line
        ]
        return len(jobs), sorted(scan.rpartition("struct<")[2] for scan in scans)

    (small_load_jobs, small_load_scans), (large_load_jobs, large_load_scans) = (
        profile_load(2),
        profile_load(30),
    )
    assert (
        small_load_scans
        == large_load_scans
        == ["department_id:bigint>", "doctor_id:bigint>", "license_number:string>"]
    )
    assert large_load_jobs <= small_load_jobs + 2
