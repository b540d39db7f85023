from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import (
    append_parquet_file,
    collect_tables,
    create_df,
    collect_sorted_rows,
    stopped_at_publication,
    write_database,
)
from wardloom.schema import APPOINTMENTS_ARCHIVE, ROOMS
from wardloom.session import run_concurrently
from wardloom.sources.database import (
    Change,
    ConcurrentChangeError,
    Database,
    load_snapshot,
    register_views,
)
from wardloom.sources.files import RemotePath
from wardloom.sources.layouts import PARTITION_COLUMN
from wardloom.sources.scratch import materialize, get_checkpoint_folder

ROOM = (1, "R-1", "UCI", Decimal("10.00"))


@pytest.fixture
def source(tmp_path):
    return write_database(
        tmp_path / "source", rooms=[ROOM], departments=[(1, "One", None, True)]
    )


def add_a_room_and_drop_departments(tables):
    latest_room_df = tables["rooms"].orderBy(F.desc("room_id")).limit(1)
    return Change(
        append={"rooms": latest_room_df.withColumn("room_id", F.col("room_id") + 1)},
        replace={"departments": tables["departments"].limit(0)},
    )


def sizes(spark, database_dir):
    return [
        len(rows)
        for rows in collect_tables(spark, database_dir, "rooms", "departments").values()
    ]


def test_change_is_written_to_target_without_modifying_source(spark, source, target):
    source_files = sorted(Path(source).rglob("*"))
    Database(spark, source, target).apply("job", add_a_room_and_drop_departments)
    assert (sizes(spark, source), sizes(spark, target)) == ([1, 1], [2, 0])
    assert sorted(Path(source).rglob("*")) == source_files


def test_database_can_be_updated_in_place_and_reused_as_source(spark, source, target):
    Database(spark, source, source).apply("job", add_a_room_and_drop_departments)
    Database(spark, source, target).apply("job", add_a_room_and_drop_departments)
    assert (sizes(spark, source), sizes(spark, target)) == ([2, 0], [3, 0])


def test_target_reflects_source_updates_for_unmodified_tables(spark, source, target):
    def copy_rooms(tables):
        return Change(replace={"report": tables["rooms"]})

    for room_count in (2, 3):
        Database(spark, source, source).apply("job", add_a_room_and_drop_departments)
        assert (
            Database(spark, source, target)
            .apply("report", copy_rooms)["report"]
            .count()
            == room_count
        )


def test_snapshot_is_isolated_from_later_changes(spark, source):
    snapshot = load_snapshot(spark, source)
    Database(spark, source, source).apply("job", add_a_room_and_drop_departments)
    assert collect_sorted_rows(snapshot["rooms"]) == [ROOM]


def test_snapshot_reads_are_repeatable_after_file_is_appended(spark, source):
    snapshot = load_snapshot(spark, source)
    assert snapshot["rooms"].count() == 1
    append_parquet_file(source, "rooms", [ROOM])
    assert (
        snapshot["rooms"].count(),
        load_snapshot(spark, source)["rooms"].count(),
    ) == (1, 2)


def test_interrupted_change_is_not_committed_and_retries_are_idempotent(spark, source):
    with stopped_at_publication():
        Database(spark, source, source).apply(
            "job", add_a_room_and_drop_departments, "monday"
        )
    assert sizes(spark, source) == [1, 1]
    for run_id, room_count in [
        ("monday", 2),
        ("monday", 2),
        ("tuesday", 3),
        ("monday", 3),
    ]:
        Database(spark, source, source).apply(
            "job", add_a_room_and_drop_departments, run_id
        )
        assert sizes(spark, source) == [room_count, 0]


def test_failure_in_one_table_aborts_entire_commit(spark, source):
    def build_change(tables):
        failing_df = tables["rooms"].withColumn(
            "room_type", F.raise_error("no good").cast("string")
        )
        return Change(
            replace={"departments": tables["departments"].limit(0), "rooms": failing_df}
        )

    with pytest.raises(Exception, match="no good"):
        Database(spark, source, source).apply("job", build_change)
    assert sizes(spark, source) == [1, 1]


def test_verify_callback_receives_new_state_and_can_abort_commit(spark, source):
    def verify(tables):
        raise ValueError(f"{tables['rooms'].count()} rooms")

    with pytest.raises(ValueError, match="0 rooms"):
        Database(spark, source, source).apply(
            "job", lambda tables: Change(clear=[ROOMS], verify=verify)
        )
    assert sizes(spark, source) == [1, 1]


def test_second_concurrent_writer_is_rejected(spark, source, target):
    first_writer = Database(spark, source, target)
    second_writer = Database(spark, source, target)
    first_writer.apply("job", add_a_room_and_drop_departments)
    with pytest.raises(ConcurrentChangeError):
        second_writer.apply("job", lambda tables: Change(clear=[ROOMS]))
    assert sizes(spark, target) == [2, 0]


def test_partitions_can_be_read_and_dropped_individually(spark, source, target):
    def create_numbers_df(*values):
        return create_df(spark, "n int", [(value,) for value in values]).withColumn(
            PARTITION_COLUMN, F.expr("n DIV 10")
        )

    database = Database(spark, source, target)
    tables = database.apply(
        "job",
        lambda _: Change(append={"numbers": create_numbers_df(1, 11, 12, 21, 111)}),
    )
    assert collect_sorted_rows(tables.partitions("numbers", [1, 9])) == [(11,), (12,)]
    tables = database.apply(
        "job",
        lambda _: Change(
            append={"numbers": create_numbers_df(13)},
            drop_partitions={"numbers": [1, 2]},
        ),
    )
    assert collect_sorted_rows(tables["numbers"]) == [(1,), (13,), (111,)]


def test_missing_archive_is_empty_but_missing_core_table_raises(spark, tmp_path):
    tables = load_snapshot(spark, tmp_path)
    assert (
        tables[APPOINTMENTS_ARCHIVE.name].schema,
        tables[APPOINTMENTS_ARCHIVE.name].count(),
    ) == (
        APPOINTMENTS_ARCHIVE.schema,
        0,
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        tables["patients"]


def test_registered_views_can_be_queried_with_sql(spark, source):
    assert "rooms" in register_views(spark, source)
    assert collect_sorted_rows(
        spark.sql(
            "SELECT * FROM rooms WHERE daily_rate >= (SELECT avg(daily_rate) FROM rooms)"
        )
    ) == [ROOM]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_change_cleans_up_only_its_own_intermediate_results(spark, source, target):
    unrelated_df = materialize(spark.range(3))
    intermediate_dfs = []

    def build_change(tables):
        intermediate_dfs.extend(
            run_concurrently(
                spark, materialize, [tables["rooms"], tables["departments"]]
            )
        )
        return Change(replace={"rooms": intermediate_dfs[0]})

    assert collect_sorted_rows(
        Database(spark, source, target).apply("job", build_change)["rooms"]
    ) == [ROOM]
    assert not any(
        RemotePath(spark, file).exists()
        for df in intermediate_dfs
        for file in df.inputFiles()
    )
    assert unrelated_df.count() == 3
