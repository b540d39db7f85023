"""Layout optimization and compaction for cheaper reads and updates. Table contents and run history are preserved."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.sizes import estimate_input_bytes, get_max_partition_bytes
from wardloom.plans.rewrites import BUCKET_KEYS, apply_optimal_layout
from wardloom.schema import APPOINTMENTS, TABLES
from wardloom.sources.database import (
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
    create_df_from_rows,
)
from wardloom.sources.layouts import PARTITION_COLUMN, has_layout, written_together

_TABLES_WITH_LAYOUT = tuple(table.name for table in (APPOINTMENTS, *BUCKET_KEYS))
_REPORT_SCHEMA = """table_name string, rewritten boolean, folders_before bigint, files_before bigint, folders_after bigint,
    files_after bigint"""


def organize_tables(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    names: Sequence[str] = _TABLES_WITH_LAYOUT,
) -> DataFrame:
    """Partition appointments by month and status, and bucket admissions, patients and rooms by their update keys.

    Downstream jobs can then prune partitions, join on the bucket keys without shuffling the table, and use Bloom
    filters for point lookups by document or room number. Large appends preserve the layout; rerun this job once a
    table has grown severalfold. Returns each table's ``row_count`` and its folder and file counts before and after.
    """
    if unknown := set(names) - set(_TABLES_WITH_LAYOUT):
        raise ValueError(
            f"only {', '.join(_TABLES_WITH_LAYOUT)} have a layout, not {sorted(unknown)}"
        )

    def plan(snapshot: Snapshot) -> Change:
        rewritten = {
            name: apply_optimal_layout(snapshot, TABLES[name]) for name in names
        }
        return Change(replace=rewritten, same_rows=list(rewritten))

    database = Database(spark, source, target)
    return _build_report(
        database.tables, database.apply("organize_tables", plan), names
    )


def compact_tables(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    names: Sequence[str] | None = None,
    file_bytes: int = 128 * 1024**2,
    most_folders: int = 1,
) -> DataFrame:
    """Compact each fragmented table into a single folder with a target file size of ``file_bytes``.

    By default, all tables written by jobs are considered. A table is fragmented if it spans more than ``most_folders``
    folders or has many files under half the target size; other tables are skipped. Existing layouts are preserved,
    and for tables partitioned by a streaming job only the fragmented partitions are rewritten. Returns each table's
    ``row_count`` and its folder and file counts before and after.
    """
    database = Database(spark, source, target)
    names = list(
        database.tables.manifest.tables if names is None else dict.fromkeys(names)
    )
    if unknown := set(names) - set(database.tables.names()):
        raise ValueError(f"there are no tables {sorted(unknown)}")

    def plan(snapshot: Snapshot, max_folders: int) -> Change:
        return reduce(
            Change.__or__,
            (
                _plan_compaction(snapshot, name, file_bytes, max_folders)
                for name in names
            ),
            Change(),
        )

    before = current = database.tables
    # Tiny files can shrink so much when merged that the output is still undersized, so repeat until nothing changes.
    while (
        database.apply("compact_tables", partial(plan, max_folders=most_folders))
        is not current
    ):
        current = database.tables
        most_folders = max(most_folders, 1)
    return _build_report(before, current, names)


def _plan_compaction(
    snapshot: Snapshot, name: str, file_bytes: int, most_folders: int
) -> Change:
    stored_table = snapshot.stored(name)
    partitions = stored_table.by_partition()
    if None not in partitions:
        fragmented = [
            value
            for value, folders in partitions.items()
            if _count_writes(folders) > most_folders
        ]
        partition_dfs = [
            snapshot.partitions(name, [value]).withColumn(
                PARTITION_COLUMN, F.lit(value)
            )
            for value in fragmented
        ]
        if not partition_dfs:
            return Change()
        return Change(
            append={name: reduce(DataFrame.union, partition_dfs)},
            drop_partitions={name: fragmented},
        )

    if any(map(has_layout, stored_table.folders)):
        if _count_writes(stored_table.folders) <= most_folders:
            return Change()
        return Change(
            replace={name: apply_optimal_layout(snapshot, TABLES[name])},
            same_rows=[name],
        )

    df, (n_folders, n_files) = snapshot[name].select(
        *snapshot.described(name).columns
    ), _count_folders_and_files(snapshot, name)
    n_bytes = estimate_input_bytes(df)
    if n_folders <= most_folders and n_files < most_folders + math.ceil(
        2 * n_bytes / file_bytes
    ):
        return Change()
    n_partitions = max(round(n_bytes / file_bytes), 1)
    # A shuffle is only needed when the target file size is below the maximum input partition size.
    df = (
        df.coalesce(n_partitions)
        if n_partitions == 1 or file_bytes >= get_max_partition_bytes(snapshot.spark)
        else df.repartition(n_partitions)
    )
    return Change(replace={name: df}, same_rows=[name])


def _count_writes(folders: Sequence[str]) -> int:
    return len(set(map(written_together, folders)))


def _count_folders_and_files(snapshot: Snapshot, name: str) -> tuple[int, int]:
    """Return a table's data folder count and data file count."""
    files = snapshot.files(name)
    return len({file.rpartition("/")[0] for file in files}), len(files)


def _build_report(before: Snapshot, after: Snapshot, names: Sequence[str]) -> DataFrame:
    rows = [
        (
            name,
            before.stored(name) != after.stored(name),
            *_count_folders_and_files(before, name),
            *_count_folders_and_files(after, name),
        )
        for name in names
    ]
    row_counts = (
        after.row_counts(names)
        if names
        else create_df_from_rows(after.spark, [], "table_name string, row_count bigint")
    )
    return row_counts.join(
        create_df_from_rows(after.spark, rows, _REPORT_SCHEMA), "table_name"
    )
