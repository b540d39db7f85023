"""Read and update a subset of a large table's rows without scanning, shuffling or rewriting the rest.

Updates are copy-on-write: only files containing affected rows are rewritten, and all others keep their paths. Output
is organized for later updates. Appointments are partitioned by month and status. Admissions, patients and rooms are
bucketed by their update key once a change is too large to broadcast. Large appends use the table's existing layout.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wardloom.operators.changes import conform_to_schema, overwrite, with_sequential_ids
from wardloom.operators.joins import lookup, push_down_key_filter
from wardloom.operators.sizes import (
    estimate_input_bytes,
    is_broadcastable,
    is_small,
    materialize_if_large,
)
from wardloom.schema import ADMISSIONS, APPOINTMENTS, PATIENTS, ROOMS, TEXT, Table
from wardloom.session import SMALL_INPUT_BYTES
from wardloom.sources.database import FILE_COLUMN, Change, Snapshot, with_file
from wardloom.sources.layouts import (
    BucketedTable,
    partition_by_month_and_status,
    has_layout,
    scan_monthly_partitions,
)
from wardloom.sources.scratch import materialize

BUCKET_KEYS = {ADMISSIONS: "admission_id", PATIENTS: "dni", ROOMS: "room_number"}
# Bucket an append only if this many buckets combined would receive more than SMALL_INPUT_BYTES.
_BUCKETS_PER_SMALL_INPUT = 8

Rewrite = Callable[[DataFrame], DataFrame]


def read_appointment_partitions(
    snapshot: Snapshot, partition_filter: Column, *, located: bool = False
) -> DataFrame:
    """Read appointments from partitions matching ``partition_filter``, plus all unpartitioned appointments.

    Build the filter with ``build_month_partition_filter`` and ``build_status_partition_filter``.
    If ``located`` is true, include each row's source file in ``FILE_COLUMN``.
    """
    scans, unpartitioned_paths = scan_monthly_partitions(
        snapshot.spark, APPOINTMENTS.schema, snapshot.stored("appointments").folders
    )
    if not scans:
        return snapshot.located("appointments") if located else snapshot["appointments"]
    scans = [scan.filter(partition_filter) for scan in scans] + (
        [snapshot.read("appointments", unpartitioned_paths)]
        if unpartitioned_paths
        else []
    )
    dfs = (scan.select(*APPOINTMENTS.columns) for scan in scans)
    return reduce(DataFrame.union, map(with_file, dfs) if located else dfs)


def rewrite_appointments(
    snapshot: Snapshot,
    partition_filter: Column,
    where: Column,
    keys: DataFrame | None,
    transform: Rewrite,
) -> Change:
    """Apply ``transform`` to files containing a row that matches ``where`` and, if given, the distinct ``keys``.

    Partitions are pruned with ``partition_filter``. A small, unpartitioned table is rewritten in full.
    """
    if not _should_partition_by_month(snapshot):
        return Change(
            append={"appointments": transform(snapshot["appointments"])},
            keep={"appointments": []},
        )
    candidates_df = read_appointment_partitions(
        snapshot, partition_filter, located=True
    ).filter(where)
    matched_df = lookup(
        candidates_df, {} if keys is None else {tuple(keys.columns): keys}, "left_semi"
    )
    return rewrite_files(snapshot, APPOINTMENTS, matched_df, transform)


def rewrite_files(
    snapshot: Snapshot, table: Table, matched_df: DataFrame, transform: Rewrite
) -> Change:
    """Apply ``transform`` to all rows of the files listed in the ``FILE_COLUMN`` of ``matched_df``."""
    touched_files, untouched_files = snapshot.split_files(table.name, matched_df)
    if not touched_files:
        return Change()
    df = transform(snapshot.read(table.name, touched_files))
    should_partition = table is APPOINTMENTS and _should_partition_by_month(snapshot)
    df = (
        partition_by_month_and_status(df)
        if should_partition
        else apply_stored_layout(snapshot, table, df)
    )
    return Change(append={table.name: df}, keep={table.name: untouched_files})


def _should_partition_by_month(snapshot: Snapshot) -> bool:
    return any(
        map(has_layout, snapshot.stored("appointments").folders)
    ) or not is_small(snapshot["appointments"])


def find_by_key(snapshot: Snapshot, table: Table, source_df: DataFrame) -> DataFrame:
    """Join stored rows, including their ``FILE_COLUMN``, to ``source_df``, which must be unique on the bucket key.

    Only ``source_df`` and unbucketed rows may be shuffled. Small key sets are pushed down to the scans as a filter.
    """
    key, bucketing, located = (
        BUCKET_KEYS[table],
        get_stored_buckets(snapshot, table),
        [snapshot.located(table.name)],
    )
    if bucketing:
        stored_dfs = _read_bucketed_and_unbucketed(
            snapshot, table, snapshot.stored(table.name).folders
        )
        located = [
            with_file(df).select(*table.columns, FILE_COLUMN)
            for df in stored_dfs
            if df is not None
        ]
    aligned_df = _repartition_to_buckets(bucketing, source_df)
    return reduce(
        DataFrame.union,
        (
            push_down_key_filter(df, key, source_df).join(aligned_df, key)
            for df in located
        ),
    )


def _repartition_to_buckets(
    bucketing: BucketedTable | None, source_df: DataFrame
) -> DataFrame:
    """Repartition ``source_df`` to match the table's buckets, if any, unless it can be broadcast.

    Otherwise Spark would shuffle the stored side when ``source_df`` is already partitioned by key but has more
    partitions.
    """
    return (
        bucketing.dealt(source_df)
        if bucketing and not is_broadcastable(source_df)
        else source_df
    )


def rewrite_by_key(
    snapshot: Snapshot,
    table: Table,
    updates_df: DataFrame,
    apply_updates: Callable[[DataFrame, DataFrame], DataFrame],
    inserts_df: DataFrame | None = None,
) -> Change:
    """Rewrite the files listed in the ``FILE_COLUMN`` of ``updates_df`` and append any rows in ``inserts_df``.

    ``apply_updates`` joins the other columns of ``updates_df`` to the stored rows on the bucket key. Bucketed rows are
    not shuffled, because the updates are broadcast or repartitioned to match them.
    """
    touched_files, untouched_files = snapshot.split_files(table.name, updates_df)
    bucketing = get_stored_buckets(snapshot, table)
    if (
        touched_files
        and not bucketing
        and not is_broadcastable(updates_df.drop(FILE_COLUMN))
    ):
        # The join must shuffle these rows anyway, so bucket them now to avoid later shuffles.
        bucketing = BucketedTable.for_size(
            BUCKET_KEYS[table], estimate_input_bytes(snapshot[table.name])
        )
    repartition = bucketing.dealt if bucketing else lambda df: df

    bucketed_df, unbucketed_df = _read_bucketed_and_unbucketed(
        snapshot, table, touched_files
    )
    stored_dfs = [
        df.select(*table.columns)
        for df in (bucketed_df, unbucketed_df and repartition(unbucketed_df))
        if df is not None
    ]
    output_dfs = [
        apply_updates(
            df,
            _repartition_to_buckets(bucketing, updates_df.drop(FILE_COLUMN).distinct()),
        )
        for df in stored_dfs
    ]
    if inserts_df is not None and not inserts_df.isEmpty():
        output_dfs.append(repartition(inserts_df))
    if not output_dfs:
        return Change()
    df = reduce(DataFrame.unionByName, output_dfs)
    return Change(
        append={table.name: bucketing.marked(df) if bucketing else df},
        keep={table.name: untouched_files},
    )


def upsert_by_key(snapshot: Snapshot, table: Table, source_df: DataFrame) -> Change:
    """Build a change that upserts ``source_df`` with the same semantics as ``operators.changes.upsert``.

    ``source_df`` must be unique on the bucket key. Written rows include an ``effect`` column. The change is empty if
    there are no changed values or new keys.
    """
    key = BUCKET_KEYS[table]
    values = F.struct(*table.value_columns)
    source_df = materialize_if_large(
        conform_to_schema(source_df.withColumn(table.key, F.lit(None)), table)
    )
    matched_df = find_by_key(
        snapshot, table, source_df.select(key, values.alias("new"))
    )
    matched_df = matched_df.select(
        key, FILE_COLUMN, (F.col("new") != values).alias("differs")
    )
    if get_stored_buckets(snapshot, table):
        matched_df = materialize(
            matched_df
        )  # Prevent downstream operations from shuffling the bucketed table.
    upserts_df = materialize_if_large(
        source_df.join(matched_df, key, "left").filter("differs IS NOT FALSE")
    )
    is_new = F.isnull(FILE_COLUMN)
    upserts_df = with_sequential_ids(
        upserts_df, snapshot[table.name], table, [key], where=is_new
    )
    updates_df = upserts_df.filter("differs").select(*table.value_columns, FILE_COLUMN)
    inserts_df = conform_to_schema(upserts_df.filter(is_new), table).withColumn(
        "effect", F.lit("inserted")
    )
    return rewrite_by_key(
        snapshot, table, updates_df, partial(overwrite, table=table, on=key), inserts_df
    )


def with_effects(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Read a table after ``upsert_by_key`` with each row's ``effect``. Rows in retained files are ``untouched``."""
    files_before = set(before.files(table.name))
    files_after = set(after.files(table.name))
    written_df = after.read(
        table.name, sorted(files_after - files_before), StructField("effect", TEXT)
    )
    return (
        after.read(table.name, sorted(files_after & files_before))
        .withColumn("effect", F.lit("untouched"))
        .union(written_df)
    )


def get_stored_buckets(snapshot: Snapshot, table: Table) -> BucketedTable | None:
    return next(
        filter(None, map(BucketedTable.of_folder, snapshot.stored(table.name).folders)),
        None,
    )


def apply_stored_layout(
    snapshot: Snapshot, table: Table, df: DataFrame, *, in_place: bool = False
) -> DataFrame:
    """Prepare ``df`` to be written with the table's existing bucketing or partitioning.

    Rows updated ``in_place`` keep their bucket distribution, so they skip repartitioning if the table is fully bucketed.
    """
    folders = snapshot.stored(table.name).folders
    if bucketing := get_stored_buckets(snapshot, table):
        return bucketing.marked(
            df if in_place and all(map(has_layout, folders)) else bucketing.dealt(df)
        )
    return (
        partition_by_month_and_status(df)
        if table is APPOINTMENTS and any(map(has_layout, folders))
        else df
    )


def prepare_for_append(snapshot: Snapshot, table: Table, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the table's schema and apply its layout, unless the layout would produce tiny files.

    Large loads therefore need no follow-up ``organize_tables``: later jobs can already use partition pruning and
    bucketed joins on the appended data.
    """
    df = conform_to_schema(df, table)
    bucketing = get_stored_buckets(snapshot, table)
    threshold_multiplier = (
        bucketing.count / _BUCKETS_PER_SMALL_INPUT if bucketing else 1
    )
    is_large = estimate_input_bytes(df) > threshold_multiplier * SMALL_INPUT_BYTES.get(
        snapshot.spark
    )
    return apply_stored_layout(snapshot, table, df) if is_large else df


def apply_optimal_layout(snapshot: Snapshot, table: Table) -> DataFrame:
    """Prepare the whole table to be written in the layout suited to its update pattern and current size."""
    df = snapshot[table.name]
    if table in BUCKET_KEYS:
        bucketing = BucketedTable.for_size(BUCKET_KEYS[table], estimate_input_bytes(df))
        return bucketing.marked(bucketing.dealt(df))
    return partition_by_month_and_status(df) if table is APPOINTMENTS else df


def _read_bucketed_and_unbucketed(
    snapshot: Snapshot, table: Table, paths: list[str]
) -> tuple[DataFrame | None, DataFrame | None]:
    """Read ``paths`` as a (bucketed, unbucketed) pair of DataFrames. Each is None if it has no matching paths."""
    bucketing = get_stored_buckets(snapshot, table)
    bucketed_paths = [
        path
        for path in paths
        if bucketing and BucketedTable.of_folder(path) == bucketing
    ]
    unbucketed_paths = sorted(set(paths) - set(bucketed_paths))
    bucketed_df = (
        bucketing.read(snapshot.spark, table.schema, bucketed_paths)
        if bucketed_paths
        else None
    )
    return bucketed_df, (
        snapshot.read(table.name, unbucketed_paths) if unbucketed_paths else None
    )
