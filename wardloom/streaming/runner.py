"""Exactly-once commits of file stream micro-batches to a database."""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wardloom.schema import Table
from wardloom.session import MAX_BATCH_BYTES
from wardloom.sources.database import (
    Change,
    ConcurrentChangeError,
    Database,
    Snapshot,
    create_empty_df,
)
from wardloom.sources.files import RemotePath


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes a backlog in bounded batches and never skips files due to age."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES.get(spark), maxFileAge="36500d"
    )


def read_input_stream(tables: Snapshot, table: Table) -> DataFrame:
    """Read the source's ``NAME.parquet``, either a single file or an append-only folder, as a stream."""
    _list_appended_folders(tables, table, [])
    folder, _, name = tables.input_path(table.name).rpartition("/")
    # A file source requires a directory or a glob; this glob matches only the file or folder with that name.
    return (
        create_file_stream_reader(tables.spark)
        .schema(table.schema)
        .parquet(f"{folder}/{{{name}}}")
    )


def run_stream(
    database: Database,
    job_name: str,
    stream_df: DataFrame,
    plan_batch: Callable[[Snapshot, DataFrame], Change],
    poll_seconds: int | None = None,
    *,
    appends_to: Table | None = None,
) -> Snapshot:
    """Commit the change that ``plan_batch`` builds for each batch of ``stream_df``, and return the final snapshot.

    Spark replays a batch that was in progress when a job stopped. The batch id is committed atomically with the
    change, so a replay is a no-op if the batch was committed and starts over otherwise. Every batch is planned against
    the latest snapshot, and retried if another job commits first. Rows that jobs have appended to the table
    ``appends_to`` are also processed, as separate batches.
    """
    commit_lock = threading.Lock()

    def commit_with_retry(
        plan_change: Callable[[Snapshot], Change | None], batch_id: int | None = None
    ) -> Snapshot:
        with commit_lock:
            while True:
                database.refresh()
                with suppress(ConcurrentChangeError):
                    return database.apply(job_name, plan_change, batch=batch_id)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_with_retry(lambda tables: plan_batch(tables, batch_df), batch_id)

    def plan_appended_rows(tables: Snapshot) -> Change | None:
        processed_folders = tables.manifest.properties.get(f"{job_name}.folders", [])
        new_folders = (
            _list_appended_folders(tables, appends_to, processed_folders)
            if appends_to
            else []
        )
        if not new_folders:
            return None
        change = plan_batch(
            tables, tables.read(appends_to.name, new_folders).select(*stream_df.columns)
        )
        return change | Change(
            properties={f"{job_name}.folders": processed_folders + new_folders}
        )

    checkpoint_path = f"{database.root}/_streams/{job_name}"
    if (
        job_name in database.tables.manifest.batches
        and not RemotePath(database.spark, checkpoint_path).exists()
    ):
        raise FileNotFoundError(
            f"{checkpoint_path} is gone, so there is no telling which files {job_name} has taken in"
        )
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_path)
    )
    try:
        while poll_seconds and not query.awaitTermination(poll_seconds):
            commit_with_retry(plan_appended_rows)
        query.awaitTermination()
    finally:
        query.stop()
    if job_name not in database.tables.manifest.batches:
        commit_batch(
            create_empty_df(database.spark, stream_df.schema), -1
        )  # No input yet; create the tables
    return commit_with_retry(plan_appended_rows)


def _list_appended_folders(
    tables: Snapshot, table: Table, processed_folders: list[str]
) -> list[str]:
    """List the folders that jobs have appended to the source table, excluding ``processed_folders``."""
    known_paths = {tables.input_path(table.name), *processed_folders}
    folders = tables.stored(table.name).as_appended()
    if not known_paths <= set(folders):
        raise ValueError(
            f"{table.name} was rewritten by a job, so its files no longer tell which rows are new"
        )
    return [folder for folder in folders if folder not in known_paths]
