"""Streaming ingestion of admission CSV files from a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.validation import split_valid_and_rejected
from wardloom.plans.loading.deliveries import delivered_fields, is_round_trip_safe
from wardloom.schema import ADMISSIONS
from wardloom.sources.csv import parse_records
from wardloom.sources.database import (
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
    load_snapshot,
)
from wardloom.sources.files import RemotePath
from wardloom.sources.records import RECORD_COLUMN
from wardloom.sources.scratch import materialize
from wardloom.streaming.runner import create_file_stream_reader, run_stream

LOADED = "delivered_admissions"
MALFORMED = "malformed_admissions"
_UNPACKED = "unpacked_admission_lines"
_LATEST_FOLDER = "unpacked_admission_lines.folder"


def watch_admission_files(
    spark: SparkSession,
    source: Folder,
    target: Folder | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append records from new CSV files in ``source/load_id=N/`` to ``delivered_admissions``.

    Each line is parsed independently, so a malformed record never affects the next. Malformed records go to
    ``malformed_admissions`` with their raw text. Table constraints are not validated here. Returns the typed table.
    """
    lines = (
        create_file_stream_reader(spark)
        .schema("value string, load_id bigint")
        .text(os.fspath(source))
    )
    records = lines.withColumnRenamed("value", RECORD_COLUMN)
    database = Database.standalone(spark, target)
    return run_stream(
        database, "watch_admission_files", records, _plan_load, poll_seconds
    )[LOADED]


def _plan_load(tables: Snapshot, records: DataFrame) -> Change:
    valid_df, malformed_df = split_valid_and_rejected(
        parse_records(records, delivered_fields(ADMISSIONS))
    )
    return Change(
        append={
            LOADED: valid_df.drop(RECORD_COLUMN),
            MALFORMED: malformed_df.select("load_id", RECORD_COLUMN, "reason"),
        }
    )


def stream_load_admissions_csv(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Export the admission records in ``load_lines`` to CSV files in ``target/inbox`` and ingest them as a stream.

    Each run processes only lines not yet exported to this target. Records that cannot round-trip through a file are
    written directly to ``malformed_admissions``.
    """
    database = Database.standalone(spark, target)
    lines = load_snapshot(spark, source)["load_lines"].filter(
        F.col("target_table") == ADMISSIONS.name
    )

    def stage_new_lines(tables: Snapshot) -> Change | None:
        new_lines = tables.not_yet_in(_UNPACKED, lines, "line_id")
        if _UNPACKED in tables and (new_lines := materialize(new_lines)).isEmpty():
            return None
        staging_folder = f"{database.root}/unpacked/{uuid.uuid4().hex}"
        new_lines.filter(is_round_trip_safe()).select(
            "load_id", RECORD_COLUMN
        ).write.partitionBy("load_id").text(staging_folder)
        malformed_df = parse_records(
            new_lines.filter(~is_round_trip_safe()), delivered_fields(ADMISSIONS)
        )
        return Change(
            append={
                _UNPACKED: new_lines.select("line_id"),
                MALFORMED: malformed_df.select("load_id", RECORD_COLUMN, "reason"),
            },
            properties={_LATEST_FOLDER: staging_folder},
        )

    # Move files to the inbox only after their line ids are committed. On restart, move any leftover files first.
    inbox = f"{database.root}/inbox"
    _deliver_to_inbox(database.tables, inbox)
    _deliver_to_inbox(database.apply("unpack_admissions", stage_new_lines), inbox)
    return watch_admission_files(spark, inbox, database.root)


def _deliver_to_inbox(tables: Snapshot, inbox: str) -> None:
    spark = tables.spark
    staging_folder = tables.manifest.properties.get(_LATEST_FOLDER)
    RemotePath(spark, inbox).make_folder()
    for partition_name in (
        RemotePath(spark, staging_folder).list_names() if staging_folder else []
    ):
        if partition_name.startswith("load_id="):
            for file_name in RemotePath(
                spark, f"{staging_folder}/{partition_name}"
            ).list_names():
                RemotePath(
                    spark, f"{staging_folder}/{partition_name}/{file_name}"
                ).move_into(f"{inbox}/{partition_name}")
