"""Database copies: lossless CSV export and import, and sampling that preserves referential integrity."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.draws import KeyedRandom
from wardloom.operators.changes import conform_to_schema
from wardloom.operators.joins import lookup
from wardloom.operators.sets import same_rows
from wardloom.operators.validation import IntegrityError, find_orphan_keys
from wardloom.plans.analytics.patients import with_activity_counts
from wardloom.plans.logs import reset_load_logs
from wardloom.plans.quality.stored import require_valid
from wardloom.schema import ADMISSIONS, CORE_TABLES, Table
from wardloom.session import run_concurrently
from wardloom.sources.csv import read_csv, write_csv
from wardloom.sources.database import (
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
    load_snapshot,
)
from wardloom.sources.files import new_edition
from wardloom.sources.scratch import materialize, generate_scratch_path


def export_csv_round_trip(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Export each of the six core tables as CSV to ``target/<table name>`` and verify that the export is lossless.

    All folders are read back and compared with their source tables before replacing any previous export; a mismatch
    raises ``IntegrityError``. Returns the reloaded admissions, whose free text is the hardest to round-trip.
    """
    tables = load_snapshot(spark, source)
    with new_edition(
        spark, os.fspath(target or generate_scratch_path(spark, "export"))
    ) as staging_dir:

        def export_and_verify(table: Table) -> DataFrame:
            write_csv(tables[table.name], table.fields, f"{staging_dir}/{table.name}")
            reloaded = read_exported_table(spark, staging_dir, table)
            if table is ADMISSIONS:
                reloaded = materialize(reloaded)
            if not same_rows(tables[table.name], reloaded):
                raise IntegrityError(
                    f"{staging_dir}/{table.name} does not read back as the table it was written from"
                )
            return reloaded

        return dict(
            zip(CORE_TABLES, run_concurrently(spark, export_and_verify, CORE_TABLES))
        )[ADMISSIONS]


def read_exported_table(
    spark: SparkSession, export_dir: Folder, table: Table
) -> DataFrame:
    """Read one table from an export. A malformed record fails the job that reads it, reporting the file and reason."""
    records = read_csv(spark, table.fields, f"{os.fspath(export_dir)}/{table.name}")
    is_well_formed = F.assert_true(
        F.col("reason").isNull(), F.concat_ws(" in ", "reason", "file")
    ).isNull()
    return conform_to_schema(records.filter(is_well_formed), table)


def load_csv_export(
    spark: SparkSession, source: Folder, target: Folder | None = None
) -> DataFrame:
    """Overwrite the six core tables in ``target`` with the CSV export in ``source`` if it meets all constraints.

    Returns the number of rows per table.
    """

    def plan(tables: Snapshot) -> Change:
        dfs = run_concurrently(
            spark, lambda table: read_exported_table(spark, source, table), CORE_TABLES
        )
        change = Change(
            replace={table.name: df for table, df in zip(CORE_TABLES, dfs)},
            verify=require_valid,
        )
        return change | reset_load_logs(tables, CORE_TABLES)

    snapshot = Database.standalone(spark, target).apply("load_csv_export", plan)
    return snapshot.row_counts(table.name for table in CORE_TABLES)


def sample_consistent_database(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a database with a random ``fraction`` of the patients, their related rows, and the other tables in full.

    Sampling uses a hash of the patient id, so the large tables are filtered during the scan, before any join.
    Returns the appointment and admission counts for each sampled patient.
    """

    def plan(tables: Snapshot) -> Change:
        is_sampled = KeyedRandom(F.col("patient_id"), seed).chance("sample", fraction)
        sample = {table.name: tables[table.name] for table in CORE_TABLES}
        sample["patients"] = tables["patients"].filter(is_sampled)
        sampled_keys = {"patient_id": sample["patients"].select("patient_id")}
        for name in ("appointments", "admissions"):
            df = tables[name]
            sample[name] = lookup(
                df.filter(is_sampled), sampled_keys, "left_semi"
            ).select(*df.columns)
        return Change(
            replace=sample,
            verify=lambda written: _validate_sample_references(tables, written),
        )

    snapshot = Database(spark, source, target).apply("sample_consistent_database", plan)
    return with_activity_counts(snapshot["patients"].select("patient_id"), snapshot)


def _validate_sample_references(original: Snapshot, sample: Snapshot) -> None:
    """Raise if a sampled row references a parent that exists in the original database but not in the sample."""
    orphan_dfs = [
        find_orphan_keys(sample[child.name], sample[foreign_key.parent], column)
        .join(original[foreign_key.parent], column, "left_semi")
        .selectExpr(
            f"'{foreign_key.name}' AS constraint_name", f"{column} AS parent_id"
        )
        for child in CORE_TABLES
        for column, foreign_key in child.foreign_keys.items()
    ]
    violation = reduce(DataFrame.union, orphan_dfs).first()
    if violation:
        raise IntegrityError(
            f"sampling broke {violation.constraint_name} for id {violation.parent_id}"
        )
