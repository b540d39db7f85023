"""Overwrite the database with one of the CSV exports that other sites send to ``export_lines``.

An export has one folder of files per table, and each folder has a column list. Columns missing from the list get
their default values, and a missing id defaults to the record number. Quoted fields may span multiple lines. All
exports are parsed once and validated in the same passes, so a large export is distributed like any other data.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.changes import conform_to_schema
from wardloom.operators.validation import find_violations
from wardloom.plans.loading.csv_files import (
    ExportFiles,
    select_table_rows,
    parse_typed_records,
    with_row_ids,
)
from wardloom.plans.logs import reset_load_logs
from wardloom.schema import CORE_TABLES, DEFAULT_AS_OF
from wardloom.sources.database import Change, Database, Folder, Snapshot, Source
from wardloom.sources.scratch import materialize, create_temporary_folder

REJECTIONS = "export_refusals"

_IMPORTED_EXPORT_ID = "imported_export_id"
# The column used as the display label for each table's rows.
LABEL_COLUMNS = dict(
    zip(
        CORE_TABLES,
        ("name", "last_name", "last_name", "room_number", "status", "diagnosis"),
        strict=True,
    )
)


def import_csv_export(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the exports to CSV files and overwrite all six tables with the latest export that has no violations.

    Key and foreign key constraints are checked within each export, and a missing folder leaves its table empty. If no
    export is valid, the six tables are unchanged. Rejection reasons are written to ``export_refusals``. Returns every
    row of the resulting database as ``table_name``, ``row_id``, the source ``export_id`` and a ``label``.
    """

    def plan(tables: Snapshot) -> Change | None:
        export = ExportFiles(tables["export_lines"])
        if not export.files:
            return None
        records_df = _round_trip_exports(export, as_of)
        rejections_df = materialize(_count_violations(records_df))
        (selected_export_id,) = (
            export.index.join(rejections_df, "export_id", "left_anti")
            .agg(F.max("export_id"))
            .first()
        )
        report = Change(replace={REJECTIONS: rejections_df})
        if selected_export_id is None:
            return report
        accepted_df = records_df.filter(F.col("export_id") == selected_export_id)
        new_tables = {
            table.name: conform_to_schema(select_table_rows(table, accepted_df), table)
            for table in CORE_TABLES
        }
        return (
            report
            | Change(
                replace=new_tables, properties={_IMPORTED_EXPORT_ID: selected_export_id}
            )
            | reset_load_logs(tables, CORE_TABLES)
        )

    snapshot = Database(spark, source, target).apply("import_csv_export", plan)
    export_id = F.lit(snapshot.manifest.properties.get(_IMPORTED_EXPORT_ID)).cast(
        "bigint"
    )
    labeled_dfs = (
        snapshot[table.name].select(
            F.lit(table.name), table.key, export_id, LABEL_COLUMNS[table]
        )
        for table in CORE_TABLES
    )
    return reduce(DataFrame.union, labeled_dfs).toDF(
        "table_name", "row_id", "export_id", "label"
    )


def _round_trip_exports(export: ExportFiles, as_of: datetime) -> DataFrame:
    """Write all exports to files and read them back as typed records with ``export_id`` and ``row_id``."""
    spark = export.index.sparkSession
    export.lay_out(folder := create_temporary_folder(spark))
    raw_df = spark.read.schema("value string, load int, file int").text(
        folder, lineSep="\n"
    )
    raw_df = raw_df.withColumn(
        "export_id", F.get(F.lit(export.export_ids).cast("array<bigint>"), "load")
    )
    id_offsets = {
        file_index: 0 if file.omits_id else None
        for file_index, file in enumerate(export.files)
    }
    return with_row_ids(
        parse_typed_records(raw_df, export.files, as_of), export.files, id_offsets
    )


def _count_violations(records_df: DataFrame) -> DataFrame:
    """Count the violations within each export by folder, ``kind`` and ``column_name``, as ``record_count``."""
    well_formed_df = records_df.filter("reason IS NULL")
    violations_df = find_violations(
        {table: select_table_rows(table, well_formed_df) for table in CORE_TABLES},
        scope=["export_id"],
    )
    malformed_df = records_df.filter("reason IS NOT NULL").selectExpr(
        "export_id",
        "table_name",
        "'malformed' AS kind",
        "substring_index(reason, ':', -1) AS column_name",
    )
    counts_df = (
        malformed_df.unionByName(violations_df)
        .groupBy(*malformed_df.columns)
        .agg(F.count("*").alias("record_count"))
    )
    return counts_df.withColumnRenamed("table_name", "folder")
