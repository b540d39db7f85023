"""Parse, validate and load CSV deliveries that each contain a full database.

``load_lines`` holds the records of all deliveries, one per row. A delivery has one file per table, and its ids are
scoped to that delivery. All deliveries are processed in the same passes, keyed by ``load_id``, so the number of
Spark jobs does not grow with the number of deliveries and a large delivery is distributed like any other data.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.changes import conform_to_schema
from wardloom.operators.numbering import number_rows
from wardloom.operators.running import RunningSum, with_running_aggregates
from wardloom.operators.validation import split_valid_and_rejected, find_violations
from wardloom.plans.logs import reset_load_logs
from wardloom.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    CORE_FIELDS,
    CORE_TABLES,
    LOAD_LINES,
    PATIENTS,
    Field,
    Table,
)
from wardloom.session import run_concurrently
from wardloom.sources.csv import (
    has_line_break,
    parse_mixed_records,
    parse_records,
    with_file_position,
)
from wardloom.sources.database import (
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
    create_empty_df,
    load_snapshot,
)
from wardloom.sources.files import RemotePath
from wardloom.sources.records import RECORD_COLUMN
from wardloom.sources.scratch import (
    materialize,
    create_temporary_folder,
    temporary_scope,
)

# These tables are delivered without ids; ids are assigned in file order.
AUTO_ID_TABLES = (APPOINTMENTS, ADMISSIONS)

VIOLATIONS = "delivery_violations"

_FILE_KEY = ("load_id", "target_table")


def delivered_fields(table: Table) -> Sequence[Field]:
    return table.fields[1:] if table in AUTO_ID_TABLES else table.fields


def parse_file(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse the lines of one table into typed records, setting ``reason`` on malformed ones."""
    return parse_records(
        lines_df.filter(F.col("target_table") == table.name), delivered_fields(table)
    )


def is_round_trip_safe() -> Column:
    """Check that a record can be written to a file and read back unchanged. Any that cannot is malformed anyway."""
    return ~has_line_break() & ~F.col(RECORD_COLUMN).startswith("\N{BYTE ORDER MARK}")


def load_patients_csv(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Parse the patient records of all deliveries into ``delivered_patients`` and return that table.

    Malformed records are written to ``malformed_patients`` with their raw text. Constraints are not checked here.
    """

    def plan(tables: Snapshot) -> Change:
        valid_df, malformed_df = split_valid_and_rejected(
            parse_file(tables["load_lines"], PATIENTS)
        )
        return _build_landing_change(PATIENTS, valid_df, malformed_df)

    return Database(spark, source, target).apply("load_patients_csv", plan)[
        "delivered_patients"
    ]


def load_appointments_csv(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Parse the appointment records of all deliveries into ``delivered_appointments`` and return that table.

    Within each delivery, well-formed records get sequential ids in file order, starting at 1. Malformed records are
    written to ``malformed_appointments`` with their raw text. Constraints are not checked here.
    """

    def plan(tables: Snapshot) -> Change:
        valid_df, malformed_df = split_valid_and_rejected(
            _materialize_parsed(parse_file(tables["load_lines"], APPOINTMENTS))
        )
        numbered_df = with_running_aggregates(
            valid_df, ["load_id"], ["line_id"], {"appointment_id": RunningSum(F.lit(1))}
        )
        return _build_landing_change(APPOINTMENTS, numbered_df, malformed_df)

    return Database(spark, source, target).apply("load_appointments_csv", plan)[
        "delivered_appointments"
    ]


def _build_landing_change(
    table: Table, valid_df: DataFrame, malformed_df: DataFrame
) -> Change:
    return Change(
        replace={
            f"delivered_{table.name}": valid_df.select(
                "line_id", "load_id", *table.columns
            ),
            f"malformed_{table.name}": malformed_df.select(
                "line_id", "load_id", RECORD_COLUMN, "reason"
            ),
        }
    )


def _materialize_parsed(records_df: DataFrame) -> DataFrame:
    """Materialize parsed records, keeping the raw text only for malformed ones."""
    return materialize(
        records_df.withColumn(
            RECORD_COLUMN, F.when(F.col("reason").isNotNull(), F.col(RECORD_COLUMN))
        )
    )


def parse_deliveries(lines_df: DataFrame) -> DataFrame:
    """Parse all records in one scan into a wide DataFrame where each row populates its own table's columns."""
    layouts = [
        [field.name for field in delivered_fields(table)] for table in CORE_TABLES
    ]

    def layout_lookup_sql(values: Iterable[object]) -> str:
        return f"get(array({', '.join(map(str, values))}), _layout)"

    def field_index_sql(name: str) -> str:
        return layout_lookup_sql(
            layout.index(name) if name in layout else "NULL" for layout in layouts
        )

    field_indexes = {
        field: field_index_sql(field.name)
        for field in CORE_FIELDS
        if any(field.name in names for names in layouts)
    }
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN {index}" for index, table in enumerate(CORE_TABLES)
    )
    lines_df = lines_df.withColumn(
        "_layout", F.expr(f"CASE target_table {when_clauses} END")
    )
    parsed_df = parse_mixed_records(
        lines_df, field_indexes, layout_lookup_sql(map(len, layouts))
    )
    return parsed_df.withColumn(
        "reason", F.expr("IF(_layout IS NULL, 'malformed:target_table', reason)")
    ).drop("_layout")


def _is_for_core_table() -> Column:
    return F.col("target_table").isin([table.name for table in CORE_TABLES])


def _select_well_formed(records_df: DataFrame, table: Table) -> DataFrame:
    table_df = records_df.filter(f"target_table = '{table.name}' AND reason IS NULL")
    return table_df.drop(table.key) if table in AUTO_ID_TABLES else table_df


def find_delivery_violations(records_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return all violations in the parsed records. Malformed records are reported as such and skip constraint checks."""
    tables = {table: _select_well_formed(records_df, table) for table in CORE_TABLES}
    violations_df = find_violations(
        tables, keep_columns, scope=["load_id"]
    ).withColumnRenamed("table_name", "target_table")
    unparseable_df = records_df.filter("reason IS NOT NULL")
    malformed_df = unparseable_df.selectExpr(
        *keep_columns, *_FILE_KEY, "'malformed' AS kind", "'' AS column_name"
    )
    return malformed_df.unionByName(violations_df)


def validate_database(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Validate each delivery independently against all constraints, then write and return ``delivery_violations``."""

    def plan(tables: Snapshot) -> Change:
        records_df = _materialize_parsed(parse_deliveries(tables["load_lines"]))
        return Change(
            replace={VIOLATIONS: find_delivery_violations(records_df, "line_id")}
        )

    return Database(spark, source, target).apply("validate_database", plan)[VIOLATIONS]


def bulk_load_all_or_nothing(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Write the deliveries in ``load_lines`` to CSV files and load them as ``load_csv_deliveries`` does.

    Records that cannot be written to a file go directly to the loader, so their delivery is still rejected.
    """
    lines_df = load_snapshot(spark, source)["load_lines"]
    is_writable = _is_for_core_table() & is_round_trip_safe()
    with temporary_scope():
        folder = create_temporary_folder(spark)
        sorted_df = (
            lines_df.filter(is_writable)
            .orderBy(*_FILE_KEY, "line_id")
            .select(*_FILE_KEY, RECORD_COLUMN)
        )
        sorted_df.write.partitionBy(*_FILE_KEY).mode("append").text(folder)
        unwritable_df = (
            lines_df.filter(~is_writable)
            .drop("line_id")
            .withColumn("reason", F.lit("malformed:unwritable"))
        )
        return _load(
            _read_deliveries(spark, folder).unionByName(
                unwritable_df, allowMissingColumns=True
            ),
            target,
        )


def load_csv_deliveries(
    spark: SparkSession, source: Folder, target: Folder | None = None
) -> DataFrame:
    """Overwrite the six tables in ``target`` with a CSV delivery, provided it has no violations.

    Files are read from ``source/load_id=N/target_table=NAME/``. Deliveries apply in ascending ``load_id`` order and
    each is a full overwrite, so only the last accepted one is written. If none is accepted, the database is left
    unchanged; a new database gets six empty tables. Rejection reasons are written to ``load_refusals``.

    Returns one row per delivery and table with ``record_count``, the delivery's ``accepted`` flag and ``stored_rows``.
    """
    return _load(_read_deliveries(spark, os.fspath(source)), target)


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    if any(
        name.startswith("load_id=") for name in RemotePath(spark, folder).list_names()
    ):
        raw_df = spark.read.schema(
            "value string, load_id bigint, target_table string"
        ).text(folder)
        return parse_deliveries(with_file_position(raw_df))
    if spark.read.text(folder, recursiveFileLookup=True).inputFiles():
        raise ValueError(
            f"the files in {folder} must be in subfolders load_id=N/target_table=NAME"
        )
    return parse_deliveries(create_empty_df(spark, LOAD_LINES.schema))


def _load(parsed_df: DataFrame, target: Folder | None) -> DataFrame:
    database = Database.standalone(parsed_df.sparkSession, target)
    missing_tables = [
        table for table in CORE_TABLES if table.name not in database.tables
    ]
    if missing_tables:
        database.apply("create_tables", lambda tables: Change(clear=missing_tables))

    def plan(tables: Snapshot) -> Change:
        records_df = _materialize_parsed(parsed_df)
        # A single aggregation yields each file's record count (null kind) and its violation count per rule.
        counts_df = materialize(
            find_delivery_violations(records_df)
            .unionByName(records_df.select(*_FILE_KEY), allowMissingColumns=True)
            .groupBy(*_FILE_KEY, "kind", "column_name")
            .agg(F.count("*").alias("record_count"))
        )
        rejections_df = counts_df.filter("kind IS NOT NULL")
        verdicts_df = (
            counts_df.filter("kind IS NULL")
            .join(
                rejections_df.selectExpr("load_id", "true AS refused").distinct(),
                "load_id",
                "left",
            )
            .selectExpr(*_FILE_KEY, "record_count", "refused IS NULL AS accepted")
        )
        selected_load_id = (
            verdicts_df.filter("accepted").agg(F.max("load_id")).first()[0]
        )
        is_selected = F.col("load_id").eqNullSafe(selected_load_id)
        reports = {
            "load_verdicts": verdicts_df.withColumn("stored", is_selected),
            "load_refusals": rejections_df,
        }
        if selected_load_id is None:
            return Change(replace=reports)
        return Change(
            replace=_split_by_table(records_df.filter(is_selected)) | reports
        ) | reset_load_logs(tables, CORE_TABLES)

    snapshot = database.apply("load_csv_deliveries", plan)
    row_counts_df = snapshot.row_counts(
        table.name for table in CORE_TABLES
    ).withColumnRenamed("table_name", "target_table")
    return (
        snapshot["load_verdicts"]
        .join(row_counts_df, "target_table", "left")
        .selectExpr(
            *_FILE_KEY,
            "record_count",
            "accepted",
            "IF(stored, row_count, 0) AS stored_rows",
        )
    )


def _split_by_table(records_df: DataFrame) -> dict[str, DataFrame]:
    """Split one valid delivery into its six typed tables."""

    def build_table_df(table: Table) -> DataFrame:
        df = _select_well_formed(records_df, table).select(
            "position", *(field.name for field in delivered_fields(table))
        )
        return conform_to_schema(
            number_rows(df, table.key, ["position"]) if table in AUTO_ID_TABLES else df,
            table,
        )

    table_names = [table.name for table in CORE_TABLES]
    return dict(
        zip(
            table_names,
            run_concurrently(records_df.sparkSession, build_table_df, CORE_TABLES),
        )
    )
