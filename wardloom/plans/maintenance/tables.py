"""Jobs that create and truncate tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.plans.logs import reset_load_logs
from wardloom.schema import CORE_TABLES, DERIVED_TABLES, Table
from wardloom.session import run_concurrently
from wardloom.sources.database import (
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
    create_empty_df,
    create_df_from_rows,
    load_snapshot,
)
from wardloom.sources.scratch import generate_scratch_path

_STORED_TABLES = (*CORE_TABLES, *DERIVED_TABLES)
# Alias for all six core tables.
ALL = "all"
DEFAULT_TRUNCATIONS = ("departments", "rooms", "appointments", "doctors,patients", ALL)

_COLUMN_INFO_SCHEMA = """table_name string, column_name string, created boolean, column_position int, data_type string,
    is_required boolean, is_unique boolean, max_length int, parent_table string, has_default boolean"""


def create_tables(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    with_derived: bool = True,
) -> DataFrame:
    """Create any missing core tables as empty tables with their declared schemas. Existing tables are not modified.

    ``with_derived`` includes the audit, budget and archive tables. Returns one row per stored column, with its
    declared constraints, whether this call ``created`` its table, and the table's ``row_count``.
    """
    database = Database(spark, source, target)
    required_tables = _STORED_TABLES if with_derived else CORE_TABLES
    missing_tables = [
        table for table in required_tables if table.name not in database.tables
    ]
    change = Change(
        replace={
            table.name: create_empty_df(spark, table.schema) for table in missing_tables
        }
    )
    after = database.apply("create_tables", lambda snapshot: change)

    metadata = run_concurrently(
        spark,
        lambda table: _describe(after, table, created=table in missing_tables),
        required_tables,
    )
    metadata_df = create_df_from_rows(
        spark,
        [column for table_columns in metadata for column in table_columns],
        _COLUMN_INFO_SCHEMA,
    )
    report_df = metadata_df.join(
        after.row_counts(table.name for table in required_tables), "table_name"
    )
    return report_df.select(
        *metadata_df.columns[:3], "row_count", *metadata_df.columns[3:]
    )


def _describe(snapshot: Snapshot, table: Table, created: bool) -> list[tuple]:
    """Return column metadata, taking names and types from the table's Parquet files if it has any."""
    files = snapshot.files(table.name)
    declared_fields = dict(zip(table.columns, table.fields))
    columns = []
    schema = snapshot.spark.read.parquet(files[0]).schema if files else table.schema
    for position, column in enumerate(
        (column for column in schema if column.name in declared_fields), start=1
    ):
        field = declared_fields[column.name]
        is_key = column.name == table.key
        constraints = field.required or is_key, field.unique or is_key, field.max_length
        parent = field.foreign_key and field.foreign_key.parent
        has_default = field.default is not None
        data_type = column.dataType.simpleString()
        columns.append(
            (
                table.name,
                column.name,
                created,
                position,
                data_type,
                *constraints,
                parent,
                has_default,
            )
        )
    return columns


def rehearse_creation(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Dry-run ``create_tables`` for each ``start_state``: an ``empty`` database and the ``stored`` source.

    Each run writes a separate database under ``target``, so a fresh deployment can be compared with the existing one.
    """
    target = target or generate_scratch_path(spark, "database")
    sources_by_state = {"empty": f"{target}/empty", "stored": source}

    def dry_run(state: str) -> DataFrame:
        metadata_df = create_tables(
            spark, sources_by_state[state], f"{target}/{state}", with_derived=False
        )
        return metadata_df.select(F.lit(state).alias("start_state"), "*")

    return reduce(DataFrame.union, run_concurrently(spark, dry_run, sources_by_state))


def truncate_tables(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    names: Sequence[str],
) -> DataFrame:
    """Truncate the named tables (or ``all`` core tables), cascading to dependent tables and restarting ids at 1.

    Their load logs are reset in the same commit, so a later append can reload the same rows. Returns the row count
    of each truncated table.
    """
    truncated_tables = include_dependent_tables(names)
    database = Database(spark, source, target)
    after = database.apply(
        "truncate_tables",
        lambda snapshot: Change(clear=truncated_tables)
        | reset_load_logs(snapshot, truncated_tables),
    )
    return after.row_counts(table.name for table in truncated_tables)


def include_dependent_tables(names: Sequence[str]) -> list[Table]:
    """Return the named tables and all tables that reference them by foreign key, directly or transitively."""
    names = {*names, *(table.name for table in CORE_TABLES if ALL in names)} - {ALL}
    unknown = names.difference(table.name for table in _STORED_TABLES)
    if unknown or not names:
        raise ValueError(f"name one or more stored tables; unknown: {sorted(unknown)}")
    for (
        table
    ) in (
        _STORED_TABLES
    ):  # Topologically sorted (parents first), so one pass finds all dependents.
        if any(
            foreign_key.parent in names for foreign_key in table.foreign_keys.values()
        ):
            names.add(table.name)
    return [table for table in _STORED_TABLES if table.name in names]


def rehearse_truncations(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    requests: Sequence[str] = DEFAULT_TRUNCATIONS,
) -> DataFrame:
    """Dry-run ``truncate_tables`` on the same source snapshot for each request (comma-separated table names).

    Each run writes a separate database under ``target``. Returns one row per request and table, with a ``truncated``
    flag, ``rows_before``, ``rows_after``, and the ``next_id`` that an inserted row would get.
    """
    before, target = load_snapshot(spark, source), target or generate_scratch_path(
        spark, "database"
    )

    def dry_run(request: str) -> DataFrame:
        names = request.split(",")
        output_path = f"{target}/without-{'-'.join(names)}"
        truncate_tables(spark, before, output_path, names=names)
        after = load_snapshot(spark, output_path)
        truncated_tables = include_dependent_tables(names)
        summaries = (
            after[table.name]
            .selectExpr(
                "count(*) AS rows_after",
                f"coalesce(max({table.key}), 0) + 1 AS next_id",
            )
            .selectExpr(
                "*",
                f"'{table.name}' AS table_name",
                f"{table in truncated_tables} AS truncated",
            )
            for table in CORE_TABLES
        )
        return reduce(DataFrame.union, summaries).withColumn("request", F.lit(request))

    row_counts = before.row_counts(table.name for table in CORE_TABLES)
    return (
        reduce(
            DataFrame.union, run_concurrently(spark, dry_run, dict.fromkeys(requests))
        )
        .join(row_counts, "table_name")
        .selectExpr(
            "request",
            "table_name",
            "truncated",
            "row_count AS rows_before",
            "rows_after",
            "next_id",
        )
    )
