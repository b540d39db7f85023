"""Data quality checks for stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.joins import lookup
from wardloom.operators.validation import IntegrityError, checked_rules, find_violations
from wardloom.schema import CORE_TABLES, Table
from wardloom.sources.database import (
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
    load_snapshot,
)

VIOLATIONS = "stored_violations"

_RULE_COLUMNS = ["table_name", "kind", "column_name"]


def check_stored_tables(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Validate the six core tables against all declared constraints and report the violation count for each.

    Parquet does not enforce constraints, so use this to validate tables written by other tools. Each violation is
    written to ``stored_violations`` with its row's primary key.
    """

    def plan(tables: Snapshot) -> Change:
        return Change(
            replace={
                VIOLATIONS: find_violations(_with_row_keys(tables), keep=["row_key"])
            }
        )

    snapshot = Database(spark, source, target).apply("check_stored_tables", plan)
    rule_values = ", ".join(map(str, checked_rules(_with_row_keys(snapshot))))
    return (
        spark.sql(f"VALUES {rule_values}")
        .toDF(*_RULE_COLUMNS)
        .join(snapshot.row_counts(table.name for table in CORE_TABLES), "table_name")
        .join(
            snapshot[VIOLATIONS].groupBy(*_RULE_COLUMNS).count(), _RULE_COLUMNS, "left"
        )
        .select(
            *_RULE_COLUMNS, "row_count", F.zeroifnull("count").alias("violation_count")
        )
    )


def _with_row_keys(tables: Snapshot) -> dict[Table, DataFrame]:
    return {
        table: tables[table.name].withColumn("row_key", F.col(table.key))
        for table in CORE_TABLES
    }


def require_valid(tables: Snapshot) -> None:
    """Validate the six core tables and raise ``IntegrityError`` listing the violated constraints, if any."""
    raise_on_violations(count_violations(tables))


def count_violations(
    tables: Snapshot, *, only_keys: bool = False
) -> dict[tuple[str, str, str], int]:
    """Count the failing rows for each violated constraint, keyed by (table name, kind, column name)."""
    counts = (
        find_violations(_with_row_keys(tables), only_keys=only_keys)
        .groupBy(*_RULE_COLUMNS)
        .count()
    )
    return {tuple(rule): count for *rule, count in counts.collect()}


def raise_on_violations(violations: Mapping[tuple[str, str, str], int]) -> None:
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{':'.join(rule)} is broken by {n} rows"
                for rule, n in violations.items()
            )
        )


def check_delete_restrict(spark: SparkSession, source: Source) -> DataFrame:
    """Count the child rows that would block a hard delete of soft-deleted departments and their doctors."""
    tables = load_snapshot(spark, source)
    inactive_departments = (
        tables["departments"].filter("NOT is_active").select("department_id")
    )
    doctors = tables["doctors"].select("doctor_id", "department_id")
    affected_doctors = lookup(
        doctors, {"department_id": inactive_departments}, "left_semi"
    )
    return find_blocking_references(
        tables, {"departments": inactive_departments, "doctors": affected_doctors}
    )


def find_blocking_references(
    tables: Snapshot, pending_deletes: Mapping[str, DataFrame]
) -> DataFrame:
    """Count child rows that reference ``pending_deletes`` (keyed by table name), per parent row and foreign key."""
    reference_counts = [
        tables[child.name]
        .groupBy(column)
        .agg(F.count("*").alias("child_count"))
        .join(pending_deletes[fk.parent], column, "left_semi")
        .selectExpr(
            f"'{fk.parent}' AS parent_table",
            f"{column} AS parent_id",
            f"'{fk.name}' AS constraint_name",
            "child_count",
        )
        for child in CORE_TABLES
        for column, fk in child.foreign_keys.items()
        if fk.parent in pending_deletes
    ]
    return reduce(DataFrame.union, reference_counts)
