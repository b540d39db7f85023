"""Data quality checks for staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.joins import lookup, push_down_key_filter
from wardloom.operators.sets import not_in
from wardloom.operators.validation import breaches, row_rules, with_foreign_key_markers
from wardloom.schema import (
    ADMISSIONS,
    PATIENTS,
    ROOM_CHANGES,
    ROOMS,
    STAGED_ADMISSIONS,
    STAGED_PATIENTS,
    Table,
)
from wardloom.sources.database import Source, load_snapshot


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows with duplicate (``repeated``) or null (``missing``) primary keys in staged patients and admissions."""
    tables = load_snapshot(spark, source)
    key_dfs = [
        tables[staged.name].selectExpr(
            f"'{staged.name}' AS table_name", f"{table.key} AS key_value", "row_id"
        )
        for staged, table in (
            (STAGED_PATIENTS, PATIENTS),
            (STAGED_ADMISSIONS, ADMISSIONS),
        )
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy(
            "table_name",
            F.expr("IF(key_value IS NULL, 'missing', 'repeated') AS kind"),
            "key_value",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .filter("key_value IS NULL OR row_count > 1")
    )


def check_unique_dni(spark: SparkSession, source: Source) -> DataFrame:
    """Find staged patients whose DNI (national id) is duplicated in the batch or belongs to another stored patient."""
    tables = load_snapshot(spark, source)
    staged = (
        tables["staged_patients"]
        .filter("dni IS NOT NULL")
        .select("row_id", "dni", "patient_id")
    )
    duplicate_dnis = (
        staged.selectExpr("dni", "1 AS staged", "NULL AS stored_id")
        .union(
            push_down_key_filter(tables["patients"], "dni", staged).selectExpr(
                "dni", "0", "patient_id"
            )
        )
        .groupBy("dni")
        .agg(
            F.sum("staged").alias("staged_count"),
            F.min("stored_id").alias("stored_patient_id"),
        )
        .filter(
            "staged_count > 1 OR staged_count = 1 AND stored_patient_id IS NOT NULL"
        )
    )
    conflict_expr = "stored_patient_id IS NOT NULL AND stored_patient_id IS DISTINCT FROM patient_id"
    return (
        lookup(staged, {"dni": duplicate_dnis})
        .selectExpr(
            "row_id",
            "dni",
            "staged_count",
            "stored_patient_id",
            f"{conflict_expr} AS held_by_other",
        )
        .filter("staged_count > 1 OR held_by_other")
    )


def certainly_new_patients(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = ("last_name", "birth_date", "gender", "email"),
) -> DataFrame:
    """Find staged patients that cannot match any stored patient, using a null-aware anti join.

    Following SQL ``NOT IN`` semantics, each returned row differs from every stored patient in at least one ``by``
    column that is non-null on both sides, so it can be registered without a duplicate check.
    """
    tables = load_snapshot(spark, source)
    return not_in(tables["staged_patients"], by, tables["patients"].select(*by))


def check_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """List every missing, too long, out-of-range or disallowed value in staged patients, admissions and room prices."""
    tables = load_snapshot(spark, source)

    def validate_table(staged: Table, target_table: Table) -> DataFrame:
        violations = breaches(
            tables[staged.name], row_rules(target_table), [staged.key]
        )
        return violations.selectExpr(
            f"'{staged.name}' AS table_name",
            f"{staged.key} AS row_key",
            "kind",
            "column_name",
        )

    room_violations = validate_table(
        ROOM_CHANGES, ROOMS
    ).distinct()  # Deduplicate: price list entries can be resent
    return (
        validate_table(STAGED_PATIENTS, PATIENTS)
        .union(validate_table(STAGED_ADMISSIONS, ADMISSIONS))
        .union(room_violations)
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find staged admissions that reference a nonexistent patient, room or doctor. Null foreign keys pass."""
    tables = load_snapshot(spark, source)
    foreign_keys = ADMISSIONS.foreign_keys
    staged = tables["staged_admissions"].select("row_id", *foreign_keys)
    marked_df, rules = with_foreign_key_markers(staged, ADMISSIONS, tables)
    name_cases = " ".join(
        f"WHEN '{column}' THEN '{fk.name}'" for column, fk in foreign_keys.items()
    )
    value_cases = " ".join(f"WHEN '{column}' THEN {column}" for column in foreign_keys)
    return breaches(marked_df, rules, staged.columns).selectExpr(
        "row_id",
        f"CASE column_name {name_cases} END AS constraint_name",
        f"CASE column_name {value_cases} END AS missing_id",
    )
