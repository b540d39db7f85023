"""Column-level diffs between two database versions."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.running import RunningSum, with_running_aggregates
from wardloom.plans.maintenance.run import maintenance_run
from wardloom.schema import CORE_TABLES, DEFAULT_AS_OF, ROOMS, Table
from wardloom.sources.database import Folder, Snapshot, Source, load_snapshot
from wardloom.sources.scratch import generate_scratch_path


def compare_databases(
    spark: SparkSession, source: Source, *, newer: Source
) -> DataFrame:
    """Diff the core tables of ``source`` against a ``newer`` version, without modifying either.

    Rows are joined on id (room number for rooms), and the join key is returned as ``row_key``. An unmatched row
    yields one ``delete`` or ``insert``; a matched row yields one ``update`` per changed column, with the old and new
    values cast to strings. Value comparisons are null-safe. Files shared by both versions are skipped.
    """
    old = load_snapshot(spark, source)
    new = load_snapshot(spark, newer)
    return reduce(
        DataFrame.union, (_diff_table(table, old, new) for table in CORE_TABLES)
    )


def diff_database_versions(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run ``maintenance_run``, writing to ``target``, and return the resulting diff from ``compare_databases``."""
    before = load_snapshot(spark, source)
    target = target or generate_scratch_path(spark, "database")
    maintenance_run(spark, before, target, as_of=as_of)
    return compare_databases(spark, before, newer=target)


def _diff_table(table: Table, old: Snapshot, new: Snapshot) -> DataFrame:
    def read_join_side(snapshot: Snapshot, other: Snapshot, alias: str) -> DataFrame:
        df = snapshot.read(
            table.name,
            sorted(set(snapshot.files(table.name)) - set(other.files(table.name))),
        )
        if table is not ROOMS:
            return df.select(
                F.col(table.key).alias("key"), F.struct(*table.columns).alias(alias)
            )
        # Match rooms with duplicate numbers in id order.
        df = with_running_aggregates(
            df, ["room_number"], ["room_id"], {"nth": RunningSum(F.lit(1))}
        )
        return df.select(
            F.col("room_number").alias("key"),
            "nth",
            F.struct(*table.columns).alias(alias),
        )

    def build_change_expr(column: str, kind: str) -> str:
        old_value, new_value = (
            (f"old.{column}", f"new.{column}") if column else ("NULL", "NULL")
        )
        value_exprs = (
            f"string({old_value}) AS old_value, string({new_value}) AS new_value"
        )
        return (
            f"struct('{column}' AS column_name, '{kind}' AS change_kind, {value_exprs})"
        )

    update_exprs = (
        f"IF(old.{name} <=> new.{name}, NULL, {build_change_expr(name, 'update')})"
        for name in table.columns
    )
    changes_expr = f"""CASE WHEN new IS NULL THEN array({build_change_expr("", "delete")})
                       WHEN old IS NULL THEN array({build_change_expr("", "insert")})
                       ELSE array({", ".join(update_exprs)}) END"""
    old_df = read_join_side(old, new, "old")
    return (
        old_df.join(read_join_side(new, old, "new"), old_df.columns[:-1], "full")
        .filter("NOT old <=> new")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "string(key) AS row_key",
            f"inline({changes_expr})",
        )
        .filter("change_kind IS NOT NULL")
    )
