"""Jobs that write synthetic data, either for the whole database at a size tier or for a single table."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.validation import RuleObserver
from wardloom.plans.logs import reset_load_logs
from wardloom.plans.quality.stored import count_violations, raise_on_violations
from wardloom.plans.synthetic.rows import Generator
from wardloom.plans.synthetic.tiers import MASSIVE, choose_tier
from wardloom.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    CORE_TABLES,
    DEFAULT_AS_OF,
    DEPARTMENTS,
    DOCTORS,
    PATIENTS,
    ROOMS,
    Table,
)
from wardloom.session import run_concurrently
from wardloom.sources.database import (
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
    load_snapshot,
)
from wardloom.sources.scratch import generate_scratch_path


def populate(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    tier: str | None = None,
    scale: float = 1.0,
    seed: int = 0,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite all six tables with synthetic rows whose IDs start at 1. ``source`` need not have any tables yet.

    ``tier`` is ``leve``, ``moderado`` or ``masivo`` and defaults to the ``WARDLOOM_TIER`` environment variable. Any
    other value falls back to ``leve``. ``scale`` multiplies the tier's row counts. Row-level constraints are validated
    during the write and key constraints afterwards; the tables are committed only if all pass. Returns one summary
    row per table.
    """
    generator = Generator(spark, choose_tier(tier).scaled(scale), seed, as_of)
    observers = {
        table.name: RuleObserver(generator.table(table), table) for table in CORE_TABLES
    }
    violations = {}

    def validate(written: Snapshot) -> None:
        for counts in (
            *(observer.breaches() for observer in observers.values()),
            count_violations(written, only_keys=True),
        ):
            violations.update(counts)
        raise_on_violations(violations)

    def plan(snapshot: Snapshot) -> Change:
        synthetic_dfs = {name: observer.rows for name, observer in observers.items()}
        return Change(replace=synthetic_dfs, verify=validate) | reset_load_logs(
            snapshot, CORE_TABLES
        )

    database = Database(spark, source, target)
    before = database.tables
    after = database.apply("populate", plan)

    new_ids = [
        after[t.name].selectExpr(f"'{t.name}' AS table_name", f"{t.key} AS id")
        for t in CORE_TABLES
    ]
    old_rows = [
        before[t.name].selectExpr(f"'{t.name}'", "NULL")
        for t in CORE_TABLES
        if t.name in before
    ]
    violation_counts = [
        F.when(F.col("table_name") == rule[0], count).otherwise(0)
        for rule, count in violations.items()
    ]
    return (
        reduce(DataFrame.union, new_ids + old_rows)
        .groupBy("table_name")
        .agg(
            F.count_if(F.col("id").isNull()).alias("rows_before"),
            F.count("id").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            sum(violation_counts, F.lit(0)).cast("bigint").alias("violations"),
        )
    )


def populate_by_tier(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    settings: Sequence[str] = ("leve", "moderado", "masivo", "otro"),
    seed: int = 0,
) -> DataFrame:
    """Run ``populate`` on the same snapshot for each tier setting, writing to separate subdirectories of ``target``."""
    snapshot = load_snapshot(spark, source)
    base_path = os.fspath(target or generate_scratch_path(spark, "tiers"))

    def populate_tier(setting: str) -> DataFrame:
        summary_df = populate(
            spark, snapshot, f"{base_path}/{setting}", tier=setting, seed=seed
        )
        return summary_df.select(F.lit(setting).alias("setting"), "*")

    return reduce(DataFrame.union, run_concurrently(spark, populate_tier, settings))


def generate_departments(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate departments with unique names, assigned round-robin to the five buildings.

    ``rows`` defaults to the current row count.
    """
    return _replace_with_synthetic(
        DEPARTMENTS, Database(spark, source, target), rows, seed
    )


def generate_rooms(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate rooms with unique numbers, random types and daily rates from 50 to 500.

    ``rows`` defaults to the current row count.
    """
    return _replace_with_synthetic(ROOMS, Database(spark, source, target), rows, seed)


def generate_doctors(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate doctors with unique random license numbers.

    ``rows`` defaults to the current row count.
    """
    return _replace_with_synthetic(DOCTORS, Database(spark, source, target), rows, seed)


def generate_patients(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate patients with unique national IDs (``dni``) and email addresses derived from their names.

    ``rows`` defaults to the current row count.
    """
    return _replace_with_synthetic(
        PATIENTS, Database(spark, source, target), rows, seed
    )


def generate_appointments(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate appointments distributed uniformly over one year and across statuses, patients and doctors.

    ``rows`` defaults to the current row count.
    """
    return _replace_with_synthetic(
        APPOINTMENTS, Database(spark, source, target), rows, seed
    )


def generate_admissions(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate admissions lasting 1 to 15 days, each with a one-sentence diagnosis.

    ``rows`` defaults to the current row count.
    """
    return _replace_with_synthetic(
        ADMISSIONS, Database(spark, source, target), rows, seed
    )


def _replace_with_synthetic(
    table: Table, database: Database, rows: int | None, seed: int
) -> DataFrame:
    """Overwrite one table with synthetic rows whose foreign keys range from 1 to the parent table's row count.

    Running all six jobs into one target therefore gives a valid database of the source's size without its data.
    Row-level constraints are validated during the write, and the rows are committed only if all pass.
    """

    def plan(snapshot: Snapshot) -> Change:
        tables_to_count = [
            foreign_key.parent for foreign_key in table.foreign_keys.values()
        ] + ([table.name] if rows is None else [])
        row_counts = {
            table.name: rows,
            **dict(
                snapshot.row_counts(tables_to_count).collect()
                if tables_to_count
                else []
            ),
        }
        observer = RuleObserver(
            Generator(database.spark, MASSIVE.with_rows(row_counts), seed).table(table),
            table,
        )
        change = Change(
            replace={table.name: observer.rows},
            verify=lambda written: raise_on_violations(observer.breaches()),
        )
        return change | reset_load_logs(snapshot, [table])

    return database.apply(f"generate_{table.name}", plan)[table.name]
