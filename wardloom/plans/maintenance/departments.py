"""Soft deletion of departments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.changes import update
from wardloom.plans.reports.departments import active_departments
from wardloom.sources.database import Change, Database, Folder, Snapshot, Source


def soft_delete_department(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    department_ids: Sequence[int] = (10,),
    run_id: str | None = None,
) -> DataFrame:
    """Mark departments inactive, keeping their rows and all references to them. Returns the active departments."""

    def plan(snapshot: Snapshot) -> Change:
        is_selected = F.col("department_id").isin(list(department_ids))
        return Change(
            replace={
                "departments": update(
                    snapshot["departments"], is_selected, {"is_active": F.lit(False)}
                )
            }
        )

    return active_departments(
        spark,
        Database(spark, source, target).apply("soft_delete_department", plan, run_id),
    )
