"""Load the new admissions and discharge notices that wards send to ``staged_admissions``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.changes import (
    fill_defaults,
    latest_per_key,
    update_from,
    with_sequential_ids,
)
from wardloom.operators.joins import lookup
from wardloom.operators.numbering import highest_id, number_rows
from wardloom.operators.sizes import materialize_if_large
from wardloom.operators.validation import (
    Rule,
    reason,
    row_rules,
    split_valid_and_rejected,
    with_rejection_reason,
)
from wardloom.plans.logs import ADMISSION_LOG, REJECTED_STAYS
from wardloom.plans.rewrites import find_by_key, prepare_for_append, rewrite_by_key
from wardloom.schema import ADMISSIONS
from wardloom.sources.database import (
    FILE_COLUMN,
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
    load_snapshot,
)
from wardloom.sources.scratch import materialize

REJECTED_NOTICES = "rejected_discharge_notices"


def apply_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dates of each staged admission with defaults applied to omitted columns.

    An omitted admission date defaults to ``received_at`` and an omitted discharge date to null. Explicit nulls are
    preserved.
    """
    staged = load_snapshot(spark, source)["staged_admissions"]
    return fill_defaults(
        staged, ADMISSIONS, F.col("received_at"), F.col("omitted_columns")
    ).selectExpr(
        "row_id",
        "admission_date",
        "discharge_date",
        "array_contains(omitted_columns, 'admission_date') IS TRUE AS defaulted",
    )


def assign_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign missing staged admission ids sequentially, in arrival order, after the highest stored or staged id."""
    tables = load_snapshot(spark, source)
    staged = tables["staged_admissions"].selectExpr(
        "row_id", "admission_id", "admission_id IS NULL AS assigned"
    )
    max_id = highest_id("admission_id", tables["admissions"], staged)
    numbered = number_rows(
        staged.filter("assigned"), "admission_id", ["row_id"], after=max_id
    )
    return staged.filter("NOT assigned").unionByName(numbered)


def append_admissions(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Append the staged admissions that have no id yet and pass row-level and foreign key validation.

    An omitted admission date defaults to ``received_at`` and an omitted discharge date to null. Ids are assigned in
    arrival order. Returns the log of appended rows; invalid rows go to ``rejected_new_admissions``. Admissions have no
    natural key, so these two tables track processed rows to make reruns idempotent.
    """

    def plan(tables: Snapshot) -> Change | None:
        pending = tables["staged_admissions"].filter("admission_id IS NULL")
        for log_table in (ADMISSION_LOG, REJECTED_STAYS):
            pending = tables.not_yet_in(log_table, pending, "row_id")
        if ADMISSION_LOG in tables and pending.isEmpty():
            return None
        omitted_dates = F.array_intersect(
            "omitted_columns", F.lit(["admission_date", "discharge_date"])
        )
        validated = with_rejection_reason(
            fill_defaults(pending, ADMISSIONS, F.col("received_at"), omitted_dates),
            ADMISSIONS,
            tables,
        )
        numbered = with_sequential_ids(
            validated,
            tables["admissions"],
            ADMISSIONS,
            ["row_id"],
            where=F.col("reason").isNull(),
        )
        accepted, rejected = split_valid_and_rejected(numbered)
        return Change(
            append={
                "admissions": prepare_for_append(tables, ADMISSIONS, accepted),
                ADMISSION_LOG: accepted.select("row_id", *ADMISSIONS.columns),
                REJECTED_STAYS: rejected,
            }
        )

    return Database(spark, source, target).apply("append_admissions", plan)[
        ADMISSION_LOG
    ]


def record_discharges(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Update each admission's discharge time from its latest valid notice and return all admissions.

    Notices for an unknown admission, or with a discharge time before the admission time, go to
    ``rejected_discharge_notices``. Only files containing changed admissions are rewritten, and bucketed admissions
    are not shuffled. A run with no new data writes nothing.
    """

    def plan(tables: Snapshot) -> Change:
        notices = (
            tables["staged_admissions"]
            .select("row_id", "admission_id", "discharge_date")
            .dropna()
        )
        matched = find_by_key(
            tables,
            ADMISSIONS,
            materialize_if_large(notices.select("admission_id").distinct()),
        )
        matched = materialize(
            matched.selectExpr(
                "admission_id",
                "admission_date",
                "discharge_date AS stored_date",
                FILE_COLUMN,
            )
        )
        rules = [
            Rule("foreign_key", "admission_id", f"{FILE_COLUMN} IS NULL"),
            *row_rules(ADMISSIONS, ["discharge_date"]),
        ]
        validated = lookup(notices, {"admission_id": matched}, "left").withColumn(
            "reason", reason(rules)
        )
        accepted, rejected = split_valid_and_rejected(materialize_if_large(validated))
        latest_updates = latest_per_key(accepted, ["admission_id"], ["row_id"]).filter(
            "NOT discharge_date <=> stored_date"
        )
        changes = materialize(
            latest_updates.select("admission_id", "discharge_date", FILE_COLUMN)
        )
        rejection_change = tables.gaining(
            REJECTED_NOTICES, rejected.select(*notices.columns, "reason"), "row_id"
        )
        return (
            rewrite_by_key(
                tables, ADMISSIONS, changes, partial(update_from, key="admission_id")
            )
            | rejection_change
        )

    return Database(spark, source, target).apply("record_discharges", plan, run_id)[
        "admissions"
    ]
