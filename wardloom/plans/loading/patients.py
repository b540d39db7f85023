"""Load the patient records that other sites send to ``staged_patients``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.changes import latest_per_key, with_sequential_ids
from wardloom.operators.joins import lookup, push_down_key_filter
from wardloom.operators.validation import (
    split_valid_and_rejected,
    with_rejection_reason,
)
from wardloom.plans.logs import PATIENT_LOG, REJECTED_PATIENTS
from wardloom.plans.rewrites import prepare_for_append, upsert_by_key, with_effects
from wardloom.schema import PATIENTS
from wardloom.sources.database import Change, Database, Folder, Snapshot, Source


def append_patients(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Append staged patients that have no ``patient_id``, assigning ids in arrival order.

    A row is ``invalid`` if it violates a constraint, and a ``duplicate`` if its dni already exists or was appended by
    an earlier row. Both are written to ``rejected_new_patients``. Returns the log of every row's outcome, which also
    prevents later runs from reprocessing a row.
    """

    def plan(tables: Snapshot) -> Change:
        existing_df = tables["patients"]
        pending_df = tables.not_yet_in(
            PATIENT_LOG,
            tables["staged_patients"].filter("patient_id IS NULL"),
            "row_id",
        )
        checked_df = with_rejection_reason(pending_df, PATIENTS)
        valid_df, _ = split_valid_and_rejected(checked_df)
        earliest_df = valid_df.groupBy("dni").agg(F.min("row_id").alias("row_id"))
        existing_keys_df = push_down_key_filter(
            existing_df.select("dni"), "dni", pending_df
        )
        new_df = lookup(
            earliest_df, {"dni": existing_keys_df}, "left_anti", skewed_like=pending_df
        )
        classified_df = checked_df.join(
            new_df.selectExpr("row_id", "true AS is_new"), "row_id", "left"
        ).selectExpr(
            *pending_df.columns,
            "CASE WHEN is_new THEN 'appended' WHEN reason IS NULL THEN 'duplicate' ELSE 'invalid' END AS outcome",
            "IF(is_new, NULL, coalesce(reason, 'unique:dni')) AS reason",
        )
        numbered_df = with_sequential_ids(
            classified_df,
            existing_df,
            PATIENTS,
            ["row_id"],
            where=F.col("reason").isNull(),
        )
        accepted_df, rejected_df = split_valid_and_rejected(numbered_df)
        return Change(
            append={
                "patients": prepare_for_append(tables, PATIENTS, accepted_df),
                REJECTED_PATIENTS: rejected_df,
                PATIENT_LOG: numbered_df.select(
                    "row_id", "dni", "outcome", "patient_id"
                ),
            }
        )

    return Database(spark, source, target).apply("append_patients", plan)[PATIENT_LOG]


def upsert_patients(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert staged patients by dni, using the latest valid row for each dni. Nulls overwrite existing values.

    Returns all patients with an ``outcome`` of ``inserted``, ``updated`` or ``unchanged``. Invalid rows are written to
    ``rejected_patient_records``. Ids from other sites are local to those sites and are ignored. Only files containing
    updated patients are rewritten, and a bucketed patients table is not shuffled. A run with no changes writes
    nothing.
    """

    def plan(tables: Snapshot) -> Change:
        valid_df, invalid_df = split_valid_and_rejected(
            with_rejection_reason(tables["staged_patients"], PATIENTS)
        )
        upsert_change = upsert_by_key(
            tables, PATIENTS, latest_per_key(valid_df, ["dni"], ["row_id"])
        )
        return upsert_change | tables.gaining(
            "rejected_patient_records", invalid_df, "row_id"
        )

    database = Database(spark, source, target)
    merged_df = with_effects(
        database.tables, database.apply("upsert_patients", plan, run_id), PATIENTS
    )
    outcome_sql = "CASE effect WHEN 'inserted' THEN effect WHEN 'changed' THEN 'updated' ELSE 'unchanged' END AS outcome"
    return merged_df.selectExpr(*PATIENTS.columns, outcome_sql)
