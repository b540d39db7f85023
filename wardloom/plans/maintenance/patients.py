"""Cleanup jobs for the patients table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.changes import update
from wardloom.operators.joins import lookup
from wardloom.operators.validation import IntegrityError, with_rejection_reason
from wardloom.plans.linkage.duplicates import duplicate_patient_clusters
from wardloom.plans.maintenance.refusals import reject_if_invalid
from wardloom.plans.rewrites import apply_stored_layout, rewrite_files
from wardloom.schema import ADMISSIONS, APPOINTMENTS, PATIENTS, Table
from wardloom.sources.database import (
    FILE_COLUMN,
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
)
from wardloom.sources.scratch import materialize

REASSIGNED = "reassigned_rows"


def migrate_email_domain(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    old: str = "example.com",
    new: str = "hospital-central.org",
    run_id: str | None = None,
) -> DataFrame:
    """Migrate email addresses ending in exactly ``@old`` to the ``new`` domain. Returns all patients.

    If any new address exceeds the column length, the whole update is rejected; see ``refused_emails``.
    """

    def plan(snapshot: Snapshot) -> Change:
        patients = snapshot["patients"]
        has_old_domain = F.col("email").endswith(f"@{old}")
        new_email = F.replace(F.col("email"), F.lit(f"@{old}"), F.lit(f"@{new}"))
        validated_df = with_rejection_reason(
            patients.filter(has_old_domain).select(
                "patient_id", new_email.alias("email")
            ),
            PATIENTS,
        )
        updated_df = apply_stored_layout(
            snapshot,
            PATIENTS,
            update(patients, has_old_domain, {"email": new_email}),
            in_place=True,
        )
        return reject_if_invalid(
            snapshot,
            Change(replace={"patients": updated_df}),
            validated_df,
            "refused_emails",
        )

    return Database(spark, source, target).apply("migrate_email_domain", plan, run_id)[
        "patients"
    ]


def delete_orphan_patients(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Delete patients with neither a live appointment nor an admission. Returns the remaining patients."""

    def plan(snapshot: Snapshot) -> Change:
        referenced_ids = (
            snapshot["appointments"]
            .select("patient_id")
            .union(snapshot["admissions"].select("patient_id"))
        )
        retained_df = snapshot["patients"].join(
            referenced_ids.distinct(), "patient_id", "left_semi"
        )
        return Change(
            replace={"patients": apply_stored_layout(snapshot, PATIENTS, retained_df)}
        )

    return Database(spark, source, target).apply(
        "delete_orphan_patients", plan, run_id
    )["patients"]


def merge_duplicate_patients(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Merge each of the ``duplicate_patient_clusters`` into its lowest id, reassigning appointments and admissions.

    Other data is unchanged, and only files containing a deleted id are rewritten. Nothing is published if there are
    no duplicates. ``merged_patients`` retains every deleted record with its ``survivor_id``, and ``reassigned_rows``
    logs the rows reassigned by the latest merge. Returns ``table_name``, ``row_id``, ``patient_id`` and
    ``previous_patient_id`` (the id before that merge) for every patient, appointment and admission.
    """
    fact_tables = (APPOINTMENTS, ADMISSIONS)

    def plan(snapshot: Snapshot) -> Change | None:
        duplicates = duplicate_patient_clusters(spark, snapshot).filter(
            "patient_id <> cluster_id"
        )
        id_mapping = materialize(
            duplicates.selectExpr("patient_id", "cluster_id AS survivor_id")
        )
        if id_mapping.isEmpty():
            return None
        deleted_df = materialize(
            snapshot.located("patients").join(id_mapping, "patient_id")
        )
        facts_df = reduce(
            DataFrame.union,
            (
                _listed(snapshot.located(fact.name), fact, FILE_COLUMN)
                for fact in fact_tables
            ),
        )
        reassigned_df = materialize(lookup(facts_df, {"patient_id": id_mapping}))

        def remap_patient_ids(df: DataFrame) -> DataFrame:
            new_id = F.coalesce("survivor_id", "patient_id")
            return (
                lookup(df, {"patient_id": id_mapping}, "left")
                .withColumn("patient_id", new_id)
                .select(*df.columns)
            )

        def check_referential_integrity(written: Snapshot) -> None:
            referenced_ids = reduce(
                DataFrame.union,
                (written[table.name].select("patient_id") for table in fact_tables),
            )
            if orphan_row := lookup(
                referenced_ids, {"patient_id": id_mapping}, "left_semi"
            ).first():
                raise IntegrityError(
                    f"a row still refers to the deleted patient {orphan_row.patient_id}"
                )

        log_df = reassigned_df.selectExpr(
            "table_name",
            "row_id",
            "survivor_id AS patient_id",
            "patient_id AS previous_patient_id",
        )
        change = Change(
            replace={REASSIGNED: log_df},
            append={"merged_patients": deleted_df.drop(FILE_COLUMN)},
            verify=check_referential_integrity,
        )
        for table in fact_tables:
            change |= rewrite_files(
                snapshot,
                table,
                reassigned_df.filter(F.col("table_name") == table.name),
                remap_patient_ids,
            )
        return change | rewrite_files(
            snapshot,
            PATIENTS,
            deleted_df,
            lambda df: df.join(id_mapping, "patient_id", "anti"),
        )

    after = Database(spark, source, target).apply(
        "merge_duplicate_patients", plan, run_id
    )
    result_df = reduce(
        DataFrame.union, (_listed(after[table.name], table) for table in fact_tables)
    )
    if REASSIGNED in after:
        result_df = result_df.join(after[REASSIGNED], result_df.columns, "left")
    survivors = _listed(
        after["patients"], PATIENTS, "patient_id AS previous_patient_id"
    )
    result_df = survivors.unionByName(result_df, allowMissingColumns=True)
    return result_df.withColumn(
        "previous_patient_id", F.coalesce("previous_patient_id", "patient_id")
    )


def _listed(df: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS row_id",
        "patient_id",
        *extra_exprs,
    )
