"""Publish all standard reports from one consistent snapshot."""

from __future__ import annotations

import os
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from wardloom.plans.reports import appointments, departments, people, rooms
from wardloom.schema import DEFAULT_AS_OF
from wardloom.session import run_concurrently
from wardloom.sources.database import Folder, Source, load_snapshot
from wardloom.sources.files import new_edition
from wardloom.sources.scratch import generate_scratch_path


def publish_reports(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the ten standard reports on a single database snapshot and publish each as Parquet to ``target/NAME``.

    Output is staged and replaces the previous version only after all reports are written. Returns the row count
    for each report.
    """
    reports = {
        "appointment_details": appointments.appointment_details,
        "rooms_above_type_average": rooms.rooms_above_type_average,
        "busy_doctors": appointments.busy_doctors,
        "patient_visit_sequence": appointments.patient_visit_sequence,
        "people_directory": people.people_directory,
        "department_performance": departments.department_performance,
        "patient_age_groups": partial(people.patient_age_groups, as_of=as_of),
        "monthly_appointment_share": appointments.monthly_appointment_share,
        "patient_email_domains": people.patient_email_domains,
        "reconciled_rate_report": rooms.reconciled_rate_report,
    }
    tables, target = load_snapshot(spark, source), os.fspath(
        target or generate_scratch_path(spark, "reports")
    )
    with new_edition(spark, target) as staging_dir:
        run_concurrently(
            spark,
            lambda name: reports[name](spark, tables).write.parquet(
                f"{staging_dir}/{name}"
            ),
            reports,
        )
    row_counts = (
        spark.read.parquet(f"{target}/{name}").selectExpr(
            f"'{name}' AS report_name", "count(*) AS row_count"
        )
        for name in reports
    )
    return reduce(DataFrame.union, row_counts)
