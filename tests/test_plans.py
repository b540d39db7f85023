"""Tests for the physical plan properties that determine whether a job scales."""

import inspect
import re
from unittest import mock

import pytest

from wardloom.catalog import JOBS
from wardloom.operators import joins
from wardloom.plans.analytics.journeys import care_episodes
from wardloom.plans.analytics.patients import outpatient_only_pairs
from wardloom.plans.loading.deliveries import parse_deliveries
from wardloom.plans.reports.appointments import (
    appointment_details,
    monthly_appointment_share,
    patient_visit_sequence,
)
from wardloom.plans.reports.departments import department_performance
from wardloom.plans.synthetic.rows import Generator
from wardloom.plans.synthetic.tiers import MASSIVE
from wardloom.schema import CORE_TABLES
from wardloom.sources.database import load_snapshot

READ_ONLY_JOBS = [
    job
    for job in JOBS.values()
    if re.search(r"\.(reports|analytics|quality)\.", job.__module__)
    and not {"target", "query"} & inspect.signature(job).parameters.keys()
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_jobs_avoid_cartesian_joins_and_python_udfs(spark, awkward, plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
        plan_of(job(spark, awkward)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, hospital, plan_of):
    performance_plan = plan_of(department_performance(spark, hospital))
    assert (
        "EqualTo(status,Completada)" in performance_plan
        and "diagnosis" not in performance_plan
    )
    share_plan = plan_of(monthly_appointment_share(spark, hospital))
    assert (
        "GreaterThanOrEqual(date_time" in share_plan
        and "ReadSchema: struct<date_time:timestamp_ntz>" in share_plan
    )


def test_dimensions_are_broadcast_only_when_small(spark, hospital, plan_of, request):
    assert "hashpartitioning" not in plan_of(appointment_details(spark, hospital))
    request.getfixturevalue("as_if_huge")
    plan = plan_of(appointment_details(spark, hospital))
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(patient_id#\w+, _salt", plan
    )


def test_windows_over_skewed_patient_key_are_partitioned_by_slice(
    spark, awkward, as_if_huge, plan_of
):
    partition_specs = re.findall(
        r"windowspecdefinition\(([^)]*?)start#", plan_of(care_episodes(spark, awkward))
    )
    assert partition_specs and all("_slice" in spec for spec in partition_specs)


def test_visit_sequence_shuffles_appointments_once(spark, awkward, as_if_huge, plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        plan_of(patient_visit_sequence(spark, awkward)),
    )
    assert sum("appointment_id" in columns for columns in shuffle_inputs) == 1


def test_hot_keys_for_multiple_joins_are_detected_in_one_pass(
    spark, awkward, as_if_huge
):
    with mock.patch.object(joins, "_hot_keys", wraps=joins._hot_keys) as hot_keys_spy:
        appointment_details(spark, awkward)
    assert hot_keys_spy.call_count == 1


def test_deliveries_are_parsed_in_one_scan(spark, awkward, plan_of):
    assert (
        plan_of(parse_deliveries(load_snapshot(spark, awkward)["load_lines"])).count(
            "ReadSchema"
        )
        == 1
    )


def test_set_difference_shuffles_once(spark, hospital, plan_of):
    assert (
        plan_of(outpatient_only_pairs(spark, hospital)).count("hashpartitioning") == 1
    )


def test_data_generation_does_not_shuffle_at_scale(spark, plan_of):
    generator = Generator(spark, MASSIVE.scaled(100_000))
    assert not any(
        "Exchange" in plan_of(generator.table(table)) for table in CORE_TABLES
    )
