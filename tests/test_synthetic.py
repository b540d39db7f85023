import math
import re
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from unittest import mock

import pytest

from tests.helpers import (
    parse_datetime,
    collect_tables,
    counted_jobs,
    connect_duckdb,
    executed_plans,
    collect_sorted_rows,
)
from wardloom.operators.validation import IntegrityError
from wardloom.plans.synthetic import jobs, tiers, vocabulary
from wardloom.plans.synthetic.rows import Generator
from wardloom.schema import ADMISSIONS, APPOINTMENTS, CORE_TABLES, DOCTORS, ROOMS
from wardloom.sources.database import load_snapshot

START = parse_datetime("2023-01-01 08:00")


def assert_same_distribution(values, population):
    """Assert that value frequencies match ``population`` within five standard deviations."""
    observed = Counter(values)
    weights = Counter(population)
    assert observed.keys() <= weights.keys()
    for value, weight in weights.items():
        p = weight / weights.total()
        assert (
            abs(observed[value] - p * observed.total())
            <= 5 * math.sqrt(observed.total() * p * (1 - p)) + 1
        )


def get_sequential_ids(hospital, table):
    return list(range(1, len(connect_duckdb(hospital).view(table)) + 1))


def run_generator_job(job, spark, hospital, table):
    rows = sorted(job(spark, hospital).collect())
    assert [row[0] for row in rows] == get_sequential_ids(hospital, table)
    assert all(
        value is not None and "," not in str(value) for row in rows for value in row
    )
    return rows


def test_generates_departments_and_rooms(spark, hospital):
    departments = run_generator_job(
        jobs.generate_departments, spark, hospital, "departments"
    )
    assert len({row.name for row in departments}) == len(departments)
    assert [row.location for row in departments[:6]] == [
        f"Edificio {letter}" for letter in "ABCDEA"
    ]
    rooms = run_generator_job(jobs.generate_rooms, spark, hospital, "rooms")
    assert all(
        row.room_number == f"H-{row.room_id + 99}" and 50 <= row.daily_rate <= 500
        for row in rooms
    )
    assert_same_distribution(
        (row.room_type for row in rooms), ["General", "UCI", "Privada"]
    )
    assert_same_distribution(
        (row.daily_rate < Decimal(275) for row in rooms), [True, False]
    )


def test_generates_doctors(spark, hospital):
    doctors = run_generator_job(jobs.generate_doctors, spark, hospital, "doctors")
    assert all(re.fullmatch(r"LIC-\d{5}", row.license_number) for row in doctors)
    assert all(
        date(2013, 11, 1) <= row.hire_date <= date(2023, 11, 1) for row in doctors
    )
    assert_same_distribution(
        (row.department_id for row in doctors),
        get_sequential_ids(hospital, "departments"),
    )


@pytest.mark.parametrize(("count", "length"), [(100_000, 9), (100_001, 10)])
def test_license_numbers_are_unique_and_widen_only_when_needed(spark, count, length):
    doctors = Generator(spark, tiers.MASSIVE.with_rows({"doctors": count})).table(
        DOCTORS
    )
    summary = doctors.selectExpr(
        "count(DISTINCT license_number)", "collect_set(length(license_number))"
    )
    assert tuple(summary.first()) == (count, [length])


def test_generates_patients(spark, hospital):
    patients = run_generator_job(jobs.generate_patients, spark, hospital, "patients")
    for i, row in enumerate(patients):
        assert (row.dni, row.gender) == (f"DNI-{i + 10000}", "MF"[i % 2])
        assert (
            row.email
            == f"{row.first_name.lower()}.{row.last_name.lower()}{i}@example.com"
        )
        assert date(1907, 11, 2) <= row.birth_date <= date(2023, 11, 1)
    assert len({(row.first_name, row.last_name) for row in patients}) > 1000


def test_generates_appointments(spark, hospital):
    rows = run_generator_job(
        jobs.generate_appointments, spark, hospital, "appointments"
    )
    assert all(
        START <= row.date_time <= parse_datetime("2024-01-01 08:00")
        and not row.date_time.second
        for row in rows
    )
    assert_same_distribution(
        (row.date_time.month for row in rows),
        ((START + timedelta(hours=n)).month for n in range(8760)),
    )
    statuses = ["Programada", "Completada", "Cancelada"]
    doctor_status_pairs = [
        (doctor, status)
        for doctor in get_sequential_ids(hospital, "doctors")
        for status in statuses
    ]
    assert_same_distribution(
        ((row.doctor_id, row.status) for row in rows), doctor_status_pairs
    )
    patient_ids = get_sequential_ids(hospital, "patients")
    assert_same_distribution(
        (row.patient_id // 100 for row in rows), (key // 100 for key in patient_ids)
    )


def test_generates_admissions(spark, hospital):
    rows = run_generator_job(jobs.generate_admissions, spark, hospital, "admissions")
    assert_same_distribution(
        (row.admission_date for row in rows),
        (START + timedelta(days=n) for n in range(301)),
    )
    assert_same_distribution(
        (row.discharge_date - row.admission_date for row in rows),
        (timedelta(n) for n in range(1, 16)),
    )
    assert_same_distribution(
        (row.room_id for row in rows), get_sequential_ids(hospital, "rooms")
    )
    assert len({row.diagnosis for row in rows}) > 500


def test_generating_child_rows_requires_parent_rows(spark, empty):
    assert jobs.generate_appointments(spark, empty).count() == 0
    with pytest.raises(ValueError, match="without any patients"):
        jobs.generate_appointments(spark, empty, rows=1)


@pytest.mark.parametrize("table", CORE_TABLES, ids=repr)
def test_rows_depend_on_seed_but_not_partitioning(spark, table):
    rows = collect_sorted_rows(
        Generator(spark, tiers.LIGHT, seed=1).table(table, tasks=1)
    )
    assert rows == collect_sorted_rows(
        Generator(spark, tiers.LIGHT, seed=1).table(table, tasks=7)
    )
    assert rows != collect_sorted_rows(
        Generator(spark, tiers.LIGHT, seed=2).table(table)
    )


@pytest.mark.parametrize(
    ("tier", "statuses", "room_types", "stay_days"),
    [
        (
            tiers.LIGHT,
            {"Programada", "Completada"},
            {"General", "UCI", "Privada"},
            {1, 2, 3, 4, 5},
        ),
        (tiers.MODERATE, {"Programada"}, {"General", "UCI"}, {2}),
    ],
)
def test_smaller_tiers_generate_only_configured_values(
    spark, tier, statuses, room_types, stay_days
):
    generator = Generator(spark, tier, as_of=parse_datetime("2024-02-29"))
    appointments = generator.table(APPOINTMENTS).collect()
    admissions = generator.table(ADMISSIONS).collect()
    assert {row.status for row in appointments} == statuses
    assert all(
        parse_datetime("2024-01-01") <= row.date_time <= parse_datetime("2024-02-29")
        for row in appointments
    )
    assert {row.room_type for row in generator.table(ROOMS).collect()} == room_types
    assert {row.discharge_date - row.admission_date for row in admissions} == {
        timedelta(days) for days in stay_days
    }
    assert {row.hire_date for row in generator.table(DOCTORS).collect()} == {
        date(2024, 2, 29)
    }


def test_tier_argument_takes_precedence_over_env_var(monkeypatch):
    monkeypatch.delenv(tiers.TIER_ENV_VAR, raising=False)
    assert tiers.choose_tier(None) is tiers.LIGHT
    monkeypatch.setenv(tiers.TIER_ENV_VAR, "masivo")
    assert tiers.choose_tier(None) is tiers.MASSIVE
    assert tiers.choose_tier("moderado") is tiers.MODERATE
    assert tiers.choose_tier("MASIVO") is tiers.LIGHT


def test_populate_is_idempotent_and_never_publishes_invalid_tables(
    spark, target, monkeypatch
):
    assert {
        row.rows_before
        for row in jobs.populate(spark, target, target, tier="leve").collect()
    } == {0}
    first_run_tables = collect_tables(spark, target)
    assert all(
        row.rows_before == row.row_count
        for row in jobs.populate(spark, target, target, tier="leve").collect()
    )
    assert collect_tables(spark, target) == first_run_tables

    monkeypatch.setattr(vocabulary, "LAST_NAMES", ["x" * 51])
    with pytest.raises(IntegrityError, match="patients:bounds:last_name"):
        jobs.populate(spark, target, target, tier="leve")
    assert load_snapshot(spark, target).manifest.version == 2


def test_room_numbers_stay_unique_and_within_max_length_at_scale(spark):
    boundary_ids = spark.range(99_999_800, 100_000_200).union(
        spark.range(10**12 - 100, 10**12)
    )
    with mock.patch.object(type(spark), "range", return_value=boundary_ids):
        rooms = Generator(spark, tiers.MASSIVE.with_rows({"rooms": 10**12})).table(
            ROOMS
        )
    room_numbers = {row.room_number for row in rooms.collect()}
    assert len(room_numbers) == 500 and max(map(len, room_numbers)) == 10


@pytest.mark.parametrize("rows", [0, 500])
def test_row_constraints_are_validated_on_write_without_file_scans(spark, target, rows):
    with counted_jobs(spark) as spark_jobs, executed_plans(spark) as plans:
        patients = jobs.generate_patients(spark, target, target, rows=rows)
    assert (
        len(spark_jobs) == 1
        and not any("FileScan" in plan for plan in plans)
        and patients.count() == rows
    )


def test_row_constraint_violations_are_counted_and_block_publishing(
    spark, target, monkeypatch
):
    monkeypatch.setattr(vocabulary, "LAST_NAMES", ["x" * 51])
    with pytest.raises(
        IntegrityError, match="patients:bounds:last_name is broken by 40 rows"
    ):
        jobs.generate_patients(spark, target, target, rows=40)
    assert "patients" not in load_snapshot(spark, target)


def test_populate_by_tier_writes_expected_row_counts_and_scans_only_key_columns(
    spark, empty
):
    with executed_plans(spark) as plans:
        summary = jobs.populate_by_tier(
            spark, empty, settings=["leve", "otro", "moderado"]
        )
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "/data/" in line
    ]
    scanned_columns = {
        name
        for scan in scans
        for name in re.findall(r"(\w+):", scan.rpartition("struct<")[2])
    }
    assert {name for name in scanned_columns if not name.endswith("_id")} == {
        "name",
        "license_number",
        "dni",
        "room_number",
    }
    totals = summary.groupBy("setting").sum(
        "row_count", "max_id", "min_id", "violations"
    )
    assert collect_sorted_rows(totals) == [
        ("leve", 225, 225, 6, 0),
        ("moderado", 22_170, 22_170, 6, 0),
        ("otro", 225, 225, 6, 0),
    ]
