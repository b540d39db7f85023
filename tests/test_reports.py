from decimal import Decimal

import pytest

from tests.helpers import (
    assert_matches_sql,
    parse_datetime,
    collect_sorted_rows,
    write_database,
)
from wardloom.plans.reports.ad_hoc import run_sql
from wardloom.plans.reports.appointments import (
    busy_doctors,
    monthly_appointment_share,
    patient_visit_sequence,
)
from wardloom.plans.reports.departments import department_performance
from wardloom.plans.reports.publishing import publish_reports
from wardloom.plans.reports.rooms import room_lookup, rooms_above_type_average
from wardloom.sql import get_equivalent_sql


def test_busy_doctors_are_strictly_above_threshold_and_sorted(spark, awkward):
    counts = [
        row.total_citas_completadas
        for row in busy_doctors(spark, awkward, threshold=0).collect()
    ]
    assert len(counts) > 10 and counts == sorted(counts, reverse=True)
    sql = get_equivalent_sql(busy_doctors).replace("1700", str(counts[8]))
    assert_matches_sql(busy_doctors(spark, awkward, threshold=counts[8]), awkward, sql)


def test_rooms_are_strictly_above_type_average_and_sorted(spark, tmp_path):
    rates = [
        ("UCI", 100),
        ("UCI", 200),
        ("UCI", 300),
        ("Privada", 900),
        ("General", 0),
        ("General", 8),
        ("General", 9),
    ]
    rooms = [
        (n, f"R{rate}", room_type, Decimal(rate))
        for n, (room_type, rate) in enumerate(rates)
    ]
    result_df = rooms_above_type_average(spark, write_database(tmp_path, rooms=rooms))
    assert [row.room_number for row in result_df.collect()] == ["R9", "R8", "R300"]


def test_room_lookup_filters_by_room_numbers(spark, awkward):
    assert collect_sorted_rows(
        room_lookup(spark, awkward, room_numbers=["R-1", "r-2", "R-1"]), "room_number"
    ) == [("R-1",)]


def test_departments_without_billed_stays_rank_after_zero_and_negative_revenue(
    spark, tmp_path
):
    admitted_at = parse_datetime("2023-01-10")
    source = write_database(
        tmp_path,
        departments=[
            (1, "open stay"),
            (2, "reversed dates"),
            (3, "two hours"),
            (4, "three days"),
        ],
        doctors=[{"doctor_id": n, "department_id": n} for n in (1, 2, 3, 4)],
        rooms=[(1, "R", "UCI", Decimal("400.10"))],
        admissions=[
            (n, admitted_at, discharged_at, "", 1, 1, n)
            for n, discharged_at in enumerate(
                [
                    None,
                    parse_datetime("2023-01-09"),
                    parse_datetime("2023-01-10 02:00"),
                    parse_datetime("2023-01-13"),
                ],
                start=1,
            )
        ],
    )
    assert collect_sorted_rows(
        department_performance(spark, source),
        "sort_position",
        "departamento",
        "facturacion_estancias",
    ) == [
        (1, "three days", "$1,200.30"),
        (2, "two hours", "$.00"),
        (3, "reversed dates", "$-400.10"),
        (4, "open stay", "$.00"),
    ]


def test_monthly_shares_round_half_up_and_cut_off_at_start_of_end_date(spark, tmp_path):
    timestamps = [parse_datetime("2023-01-01")] * 31 + [
        parse_datetime("2023-12-31"),
        parse_datetime("2023-12-31 00:01"),
    ]
    source = write_database(tmp_path, appointments=list(enumerate(timestamps)))
    assert [
        tuple(row)
        for row in monthly_appointment_share(spark, source, language="es").collect()
    ] == [
        (1, "Enero", 31, Decimal("96.88")),
        (12, "Diciembre", 1, Decimal("3.13")),
    ]


def test_republishing_overwrites_output_and_preserves_empty_report_schema(
    spark, awkward, empty, target
):
    publish_reports(spark, awkward, target)
    row_counts = dict(publish_reports(spark, empty, target).collect())
    assert len(row_counts) == 10 and {
        name for name, count in row_counts.items() if count
    } == {"reconciled_rate_report"}
    assert (
        spark.read.parquet(f"{target}/busy_doctors").columns
        == busy_doctors(spark, empty).columns
    )


@pytest.mark.parametrize(
    "query",
    [
        "SELECT patient_id FROM patients WHERE email LIKE '_@%.com' AND gender IN ('F', 'O')",
        "SELECT room_id FROM rooms WHERE room_id NOT IN (SELECT room_id FROM staged_admissions)",
        """SELECT room_id FROM rooms r
           WHERE daily_rate = (SELECT max(daily_rate) FROM rooms WHERE room_type = r.room_type)""",
        """WITH staff AS (SELECT location FROM doctors d, departments p WHERE d.department_id = p.department_id)
           SELECT location, count(*) AS n FROM staff GROUP BY 1 HAVING n > 1 ORDER BY n DESC, 1 NULLS LAST LIMIT 3""",
    ],
    ids=["pattern", "not_in_with_nulls", "correlated", "named_subquery"],
)
def test_ad_hoc_sql(spark, awkward, query):
    assert_matches_sql(run_sql(spark, awkward, query=query), awkward, query)


def test_visit_sequence_ranks_latest_first_breaks_ties_by_id_and_excludes_orphans(
    spark, at_any_size, tmp_path
):
    earlier_ts = parse_datetime("2023-01-01 09:00")
    later_ts = parse_datetime("2023-01-01 09:00:00.000001")
    visits = [
        (30, earlier_ts, None, 1),
        (-2, earlier_ts, "Cancelada", 1),
        (2**40, later_ts, None, 1),
        (5, later_ts, None, 1),
    ]
    visits += [(6, earlier_ts, None, 2), (7, later_ts, None, 404)]
    visits += [(100 + n, [earlier_ts, later_ts][n % 2], None, 77) for n in range(60)]
    patients = [
        (1, "a", "Ana", "Paz"),
        (2, "b", "Ana", "Paz"),
        (3, "c", "No", "Visit"),
        (77, "d", "Walk", "In"),
    ]
    sequence_df = patient_visit_sequence(
        spark, write_database(tmp_path, appointments=visits, patients=patients)
    )
    assert collect_sorted_rows(sequence_df) == [
        (-2, "Ana", "Paz", earlier_ts, "Cancelada", 3),
        (5, "Ana", "Paz", later_ts, None, 1),
        (6, "Ana", "Paz", earlier_ts, None, 1),
        (30, "Ana", "Paz", earlier_ts, None, 4),
        *(
            (
                100 + n,
                "Walk",
                "In",
                [earlier_ts, later_ts][n % 2],
                None,
                [31, 1][n % 2] + n // 2,
            )
            for n in range(60)
        ),
        (2**40, "Ana", "Paz", later_ts, None, 2),
    ]
