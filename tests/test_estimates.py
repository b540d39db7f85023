from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.helpers import connect_duckdb, collect_sorted_rows, write_database
from wardloom.plans.analytics.diagnoses import approx_frequent_diagnosis_words
from wardloom.plans.analytics.revenue import approx_stay_cost_quantiles
from wardloom.plans.analytics.workload import approx_distinct_patients
from wardloom.sources.database import Change, Database

parametrize_databases = pytest.mark.parametrize(
    "database", ["large_hospital", "awkward", "empty"]
)


@parametrize_databases
def test_distinct_patient_estimates_are_within_five_percent(spark, request, database):
    source = request.getfixturevalue(database)
    exact_counts = connect_duckdb(source).sql(
        """SELECT department_id, period, count(*), count(DISTINCT patient_id)
           FROM appointments JOIN doctors USING (doctor_id), unnest([strftime(date_time, '%Y-%m'), 'all']) p (period)
           GROUP BY ALL ORDER BY ALL"""
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(approx_distinct_patients(spark, source)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] >= 1 and abs(approx_row[3] - exact_row[3]) <= max(
            0.05 * exact_row[3], 1
        )


def test_distinct_patient_estimates_ignore_duplicates_and_row_order(
    spark, large_hospital
):
    def duplicate_and_reorder(tables):
        duplicated_df = tables["appointments"].union(
            tables["appointments"].filter("status = 'Cancelada'")
        )
        return Change(
            replace={
                "appointments": duplicated_df.repartition(7).sortWithinPartitions(
                    F.desc("patient_id")
                )
            }
        )

    duplicated_source = Database(spark, large_hospital).apply(
        "repeat", duplicate_and_reorder
    )
    columns = ["department_id", "period", "patient_estimate"]
    before = collect_sorted_rows(
        approx_distinct_patients(spark, large_hospital), *columns
    )
    after = collect_sorted_rows(
        approx_distinct_patients(spark, duplicated_source), *columns
    )
    assert before == after


@parametrize_databases
def test_cost_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, database
):
    source = request.getfixturevalue(database)
    exact_costs = connect_duckdb(source).sql(
        """SELECT room_type,
                  list_sort(list((epoch_us(discharge_date) - epoch_us(admission_date)) // 86400000000 * daily_rate))
           FROM admissions JOIN rooms USING (room_id) WHERE discharge_date >= admission_date GROUP BY room_type"""
    )
    costs_by_room_type = dict(exact_costs.fetchall())
    estimates = collect_sorted_rows(approx_stay_cost_quantiles(spark, source))
    assert [row[:2] for row in estimates] == [
        (room_type, percentile)
        for room_type in sorted(costs_by_room_type)
        for percentile in (50, 90, 99)
    ]
    for room_type, percentile, count, estimate in estimates:
        costs = costs_by_room_type[room_type]
        assert count == len(costs) and estimate in costs
        assert bisect_left(costs, estimate) <= (percentile / 100 + 0.002) * count + 1
        assert bisect_right(costs, estimate) >= (percentile / 100 - 0.002) * count - 1


def test_frequent_words_count_once_per_admission_with_inclusive_min_share(
    spark, tmp_path
):
    diagnoses = ["Fiebre, FIEBRE y tos", "fiebre", "tos seca", "", "dolor dolor dolor"]
    source = write_database(
        tmp_path,
        admissions=[
            (admission_id, None, None, diagnosis)
            for admission_id, diagnosis in enumerate(diagnoses)
        ],
    )
    assert collect_sorted_rows(
        approx_frequent_diagnosis_words(spark, source, min_share=0.4)
    ) == [("fiebre", 2), ("tos", 2)]
