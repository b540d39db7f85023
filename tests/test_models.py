import math
from collections import Counter
from datetime import date
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    parse_datetime,
    connect_duckdb,
    collect_sorted_rows,
    write_database,
)
from wardloom.operators.changes import delete, update
from wardloom.plans.models.cancellations import predict_cancellation, score_cancellation
from wardloom.plans.models.demand import forecast_department_demand
from wardloom.plans.models.segments import segment_patients
from wardloom.plans.models.stays import (
    predict_readmission,
    predict_stay_length,
    score_readmission,
    score_stay_length,
)
from wardloom.plans.models.themes import diagnosis_themes
from wardloom.sources.database import Change, Database, load_snapshot


def query_result(source, result_df, sql):
    """Run SQL in DuckDB against the source tables, with ``result_df`` registered as ``result``."""
    connection = connect_duckdb(source)
    connection.register("result", result_df.toArrow())
    return connection.sql(sql).fetchall()


def area_under_roc(scores_and_labels):
    scores, labels = (np.array(column) for column in zip(*scores_and_labels))
    negatives = np.sort(scores[~labels])
    concordant_counts = (
        sum(
            np.searchsorted(negatives, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return concordant_counts.mean() / len(negatives)


def transform_table(spark, source, table_name, transform):
    return Database(spark, source).apply(
        "alter",
        lambda tables: Change(replace={table_name: transform(tables[table_name])}),
    )


def assert_same_scores(left_df, right_df):
    assert dict(collect_sorted_rows(left_df)) == pytest.approx(
        dict(collect_sorted_rows(right_df)), rel=1e-5
    )


@pytest.fixture(params=["hospital", "large_hospital"])
def realistic(request):
    return request.getfixturevalue(request.param)


def test_cancellation_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, realistic
):
    scores_and_labels = query_result(
        realistic,
        predict_cancellation(spark, realistic),
        """SELECT cancel_probability, status = 'Cancelada' FROM result JOIN appointments USING (appointment_id)
           WHERE date_time < '2023-11-01' AND status IN ('Cancelada', 'Completada')""",
    )
    mean_score, cancellation_rate = np.mean(scores_and_labels, axis=0)
    assert (
        area_under_roc(scores_and_labels) >= 0.68
        and abs(mean_score - cancellation_rate) <= 0.03
    )


def test_stay_length_model_outperforms_median_baseline_on_holdout(spark, realistic):
    ((model_mae, baseline_mae),) = query_result(
        realistic,
        predict_stay_length(spark, realistic),
        """WITH stays AS (SELECT *, epoch(discharge_date - admission_date) / 86400 AS days FROM admissions)
           SELECT avg(abs(days - predicted_days)),
                  avg(abs(days - (SELECT median(days) FROM stays WHERE discharge_date < '2023-08-01')))
           FROM result JOIN stays USING (admission_id) WHERE days >= 0""",
    )
    assert model_mae <= 0.7 * baseline_mae


def test_readmission_model_meets_auc_threshold_on_holdout(spark, realistic):
    scores_and_labels = query_result(
        realistic,
        predict_readmission(spark, realistic),
        """SELECT readmit_probability,
                  EXISTS (FROM admissions n WHERE n.patient_id = s.patient_id AND n.admission_date > s.discharge_date
                                              AND n.admission_date <= s.discharge_date + INTERVAL 720 HOURS)
           FROM result JOIN admissions s USING (admission_id) WHERE discharge_date < '2023-10-01'""",
    )
    assert area_under_roc(scores_and_labels) >= 0.6


def test_forecast_outperforms_recent_mean_baseline(spark, realistic):
    ((model_error, baseline_error),) = query_result(
        realistic,
        forecast_department_demand(spark, realistic),
        """WITH demand AS (SELECT department_id, date_time::DATE AS forecast_date, count(*) AS n
                           FROM appointments JOIN doctors USING (doctor_id) GROUP BY ALL),
                recent AS (SELECT department_id, sum(n) / 56 AS mean FROM demand
                           WHERE forecast_date BETWEEN '2023-08-06' AND '2023-09-30' GROUP BY ALL)
           SELECT sum(abs(coalesce(n, 0) - predicted_count)), sum(abs(coalesce(n, 0) - coalesce(mean, 0)))
           FROM result LEFT JOIN demand USING (department_id, forecast_date) LEFT JOIN recent USING (department_id)""",
    )
    assert model_error <= 0.85 * baseline_error


@pytest.mark.parametrize("database", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("train", "score", "ids", "highest"),
    [
        (
            predict_cancellation,
            score_cancellation,
            "appointments WHERE date_time >= '2023-08-01'",
            1,
        ),
        (
            predict_stay_length,
            score_stay_length,
            "admissions WHERE admission_date >= '2023-08-01'",
            1000,
        ),
        (
            predict_readmission,
            score_readmission,
            "admissions WHERE discharge_date >= admission_date AND discharge_date >= '2023-07-01'",
            1,
        ),
    ],
    ids=["cancellation", "stay_length", "readmission"],
)
def test_eligible_rows_get_valid_scores_and_saved_model_reproduces_them(
    spark, request, target, database, train, score, ids, highest
):
    source = request.getfixturevalue(database)
    scores = collect_sorted_rows(train(spark, source, target))
    assert [key for key, _ in scores] == [
        row[0]
        for row in connect_duckdb(source).sql(f"FROM {ids} ORDER BY 1").fetchall()
    ]
    assert all(0 <= value <= highest for _, value in scores)
    assert collect_sorted_rows(score(spark, source, trained=target)) == scores


def test_future_statuses_do_not_leak_into_cancellation_scores(spark, awkward):
    is_holdout = F.expr("date_time >= TIMESTAMP_NTZ '2023-08-01'")
    modified = transform_table(
        spark,
        awkward,
        "appointments",
        lambda df: update(df, is_holdout, {"status": F.lit("Cancelada")}),
    )
    assert_same_scores(
        predict_cancellation(spark, awkward), predict_cancellation(spark, modified)
    )


def test_future_discharges_do_not_leak_into_stay_length_predictions(spark, awkward):
    is_future_discharge = F.expr("discharge_date >= TIMESTAMP_NTZ '2023-08-01'")
    modified = transform_table(
        spark,
        awkward,
        "admissions",
        lambda df: update(df, is_future_discharge, {"discharge_date": F.lit(None)}),
    )
    assert_same_scores(
        predict_stay_length(spark, awkward), predict_stay_length(spark, modified)
    )


def test_future_admissions_do_not_leak_into_readmission_scores(spark, awkward):
    cutoff = "TIMESTAMP_NTZ '2023-10-01'"
    modified = transform_table(
        spark,
        awkward,
        "admissions",
        lambda df: delete(df, F.expr(f"admission_date > {cutoff}")),
    )
    discharged_df = modified["admissions"].filter(f"discharge_date <= {cutoff}")
    score_dfs = (predict_readmission(spark, source) for source in (awkward, modified))
    assert_same_scores(
        *(df.join(discharged_df, "admission_id", "left_semi") for df in score_dfs)
    )


def test_forecast_covers_each_department_and_day_without_data_leakage(
    spark, awkward, empty
):
    history = transform_table(
        spark,
        awkward,
        "appointments",
        lambda df: df.filter("date_time < TIMESTAMP_NTZ '2023-10-01'"),
    )
    forecast = collect_sorted_rows(forecast_department_demand(spark, awkward))
    departments = collect_sorted_rows(
        history["appointments"]
        .join(history["doctors"], "doctor_id")
        .select("department_id")
        .distinct()
    )
    days = [date(2023, 10, day) for day in range(1, 29)]
    assert [row[:2] for row in forecast] == [
        (department_id, day) for (department_id,) in departments for day in days
    ]
    assert all(0 <= row[2] < math.inf for row in forecast)
    history_only_forecast = collect_sorted_rows(
        forecast_department_demand(spark, history)
    )
    assert [row[2] for row in history_only_forecast] == pytest.approx(
        [row[2] for row in forecast]
    )
    assert forecast_department_demand(spark, empty).collect() == []


@pytest.mark.parametrize("database", ["hospital", "large_hospital", "awkward"])
def test_five_segments_explain_at_least_half_of_variance(
    spark, request, target, database
):
    source = request.getfixturevalue(database)
    rows = query_result(
        source,
        segment_patients(spark, source, target),
        """SELECT segment, DATE '2023-11-01' - birth_date, ln(1 + appointment_count), ln(1 + admission_count)
           FROM result r JOIN patients USING (patient_id)
           WHERE appointment_count = (SELECT count(*) FROM appointments a WHERE a.patient_id = r.patient_id)
             AND admission_count = (SELECT count(*) FROM admissions s WHERE s.patient_id = r.patient_id)""",
    )
    segments, features = np.array(rows)[:, 0], np.array(rows)[:, 1:]
    features /= features.std(axis=0)
    within_cluster_sse = sum(
        features[segments == n].var(axis=0).sum() * (segments == n).sum()
        for n in range(5)
    )
    assert within_cluster_sse <= 0.5 * features.size
    tables = load_snapshot(spark, target)
    assert len(rows) == tables["patients"].count()
    assert dict(
        collect_sorted_rows(tables["segment_profiles"], "segment", "patient_count")
    ) == Counter(segments)


@pytest.mark.parametrize("kinds", [0, 1, 3, 5, 6])
def test_identical_patients_share_a_segment_and_outliers_get_separate_segments(
    spark, tmp_path, kinds
):
    birth_years = [2000 + n for n in range(kinds)] + [2000] * 300 * bool(kinds)
    source = write_database(
        tmp_path,
        patients=[
            (n, "", "", "", date(year, 1, 1)) for n, year in enumerate(birth_years)
        ],
    )
    assignments = {
        (birth_years[row.patient_id], row.segment)
        for row in segment_patients(spark, source).collect()
    }
    assert len(assignments) == kinds
    assert {segment for _, segment in assignments} == set(range(min(kinds, 5)))


@pytest.mark.parametrize("order", ["{0} {1}", "{1} {0}"])
def test_themes_group_by_condition_and_ignore_qualifiers(
    spark, tmp_path, target, order
):
    # These diagnoses are synthetic test data.
    conditions = [
        "Fractura de cadera",
        "Infección urinaria",
        "Crisis asmática",
        "Sepsis",
    ]
    qualifiers = ["leve", "grave, con fiebre", "leve. Revisar mañana", "grave"]
    diagnoses = [
        order.format(conditions[n % 4], qualifiers[n // 4 % 4]) for n in range(320)
    ]
    diagnoses += ["", "123", "de la", "únicamente"]
    source = write_database(
        tmp_path,
        admissions=[
            (n, None, None, diagnosis) for n, diagnosis in enumerate(diagnoses)
        ],
    )
    themes = [
        theme
        for _, theme in collect_sorted_rows(
            diagnosis_themes(spark, source, target, themes=4), "admission_id", "theme"
        )
    ]
    assert themes[320:] == ["(unspecified)"] * 4
    for n, condition in enumerate(conditions):
        (theme,) = set(themes[n:320:4])
        assert set(theme.split()) == set(condition.lower().split()) - {"de"}
    assert (
        collect_sorted_rows(
            load_snapshot(spark, target)["diagnosis_themes"], "stay_count"
        )
        == [(4,)] + [(80,)] * 4
    )


def generate_rare_conditions():
    """Return 600 distinct synthetic condition names."""
    return [
        f"mal{first}{second}" for first in ascii_lowercase for second in ascii_lowercase
    ][:600]


def test_rare_recurring_conditions_get_separate_themes(spark, tmp_path):
    conditions = generate_rare_conditions() * 4
    stays = [
        (n, None, None, f"{['Leve', 'Grave'][n // 600 % 2]} {name}")
        for n, name in enumerate(conditions)
    ]
    themes_df = diagnosis_themes(spark, write_database(tmp_path, admissions=stays))
    assert collect_sorted_rows(themes_df, "admission_id", "theme") == list(
        enumerate(conditions)
    )


def test_stay_length_model_uses_rare_tokens_as_features(spark, tmp_path):
    conditions = generate_rare_conditions()
    discharge_dates = parse_datetime("2023-01-02"), parse_datetime("2023-01-21")
    train_rows = [
        (n, parse_datetime("2023-01-01"), discharge_dates[n % 2], conditions[n % 600])
        for n in range(600, 6600)
    ]
    holdout_rows = [
        (n, parse_datetime("2023-09-01"), None, conditions[n]) for n in range(600)
    ]
    source = write_database(tmp_path, admissions=train_rows + holdout_rows)
    predicted_days = np.array(
        [days for _, days in collect_sorted_rows(predict_stay_length(spark, source))]
    )
    assert np.mean(predicted_days[1::2] > 2 * predicted_days[::2]) > 0.95


@pytest.mark.parametrize("database", ["hospital", "awkward", "empty"])
def test_every_stay_gets_one_theme(spark, request, database):
    source = request.getfixturevalue(database)
    themes_df = diagnosis_themes(spark, source)
    assert collect_sorted_rows(
        themes_df.dropna(), "admission_id"
    ) == collect_sorted_rows(load_snapshot(spark, source)["admissions"], "admission_id")


def test_theme_labels_match_diagnosis_tokens(spark, large_hospital):
    ((theme_count, label_match_rate, severity_label_rate),) = query_result(
        large_hospital,
        diagnosis_themes(spark, large_hospital),
        r"""SELECT count(DISTINCT theme),
                   avg(list_has_all(regexp_extract_all(lower(diagnosis), '[\p{L}\p{M}]+'), split(theme, ' '))::INTEGER),
                   avg((theme IN ('leve', 'grado medio', 'grave'))::INTEGER)
            FROM result JOIN admissions USING (admission_id)""",
    )
    assert theme_count >= 15 and label_match_rate >= 0.98 and severity_label_rate < 0.01
