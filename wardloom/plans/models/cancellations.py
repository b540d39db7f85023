"""Predict the probability that an appointment is cancelled.

Uses logistic regression on weekday, hour, patient age, and the historical cancellation rates of the patient and the
doctor. Age and rates are binned, so training iterates over a bounded number of weighted examples regardless of the
number of appointments.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import timestamp
from wardloom.operators.joins import lookup
from wardloom.operators.sizes import materialize_if_large
from wardloom.plans.models.training import (
    load_model,
    publish_model,
    with_prior_examples,
)
from wardloom.schema import CANCELLED, COMPLETED
from wardloom.sources.database import (
    Change,
    Database,
    Folder,
    Snapshot,
    Source,
    load_snapshot,
)
from wardloom.sources.scratch import materialize

MODEL = "cancellation_model"
DEFAULT_CUTOFF = datetime(2023, 8, 1)

_HISTORY_TABLES = {
    "patient_id": "cancellations_by_patient",
    "doctor_id": "cancellations_by_doctor",
}
# Pseudo-count and prior rate for additive smoothing, which shrinks rates from short histories toward the prior.
_PRIOR_APPOINTMENTS, _USUAL_RATE = 5, 0.25
_RATE_STEP = 0.05


def _rate_feature(key: str) -> str:
    smoothed_count = (
        f"{key}_cancelled - own_cancelled + {_PRIOR_APPOINTMENTS * _USUAL_RATE}D"
    )
    smoothed_rate = (
        f"({smoothed_count}) / ({key}_decided - own_decided + {_PRIOR_APPOINTMENTS})"
    )
    return f"coalesce(rint(({smoothed_rate} - {_USUAL_RATE}D) / {_RATE_STEP}D), 0)"


# Each feature encodes its baseline or a missing value as 0.
_FEATURES = {
    "weekday": "weekday(date_time)",
    "hours_after_noon": "hour(date_time) - 12",
    "decades_over_forty": "least(greatest(coalesce(year(date_time) - birth_year, 40), 0), 100) DIV 10 - 4",
    "patient_rate": _rate_feature("patient_id"),
    "doctor_rate": _rate_feature("doctor_id"),
}
_FEATURE_VECTOR_EXPRS = [
    *(f"weekday = {day}" for day in range(1, 7)),
    *(name for name in _FEATURES if name != "weekday"),
]


def predict_cancellation(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on completed and cancelled appointments before ``cutoff``, then score all appointments on or after it.

    Statuses on or after the cutoff are never read. The model is saved in ``target`` for ``score_cancellation``.
    """
    database = Database(spark, source, target)
    labelled_df = (
        database.tables["appointments"]
        .filter(
            (F.col("date_time") < timestamp(cutoff))
            & F.col("status").isin(COMPLETED, CANCELLED)
        )
        .withColumn("label", (F.col("status") == CANCELLED).cast("double"))
    )

    def aggregate_history(key: str) -> DataFrame:
        counts = F.count("*").alias(f"{key}_decided"), F.sum("label").alias(
            f"{key}_cancelled"
        )
        return materialize_if_large(labelled_df.groupBy(key).agg(*counts))

    histories = {name: aggregate_history(key) for key, name in _HISTORY_TABLES.items()}
    # Exclude each training row from its own history (leave-one-out) to prevent target leakage.
    leave_one_out_cols = {"own_decided": F.lit(1), "own_cancelled": F.col("label")}
    training_df = (
        _with_features(
            labelled_df.withColumns(leave_one_out_cols), database.tables, histories
        )
        .groupBy(*_FEATURES, "label")
        .agg(F.count("*").alias("weight"))
        .select(_feature_array().alias("features"), "label", "weight")
    )
    training_df = materialize(
        with_prior_examples(
            training_df, F.array_repeat(F.lit(0.0), len(_FEATURE_VECTOR_EXPRS))
        )
    )
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )

    model_snapshot = publish_model(database, MODEL, model, Change(replace=histories))
    return score_cancellation(
        spark, model_snapshot, trained=model_snapshot, since=cutoff
    )


def score_cancellation(
    spark: SparkSession,
    source: Source,
    *,
    trained: Source,
    since: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score appointments on or after ``since`` with the model that ``predict_cancellation`` saved in ``trained``."""
    snapshot = load_snapshot(spark, source)
    model_snapshot = load_snapshot(spark, trained)
    model = load_model(model_snapshot, MODEL, LogisticRegressionModel)
    upcoming_df = (
        snapshot["appointments"]
        .filter(F.col("date_time") >= timestamp(since))
        .drop("status")
    )
    features_df = _with_features(
        upcoming_df.selectExpr("*", "0 AS own_decided", "0 AS own_cancelled"),
        snapshot,
        model_snapshot,
    )
    scored_df = model.transform(
        features_df.withColumn("features", array_to_vector(_feature_array()))
    )
    return scored_df.select(
        "appointment_id", vector_to_array("probability")[1].alias("cancel_probability")
    )


def _with_features(
    df: DataFrame, snapshot: Snapshot, histories: Snapshot | Mapping[str, DataFrame]
) -> DataFrame:
    birth_years = snapshot["patients"].selectExpr(
        "patient_id", "year(birth_date) AS birth_year"
    )
    lookups = {key: histories[name] for key, name in _HISTORY_TABLES.items()}
    lookups["patient_id"] = birth_years.join(
        lookups["patient_id"], "patient_id", "left"
    )
    return lookup(df, lookups, "left").selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    )


def _feature_array() -> Column:
    return F.expr(
        f"array({', '.join(f'double({expr})' for expr in _FEATURE_VECTOR_EXPRS)})"
    )
