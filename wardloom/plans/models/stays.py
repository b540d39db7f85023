"""Length-of-stay and readmission models.

Both are linear models over hashed tokens: every word of the diagnosis, plus categorical tokens such as ``room=UCI``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import elapsed_seconds, hours, timestamp
from wardloom.functions.text import words
from wardloom.operators.joins import lookup
from wardloom.operators.temporal import count_covering_intervals
from wardloom.plans.analytics.journeys import readmissions_30_days
from wardloom.plans.models.training import (
    hash_tokens,
    load_model,
    publish_model,
    with_prior_examples,
)
from wardloom.plans.stays import finished_stays, stay_intervals
from wardloom.sources.database import Database, Folder, Snapshot, Source, load_snapshot
from wardloom.sources.scratch import materialize

LENGTH_MODEL = "stay_length_model"
READMISSION_MODEL = "readmission_model"
LENGTH_OF_STAY_CUTOFF = datetime(2023, 8, 1)
# Scoring starts a month after the training cutoff, when the outcomes of all training stays are known.
READMISSION_CUTOFF = datetime(2023, 6, 1)
READMISSION_START = datetime(2023, 7, 1)

_MIN_STAY_DAYS = 1 / 24
_RECENT_DAYS = 180
# L2 regularisation strength, as a pseudo-count of zero-effect stays. Shrinks the coefficients of rare words towards 0.
_PRIOR_STAYS = 20
_FIT_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 40,
    "tol": 1e-4,
}


def predict_stay_length(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    cutoff: datetime = LENGTH_OF_STAY_CUTOFF,
) -> DataFrame:
    """Train on stays discharged before ``cutoff`` and predict the length in days of stays admitted at or after it.

    The label is log-transformed, so the model predicts a typical length of stay and is not skewed by rare, very long
    stays. The model is saved to ``target`` for ``score_stay_length``.
    """
    database = Database(spark, source, target)
    train_stays = finished_stays(database.tables["admissions"]).filter(
        F.col("discharge_date") < timestamp(cutoff)
    )
    train_df = _with_tokens(train_stays, database.tables).select(
        "tokens", F.log(_length_in_days()).alias("label")
    )
    model_snapshot = _train(
        database,
        LENGTH_MODEL,
        LinearRegression(solver="l-bfgs", **_FIT_PARAMS),
        train_df,
    )
    return score_stay_length(
        spark, model_snapshot, trained=model_snapshot, since=cutoff
    )


def score_stay_length(
    spark: SparkSession,
    source: Source,
    *,
    trained: Source,
    since: datetime = LENGTH_OF_STAY_CUTOFF,
) -> DataFrame:
    """Score admissions at or after ``since`` with the model that ``predict_stay_length`` saved in ``trained``."""
    tables = load_snapshot(spark, source)
    admissions = (
        tables["admissions"]
        .filter(F.col("admission_date") >= timestamp(since))
        .drop("discharge_date")
    )
    predictions = _apply_model(
        load_snapshot(spark, trained),
        LENGTH_MODEL,
        LinearRegressionModel,
        _with_tokens(admissions, tables),
    )
    return predictions.select(
        "admission_id", F.exp("prediction").alias("predicted_days")
    )


def predict_readmission(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    cutoff: datetime = READMISSION_CUTOFF,
    since: datetime = READMISSION_START,
) -> DataFrame:
    """Train a 30-day readmission model on discharges before ``cutoff`` and score discharges at or after ``since``.

    Features only use information available at discharge. The model is saved to ``target`` for
    ``score_readmission``.
    """
    database = Database(spark, source, target)
    discharges = materialize(_build_discharge_features(database.tables))
    labels = readmissions_30_days(spark, database.tables).selectExpr(
        "admission_id", "double(readmitted) AS label"
    )
    train_df = discharges.filter(F.col("discharge_date") < timestamp(cutoff)).join(
        labels, "admission_id"
    )
    model_snapshot = _train(
        database, READMISSION_MODEL, LogisticRegression(**_FIT_PARAMS), train_df
    )
    return _score_readmission(model_snapshot, discharges, since)


def score_readmission(
    spark: SparkSession,
    source: Source,
    *,
    trained: Source,
    since: datetime = READMISSION_START,
) -> DataFrame:
    """Score discharges at or after ``since`` with the model that ``predict_readmission`` saved in ``trained``."""
    return _score_readmission(
        load_snapshot(spark, trained),
        _build_discharge_features(load_snapshot(spark, source)),
        since,
    )


def _score_readmission(
    trained: Snapshot, discharges: DataFrame, since: datetime
) -> DataFrame:
    scoring_df = discharges.filter(F.col("discharge_date") >= timestamp(since))
    predictions = _apply_model(
        trained, READMISSION_MODEL, LogisticRegressionModel, scoring_df
    )
    return predictions.select(
        "admission_id", vector_to_array("probability")[1].alias("readmit_probability")
    )


def _train(
    database: Database, name: str, estimator: Estimator, train_df: DataFrame
) -> Snapshot:
    """Fit a regression model on ``tokens`` and ``label`` and publish it.

    Stays with identical tokens are aggregated into weighted examples: one per class for a classifier, or a single
    example with the mean label for least squares, which leaves the optimum unchanged.
    """
    group_cols = (
        ["tokens", "label"] if isinstance(estimator, LogisticRegression) else ["tokens"]
    )
    weighted_df = (
        train_df.groupBy(*group_cols)
        .agg(F.avg("label").alias("mean_label"), F.count("*").alias("weight"))
        .selectExpr("tokens", "mean_label AS label", "weight")
    )
    weighted_df = materialize(with_prior_examples(weighted_df, F.array()))
    (total_weight,) = weighted_df.agg(F.sum("weight")).first()
    return publish_model(
        database,
        name,
        estimator.setRegParam(_PRIOR_STAYS / total_weight).fit(
            hash_tokens(weighted_df)
        ),
    )


def _apply_model(
    trained: Snapshot, name: str, model_class: type[Model], stays: DataFrame
) -> DataFrame:
    return load_model(trained, name, model_class).transform(hash_tokens(stays))


def _build_discharge_features(tables: Snapshot) -> DataFrame:
    """Return discharged stays with ``tokens``, including length of stay and the patient's recent admission count."""
    admissions = tables["admissions"]
    discharges = finished_stays(admissions)
    recent_counts = count_covering_intervals(
        discharges.select("admission_id", "patient_id", "discharge_date"),
        stay_intervals(admissions, "patient_id").withColumn(
            "end", F.col("start") + hours(24 * _RECENT_DAYS)
        ),
        "patient_id",
        point_id="admission_id",
        point_time="discharge_date",
        name="recent_stays",
    )
    history_tokens = F.array(
        _token("recent", F.least(F.col("recent_stays"), F.lit(6))),
        _token("length", F.floor(F.log2(_length_in_days()))),
    )
    return (
        _with_tokens(discharges, tables)
        .join(recent_counts.select("admission_id", "recent_stays"), "admission_id")
        .select(
            "admission_id",
            "discharge_date",
            F.concat("tokens", history_tokens).alias("tokens"),
        )
    )


def _with_tokens(stays: DataFrame, tables: Snapshot) -> DataFrame:
    """Add ``tokens`` for the features available at admission: diagnosis, room type and patient age."""
    dimensions = {
        "patient_id": tables["patients"].select("patient_id", "birth_date"),
        "room_id": tables["rooms"].select("room_id", "room_type"),
    }
    age_bucket = F.expr("(year(admission_date) - year(birth_date)) DIV 10")
    category_tokens = F.array(
        _token("room", F.col("room_type")), _token("age", age_bucket)
    )
    return lookup(stays, dimensions, "left").withColumn(
        "tokens", F.array_union(words(F.col("diagnosis")), category_tokens)
    )


def _token(name: str, value: Column) -> Column:
    """Build a ``name=value`` token. A null value produces the distinct token ``name=``."""
    return F.concat_ws("", F.lit(f"{name}="), value)


def _length_in_days() -> Column:
    seconds = elapsed_seconds(F.col("admission_date"), F.col("discharge_date")).cast(
        "double"
    )
    return F.greatest(seconds / 86_400, F.lit(_MIN_STAY_DAYS))
