"""Patient segmentation by age and healthcare utilisation."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import timestamp
from wardloom.plans.analytics.patients import with_activity_counts
from wardloom.plans.models.training import build_kmeans
from wardloom.schema import DEFAULT_AS_OF
from wardloom.sources.database import Change, Database, Folder, Snapshot, Source
from wardloom.sources.scratch import materialize

_FEATURES = ("age_days", "log_appointments", "log_admissions")


def segment_patients(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    segments: int = 5,
    as_of: datetime = DEFAULT_AS_OF,
    seed: int = 0,
) -> DataFrame:
    """Cluster patients with k-means on standardised age and log-transformed appointment and admission counts.

    Returns the ``patient_segments`` table. Also writes each segment's size and centroid to ``segment_profiles``.
    """

    def plan(tables: Snapshot) -> Change:
        exprs = (
            F.datediff(timestamp(as_of), "birth_date"),
            F.log1p("appointment_count"),
            F.log1p("admission_count"),
        )
        activity = with_activity_counts(
            tables["patients"].select("patient_id", "birth_date"), tables
        )
        patients = _with_standardised_features(
            materialize(activity.withColumns(dict(zip(_FEATURES, exprs))))
        )
        centroids = [[0.0] * len(_FEATURES)]
        if not patients.isEmpty():
            features_df = patients.select(array_to_vector("point").alias("features"))
            fitted_centroids = (
                build_kmeans(segments, seed).fit(features_df).clusterCenters()
            )
            centroids = _reseed_empty_clusters(
                patients, [centroid.tolist() for centroid in fitted_centroids], segments
            )

        assignments = _assign_segments(patients, centroids)
        means = [F.avg(feature).alias(f"mean_{feature}") for feature in _FEATURES]
        return Change(
            replace={
                "patient_segments": assignments.select(
                    "patient_id", "appointment_count", "admission_count", "segment"
                ),
                "segment_profiles": assignments.groupBy("segment").agg(
                    F.count("*").alias("patient_count"), *means
                ),
            }
        )

    return Database(spark, source, target).apply("segment_patients", plan)[
        "patient_segments"
    ]


def _with_standardised_features(patients: DataFrame) -> DataFrame:
    """Add ``point``, an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    stat_exprs = (
        f"array(avg({name}), IF(min({name}) < max({name}), 1 / stddev_pop({name}), 0))"
        for name in _FEATURES
    )
    stats = zip(_FEATURES, patients.selectExpr(*stat_exprs).first())
    return patients.withColumn(
        "point",
        F.array(*((F.col(name) - mean) * scale for name, (mean, scale) in stats)),
    )


def _assign_segments(patients: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest centroid's index as ``segment`` and the squared distance to it as ``distance``."""
    distance_exprs = (
        " + ".join(f"pow(point[{i}] - ({x!r}D), 2)" for i, x in enumerate(centroid))
        for centroid in centroids
    )
    return (
        patients.selectExpr("*", f"array({', '.join(distance_exprs)}) AS distances")
        .selectExpr("*", "array_min(distances) AS distance")
        .selectExpr("*", "int(array_position(distances, distance)) - 1 AS segment")
    )


def _reseed_empty_clusters(
    patients: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Reseed any clusters that k-means left empty, using the points farthest from their nearest centroid."""
    while True:
        farthest_points = (
            _assign_segments(patients, centroids)
            .groupBy("segment")
            .agg(F.max(F.struct("distance", "point")))
            .collect()
        )
        active_centroids = sorted(centroids[segment] for segment, _ in farthest_points)
        distance, point = max(candidate for _, candidate in farthest_points)
        if len(active_centroids) == num_clusters or distance == 0:
            return active_centroids
        centroids = [*active_centroids, point]
