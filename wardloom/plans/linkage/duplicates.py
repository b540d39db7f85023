"""Detect duplicate patient records. Matching ignores case and surrounding spaces but is accent-sensitive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.text import folded, full_name
from wardloom.operators.graphs import connected_components
from wardloom.operators.joins import lookup
from wardloom.operators.similarity import find_similar_pairs
from wardloom.operators.sizes import materialize_if_large
from wardloom.sources.database import Source, load_snapshot


def similar_patient_pairs(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Find all pairs of patients with the same birth date whose full names are within edit distance ``max_edits``."""
    name = full_name(folded(F.col("first_name")), folded(F.col("last_name")))
    patients = load_snapshot(spark, source)["patients"].select(
        "patient_id", "birth_date", name
    )
    pairs = find_similar_pairs(patients.toDF("id", "block", "text"), max_edits)
    return pairs.toDF("patient_id_a", "patient_id_b", "edit_distance")


def duplicate_patient_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster patient records that belong to the same person, including transitive matches.

    Two records match if they have the same dni, ignoring spaces and hyphens, or if they share a birth date and either
    an email address or both first and last name. ``cluster_id`` is the lowest patient id in a cluster.
    """
    patients = load_snapshot(spark, source)["patients"]
    key_columns = ("basis", "born", "value", "second_value")
    match_keys = (
        patients.select(
            "patient_id",
            F.unix_date("birth_date").alias("born"),
            _null_if_empty(F.translate(folded(F.col("dni")), " -", "")).alias("dni"),
            *(
                _null_if_empty(folded(F.col(name))).alias(name)
                for name in ("email", "first_name", "last_name")
            ),
        )
        .selectExpr(
            "patient_id",
            f"""stack(3, 'dni', 0, dni, '',
                         'email', born, email, '',
                         'name', born, first_name, last_name) AS ({", ".join(key_columns)})""",
        )
        .dropna()
    )
    # Linking each record to the lowest id with the same match key gives the same components as linking all pairs.
    key_stats = match_keys.groupBy(*key_columns).agg(
        F.min("patient_id").alias("lowest_id"), F.count("*").alias("holders")
    )
    edges = lookup(
        match_keys, {key_columns: materialize_if_large(key_stats.filter("holders > 1"))}
    )
    clusters = connected_components(
        edges.selectExpr("lowest_id AS a", "patient_id AS b")
    )
    return patients.join(
        clusters.withColumnRenamed("node", "patient_id"), "patient_id", "left"
    ).selectExpr(
        "patient_id",
        "coalesce(component, patient_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
