"""Graph analytics on room contacts between patients and referrals between doctors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.operators.graphs import find_nearest_sources, page_rank
from wardloom.operators.joins import lookup
from wardloom.operators.running import NearestNonNull, with_running_aggregates
from wardloom.operators.sizes import materialize_if_large
from wardloom.operators.temporal import build_overlap_hubs
from wardloom.operators.validation import find_orphan_keys
from wardloom.plans.stays import stay_intervals
from wardloom.schema import COMPLETED, DEFAULT_AS_OF
from wardloom.sources.database import Source, load_snapshot
from wardloom.sources.scratch import materialize


def room_contact_hops(
    spark: SparkSession,
    source: Source,
    *,
    marker: str = "aislamiento",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Count the room-contact hops from each patient to the nearest patient whose diagnosis contains ``marker``.

    Two patients are in contact if their stays in a room overlap; an open stay ends at ``as_of``. The chronological
    order of contacts is ignored. ``source_patient_id`` is the lowest id among the nearest source patients.
    Unreachable patients are excluded.
    """
    admissions = load_snapshot(spark, source)["admissions"]
    source_patients = admissions.filter(
        F.lower("diagnosis").contains(marker.lower())
    ).selectExpr("patient_id AS node")
    stays = stay_intervals(
        admissions, "room_id", F.col("patient_id").alias("node"), open_until=as_of
    )
    hubs = build_overlap_hubs(stays.filter("end > start"), "room_id", "node")
    distances = find_nearest_sources(
        hubs, ["room_id", "level", "block"], source_patients.distinct()
    )
    return distances.toDF("patient_id", "hops", "source_patient_id")


def doctor_referral_rank(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each doctor's centrality in the referral graph using weighted PageRank.

    A referral is two consecutive completed appointments of one patient with different doctors. Returns one row per
    doctor, with incoming and outgoing referral counts. The scores sum to 1.
    """
    tables = load_snapshot(spark, source)
    doctors = tables["doctors"].select("doctor_id")
    completed = (
        tables["appointments"].filter(F.col("status") == COMPLETED).drop("status")
    )
    # Orphan doctor ids are few, so an anti join avoids a shuffle even when a join to the known doctors would need one.
    orphan_ids = materialize_if_large(find_orphan_keys(completed, doctors, "doctor_id"))
    visits = with_running_aggregates(
        lookup(completed, {"doctor_id": orphan_ids}, "left_anti"),
        ["patient_id"],
        ["date_time", "appointment_id"],
        {"origin": NearestNonNull(F.col("doctor_id"), exclusive=True)},
    )
    referrals = materialize(
        visits.filter("origin <> doctor_id")
        .groupBy("origin", F.col("doctor_id").alias("destination"))
        .agg(F.count("*").alias("weight"))
    )
    counts = (
        referrals.selectExpr(
            "stack(2, destination, weight, 0L, origin, 0L, weight) AS (doctor_id, received, given)"
        )
        .groupBy("doctor_id")
        .agg(
            F.sum("received").alias("referrals_in"),
            F.sum("given").alias("referrals_out"),
        )
    )
    scores = page_rank(
        doctors.toDF("node"), referrals, iterations=iterations, damping=damping
    )
    return (
        scores.toDF("doctor_id", "score")
        .join(counts, "doctor_id", "left")
        .fillna(0, counts.columns[1:])
    )
