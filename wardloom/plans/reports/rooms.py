"""Reports on rooms and their rates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import timestamp
from wardloom.operators.joins import lookup, push_down_key_filter
from wardloom.operators.sizes import materialize_if_large
from wardloom.schema import MONEY_TOTAL
from wardloom.sources.database import Snapshot, Source, load_snapshot

START_OF_YEAR = datetime(2023, 1, 1)


def rooms_above_type_average(spark: SparkSession, source: Source) -> DataFrame:
    """Find rooms with a daily rate above the average for their type, sorted by type and then descending rate."""
    rooms = load_snapshot(spark, source)["rooms"].drop("room_id")
    type_stats = rooms.groupBy("room_type").agg(
        F.count("*").alias("room_count"), F.sum("daily_rate").alias("rate_sum")
    )
    return (
        lookup(rooms, {"room_type": materialize_if_large(type_stats)})
        .filter(
            "daily_rate * room_count > rate_sum"
        )  # Cross-multiply to avoid rounding the mean
        .select(*rooms.columns)
        .orderBy("room_type", F.desc("daily_rate"))
    )


def room_lookup(
    spark: SparkSession, source: Source, *, room_numbers: Sequence[str] | None = None
) -> DataFrame:
    """Look up room ids and current rates by room number, defaulting to the rooms in the intake queue."""
    tables = load_snapshot(spark, source)
    rooms = tables["rooms"].select("room_number", "room_id", "daily_rate")
    if room_numbers is not None:
        return rooms.filter(F.col("room_number").isin(list(room_numbers)))
    lookup_keys = tables["intake_requests"].select("room_number")
    return push_down_key_filter(rooms, "room_number", lookup_keys).join(
        lookup_keys.distinct(), "room_number", "left_semi"
    )


def admission_rate_total(
    spark: SparkSession, source: Source, *, since: datetime = START_OF_YEAR
) -> DataFrame:
    """Sum the current daily rate of each admission at or after ``since``, including open stays; null if none match."""
    return _admissions_per_room(load_snapshot(spark, source), since).agg(_total_rate())


def admission_rate_by_room_type(
    spark: SparkSession, source: Source, *, since: datetime = START_OF_YEAR
) -> DataFrame:
    """Sum the current daily rate of each admission at or after ``since``, grouped by room type."""
    return (
        _admissions_per_room(load_snapshot(spark, source), since)
        .groupBy("room_type")
        .agg(_total_rate())
    )


def reconciled_rate_report(
    spark: SparkSession, source: Source, *, since: datetime = START_OF_YEAR
) -> DataFrame:
    """Sum the daily rates of admissions at or after ``since`` by room type, with a grand total.

    The total is computed from the detail rows in the same pass, so the two always reconcile. If no admissions match,
    the total row is still returned, with a null sum.
    """
    detail_and_total = admission_rate_by_room_type(
        spark, source, since=since
    ).selectExpr(
        "stack(2, false, room_type, true, NULL) AS (is_total, room_type)", "total_rate"
    )
    empty_total = spark.range(1, numPartitions=1).selectExpr("true AS is_total")
    return (
        detail_and_total.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("is_total", "room_type")
        .agg(F.sum("total_rate").alias("total_rate"))
    )


def _admissions_per_room(tables: Snapshot, since: datetime) -> DataFrame:
    recent_admissions = tables["admissions"].filter(
        F.col("admission_date") >= timestamp(since)
    )
    return (
        recent_admissions.groupBy("room_id")
        .agg(F.count("*").alias("admissions"))
        .join(tables["rooms"], "room_id")
    )


def _total_rate() -> Column:
    return (
        F.sum(F.col("admissions") * F.col("daily_rate"))
        .cast(MONEY_TOTAL)
        .alias("total_rate")
    )
