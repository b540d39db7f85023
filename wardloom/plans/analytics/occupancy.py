"""Room availability, overlapping stays and daily occupancy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardloom.functions.dates import first_midnight_from, timestamp
from wardloom.operators.temporal import count_overlaps, explode_endpoints
from wardloom.plans.stays import stay_intervals
from wardloom.schema import DEFAULT_AS_OF, ROOMS
from wardloom.sources.database import Source, load_snapshot


def free_rooms(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the rooms that are free at ``as_of`` and when each was vacated. An open stay keeps its room occupied."""
    tables = load_snapshot(spark, source)
    as_of_ts = timestamp(as_of)
    start = F.col("admission_date")
    end = F.col("discharge_date")
    occupancy = (
        tables["admissions"]
        .groupBy("room_id")
        .agg(
            F.bool_or(
                (start.isNull() | (start <= as_of_ts))
                & (end.isNull() | (end > as_of_ts))
            ).alias("occupied"),
            F.max(F.when(end <= as_of_ts, end)).alias("free_since"),
        )
    )
    rooms = tables["rooms"].join(occupancy, "room_id", "left")
    return rooms.filter("occupied IS NOT TRUE").select(*ROOMS.columns, "free_since")


def room_overlap_audit(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find stays that overlap others in the same room, with their overlap counts; open stays end at ``as_of``."""
    stays = stay_intervals(
        load_snapshot(spark, source)["admissions"], "room_id", open_until=as_of
    ).filter("end > start")
    overlapping = count_overlaps(stays, "room_id").filter("overlap_count > 0")
    return overlapping.selectExpr("id AS admission_id", "room_id", "overlap_count")


def daily_bed_census(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count active stays and occupied rooms at every midnight up to ``as_of``, by room type.

    Each stay contributes two deltas regardless of its length. Both windows run over one row per day with a delta,
    and only the totals per room type are exploded into daily rows.
    """
    tables = load_snapshot(spark, source)
    cutoff_date = F.date_add(timestamp(as_of).cast("date"), 1)
    census_intervals = (
        stay_intervals(tables["admissions"], "room_id")
        .select(
            "room_id",
            first_midnight_from(F.col("start")).alias("start"),
            F.least(first_midnight_from(F.col("end")), cutoff_date).alias("end"),
        )
        .filter("end > start")
    )
    active_stay_count = F.sum("stays_change").over(
        Window.partitionBy("room_id").orderBy("day")
    )
    room_deltas = (
        explode_endpoints(census_intervals)
        .groupBy("room_id", F.col("time").alias("day"))
        .agg(F.sum(F.when(F.col("is_start"), 1).otherwise(-1)).alias("stays_change"))
        .withColumn("present", active_stay_count)
        .withColumn(
            "rooms_change", F.expr("int(present > 0) - int(present - stays_change > 0)")
        )
    )
    room_type_window = Window.partitionBy("room_type").orderBy("day")
    occupancy_periods = (
        room_deltas.join(tables["rooms"], "room_id")
        .groupBy("room_type", "day")
        .agg(
            F.sum("stays_change").alias("stays_change"),
            F.sum("rooms_change").alias("rooms_change"),
        )
        .withColumns(
            {
                "stay_count": F.sum("stays_change").over(room_type_window),
                "rooms_in_use": F.sum("rooms_change").over(room_type_window),
                "last_day": F.date_sub(F.lead("day").over(room_type_window), 1),
            }
        )
        .filter("stay_count > 0")
    )
    capacity = (
        tables["rooms"].groupBy("room_type").agg(F.count("*").alias("room_count"))
    )
    return (
        occupancy_periods.join(capacity, "room_type")
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("last_day", "day")))
        )
        .selectExpr(
            "date_add(day, offset) AS census_date",
            "room_type",
            "stay_count",
            "rooms_in_use",
            "rooms_in_use / room_count AS occupancy",
        )
    )
