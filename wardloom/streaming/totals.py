"""Running totals per department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import hour_start, month_start
from wardloom.operators.joins import lookup
from wardloom.plans.stays import billed_stays, billing_totals
from wardloom.schema import ADMISSIONS, APPOINTMENT_FEED, CANCELLED, COMPLETED
from wardloom.sources.database import Change, Database, Folder, Snapshot, Source
from wardloom.streaming.runner import read_input_stream, run_stream
from wardloom.streaming.state import (
    add_to_totals,
    partition_by_event_week,
    deduplicate_events,
    truncate_to_week,
)

ACTIVITY = "department_activity"
COUNTED_EVENTS = "department_activity_events"
REVENUE_TABLE = "department_revenue"


def stream_department_activity(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count the feed's bookings, completions and cancellations per department and hour in ``department_activity``.

    Events are deduplicated and counted by event time, however late they arrive. Returns the activity table.
    """
    keys = ["window_start", "department_id"]

    def plan_batch(tables: Snapshot, batch_df: DataFrame) -> Change:
        events = deduplicate_events(batch_df, tables, COUNTED_EVENTS)
        counts = (
            lookup(
                events,
                {"doctor_id": tables["doctors"].select("doctor_id", "department_id")},
            )
            .withColumn("window_start", hour_start(F.col("event_time")))
            .groupBy(*keys)
            .agg(
                F.expr("count(*) AS event_count"),
                F.expr("count_if(change_kind = 'insert') AS booked_count"),
                F.expr(
                    f"count_if(change_kind = 'update' AND status = '{COMPLETED}') AS completed_count"
                ),
                F.expr(
                    f"count_if(change_kind = 'update' AND status = '{CANCELLED}') AS cancelled_count"
                ),
            )
        )
        change = add_to_totals(
            tables, ACTIVITY, counts, keys, truncate_to_week(F.col("window_start"))
        )
        counted_events = partition_by_event_week(
            events.select("event_id", "event_time")
        )
        return change | Change(append={COUNTED_EVENTS: counted_events})

    database = Database(spark, source, target)
    feed = (
        read_input_stream(database.tables, APPOINTMENT_FEED)
        .filter("change_kind IN ('insert', 'update')")
        .select("event_id", "event_time", "change_kind", "status", "doctor_id")
    )
    return run_stream(
        database, "stream_department_activity", feed, plan_batch, poll_seconds
    )[ACTIVITY]


def stream_department_revenue(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally aggregate new stays into ``department_revenue`` by admitting department and discharge month.

    Stays arrive as files in the source, or are appended by jobs. Processed stays are never re-read, and only the
    month partitions that a batch affects are rewritten. Returns the revenue table.
    """
    keys = ["department_id", "month_start"]

    def plan_batch(tables: Snapshot, batch_df: DataFrame) -> Change:
        revenue = (
            billed_stays(
                batch_df, tables["rooms"], "discharge_date", doctors=tables["doctors"]
            )
            .withColumn("month_start", month_start(F.col("discharge_date")))
            .groupBy(*keys)
            .agg(*billing_totals())
        )
        return add_to_totals(tables, REVENUE_TABLE, revenue, keys, F.col("month_start"))

    database = Database(spark, source, target)
    stays = read_input_stream(database.tables, ADMISSIONS).select(
        "admission_date", "discharge_date", "room_id", "doctor_id"
    )
    return run_stream(
        database,
        "stream_department_revenue",
        stays,
        plan_batch,
        poll_seconds,
        appends_to=ADMISSIONS,
    )[REVENUE_TABLE]
