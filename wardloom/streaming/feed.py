"""Streaming jobs over ``appointment_feed``, whose events can be late, out of order or duplicated."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.dates import elapsed_seconds, hours, timestamp
from wardloom.operators.changes import conform_to_schema, latest_per_key
from wardloom.operators.joins import lookup
from wardloom.operators.sizes import materialize_if_large
from wardloom.operators.validation import (
    split_valid_and_rejected,
    with_rejection_reason,
)
from wardloom.plans.logs import APPOINTMENT_VERSIONS
from wardloom.schema import APPOINTMENT_FEED, APPOINTMENTS, CANCELLED, DEFAULT_AS_OF
from wardloom.sources.database import Change, Database, Folder, Snapshot, Source
from wardloom.sources.layouts import PARTITION_COLUMN
from wardloom.sources.scratch import materialize
from wardloom.streaming.runner import read_input_stream, run_stream
from wardloom.streaming.state import (
    partition_by_event_week,
    deduplicate_events,
    get_affected_partitions,
    truncate_to_week,
)

LANDED = "appointment_events"
REJECTED = "rejected_appointment_events"
UNMERGED_EVENTS_TABLE = "unmerged_appointment_events"
WATCHED = "bookings_and_cancellations"
QUICK_CANCELLATIONS = "quick_cancellations"

_LAYOUT_ROW_COUNT_PROPERTY = "appointments.rows_when_partitioned"
_FEWEST_IDS_PER_RANGE = 1 << 20
_MOST_RANGES = 4096
_FEWEST_PARTITIONS = 32


def validate_events(events: DataFrame, tables: Snapshot) -> DataFrame:
    """Add a rejection ``reason`` column. Deletes are always valid; inserts and updates require a valid appointment."""
    reason_sql = """CASE WHEN change_kind IN ('insert', 'update') THEN reason
                      WHEN change_kind <> 'delete' THEN 'check:change_kind' END"""
    return materialize_if_large(
        with_rejection_reason(events, APPOINTMENTS, tables).withColumn(
            "reason", F.expr(reason_sql)
        )
    )


def stream_ingest_feed(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    late_after_hours: int = 1,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append deduplicated valid events to ``appointment_events``, flagging late arrivals, and return that table.

    Invalid events go to ``rejected_appointment_events`` with the rejection reason.
    """

    def plan_batch(tables: Snapshot, batch_df: DataFrame) -> Change:
        valid_df, rejected_df = split_valid_and_rejected(
            validate_events(
                deduplicate_events(batch_df, tables, LANDED, REJECTED), tables
            )
        )
        flagged_df = valid_df.withColumn(
            "is_late",
            F.col("received_at") - F.col("event_time") > hours(late_after_hours),
        )
        return Change(
            append={
                LANDED: partition_by_event_week(flagged_df),
                REJECTED: partition_by_event_week(rejected_df),
            }
        )

    database = Database(spark, source, target)
    feed = read_input_stream(database.tables, APPOINTMENT_FEED)
    return run_stream(database, "stream_ingest_feed", feed, plan_batch, poll_seconds)[
        LANDED
    ]


def stream_merge_appointments(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Merge the latest valid event per id, by event time, into ``appointments`` and return that table.

    ``appointment_versions`` tracks the last applied event per id, including deletes, so that a stale event can
    neither overwrite a row nor restore a deleted one. Both tables are partitioned by id, and a batch rewrites only the
    partitions for which it has a newer event. Invalid events go to ``unmerged_appointment_events``.
    """
    version_columns = ["event_time", "event_id"]

    def plan_batch(tables: Snapshot, batch_df: DataFrame) -> Change:
        valid_df, rejected_df = split_valid_and_rejected(
            validate_events(batch_df, tables)
        )
        latest_events = latest_per_key(valid_df, ["appointment_id"], version_columns)
        layout_row_count = tables.manifest.properties.get(
            _LAYOUT_ROW_COUNT_PROPERTY
        ) or max(tables["appointments"].count(), 1)
        partition_expr = _build_id_partition_expr(layout_row_count)
        if APPOINTMENT_VERSIONS in tables:
            stored_versions = tables.partitions(
                APPOINTMENT_VERSIONS, get_affected_partitions(batch_df, partition_expr)
            )
            current_versions = stored_versions.select(
                "appointment_id", F.struct(*version_columns).alias("decided_by")
            )
            is_newer = F.col("decided_by").isNull() | (
                F.struct(*version_columns) > F.col("decided_by")
            )
            latest_events = latest_events.join(
                current_versions, "appointment_id", "left"
            ).filter(is_newer)
        latest_events = materialize(latest_events)
        affected_partitions = get_affected_partitions(latest_events, partition_expr)
        quarantine_change = Change(
            append={
                UNMERGED_EVENTS_TABLE: partition_by_event_week(
                    deduplicate_events(rejected_df, tables, UNMERGED_EVENTS_TABLE)
                )
            }
        )
        if not affected_partitions:
            return quarantine_change

        def merge_with_existing(table_name: str, df: DataFrame) -> DataFrame:
            if table_name in tables:
                df = df.unionByName(
                    tables.partitions(table_name, affected_partitions).join(
                        latest_events, "appointment_id", "left_anti"
                    )
                )
            return df.withColumn(PARTITION_COLUMN, partition_expr)

        upserts_by_table = {
            "appointments": conform_to_schema(
                latest_events.filter("change_kind <> 'delete'"), APPOINTMENTS
            ),
            APPOINTMENT_VERSIONS: latest_events.select(
                "appointment_id", *version_columns
            ),
        }
        return quarantine_change | Change(
            append={
                table_name: merge_with_existing(table_name, df)
                for table_name, df in upserts_by_table.items()
            },
            drop_partitions=dict.fromkeys(upserts_by_table, affected_partitions),
            properties={_LAYOUT_ROW_COUNT_PROPERTY: layout_row_count},
        )

    database = Database(spark, source, target)
    feed = read_input_stream(database.tables, APPOINTMENT_FEED)
    return run_stream(
        database, "stream_merge_appointments", feed, plan_batch, poll_seconds
    )["appointments"]


def _build_id_partition_expr(row_count: int) -> Column:
    """Build an id-range partition expression sized for a table of about ``row_count`` rows.

    Ranges are used because recent changes cluster on recent ids. Taking the range index modulo the partition count
    bounds the number of partitions however sparse the ids are.
    """
    range_width = max(_FEWEST_IDS_PER_RANGE, math.ceil(row_count / _MOST_RANGES))
    num_partitions = max(_FEWEST_PARTITIONS, 2 * math.ceil(row_count / range_width))
    return F.expr(f"pmod(appointment_id DIV {range_width}, {num_partitions})")


def stream_quick_cancellations(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    *,
    within_hours: int = 24,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Join bookings to the cancellations that follow within ``within_hours``, regardless of arrival order.

    Each pair is appended to ``quick_cancellations`` as soon as both events have arrived. Returns that table.
    """
    is_booking = F.col("change_kind") == "insert"
    is_cancellation = (F.col("change_kind") == "update") & (
        F.col("status") == CANCELLED
    )

    def plan_batch(tables: Snapshot, batch_df: DataFrame) -> Change:
        new_events = deduplicate_events(batch_df, tables, WATCHED)
        if WATCHED in tables:
            max_offset_days = math.ceil(within_hours / 24)
            event_days = new_events.selectExpr("date(event_time) AS day").distinct()
            day_offsets = event_days.selectExpr(
                "day",
                f"explode(sequence(-{max_offset_days}, {max_offset_days})) AS offset",
            )
            weeks = get_affected_partitions(
                day_offsets, truncate_to_week(F.date_add("day", "offset"))
            )
            affected_keys = {
                "appointment_id": new_events.select("appointment_id").distinct()
            }
            stored_events = materialize_if_large(
                lookup(tables.partitions(WATCHED, weeks), affected_keys, "left_semi")
            )
            pairs = _join_bookings_to_cancellations(
                new_events, new_events.unionByName(stored_events), within_hours
            ).union(
                _join_bookings_to_cancellations(stored_events, new_events, within_hours)
            )
        else:
            pairs = _join_bookings_to_cancellations(
                new_events, new_events, within_hours
            )
        return Change(
            append={
                WATCHED: partition_by_event_week(new_events),
                QUICK_CANCELLATIONS: pairs,
            }
        )

    database = Database(spark, source, target)
    events = (
        read_input_stream(database.tables, APPOINTMENT_FEED)
        .filter(is_booking | is_cancellation)
        .select(
            "event_id", "event_time", "appointment_id", is_booking.alias("is_booking")
        )
    )
    return run_stream(
        database, "stream_quick_cancellations", events, plan_batch, poll_seconds
    )[QUICK_CANCELLATIONS]


def _join_bookings_to_cancellations(
    booking_side: DataFrame, cancellation_side: DataFrame, within_hours: int
) -> DataFrame:
    """Range-join the bookings in ``booking_side`` to the cancellations in ``cancellation_side``.

    Event times are bucketed into intervals of ``within_hours``, and a booking joins only to cancellations in its own
    bucket and the next. This reduces skew by spreading an appointment with many events over many join keys.
    """
    seconds = elapsed_seconds(timestamp(DEFAULT_AS_OF), F.col("event_time"))
    time_bucket = F.floor(seconds / (3600 * max(within_hours, 1))).cast("bigint")
    bookings = booking_side.filter("is_booking").select(
        "appointment_id",
        F.explode(F.array(time_bucket, time_bucket + 1)),
        "event_id",
        "event_time",
    )
    cancellations = cancellation_side.filter("NOT is_booking").select(
        "appointment_id", time_bucket, "event_id", "event_time"
    )
    join_keys = ("appointment_id", "period")
    return (
        lookup(
            cancellations.toDF(*join_keys, "cancel_event_id", "cancelled_at"),
            {join_keys: bookings.toDF(*join_keys, "booking_event_id", "booked_at")},
        )
        .filter(
            (F.col("cancelled_at") - F.col("booked_at")).between(
                hours(0), hours(within_hours)
            )
        )
        .select(
            "booking_event_id",
            "cancel_event_id",
            "appointment_id",
            "booked_at",
            "cancelled_at",
        )
    )
