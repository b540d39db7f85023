"""Streaming job state, persisted between batches in partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.operators.joins import lookup
from wardloom.operators.sizes import materialize_if_large
from wardloom.sources.database import Change, Snapshot
from wardloom.sources.layouts import PARTITION_COLUMN


def truncate_to_week(time_column: Column) -> Column:
    return F.trunc(time_column.cast("date"), "week")


def partition_by_event_week(events: DataFrame) -> DataFrame:
    """Add the event week as the partition column. Redeliveries are exact copies, so they land in the same partition."""
    return events.withColumn(PARTITION_COLUMN, truncate_to_week(F.col("event_time")))


def get_affected_partitions(df: DataFrame, partition_expr: Column) -> list[object]:
    """Collect the distinct values of a partition expression, such as weeks or months."""
    return [row[0] for row in df.select(partition_expr).distinct().collect()]


def deduplicate_events(
    batch_df: DataFrame, tables: Snapshot, *log_tables: str
) -> DataFrame:
    """Return the distinct events in ``batch_df`` that are not already in any of ``log_tables``.

    The log tables must be partitioned with ``partition_by_event_week``.
    """
    events = batch_df.distinct()
    existing_tables = [table_name for table_name in log_tables if table_name in tables]
    weeks = (
        get_affected_partitions(batch_df, truncate_to_week(F.col("event_time")))
        if existing_tables
        else []
    )
    for table_name in existing_tables:
        seen_ids = tables.partitions(table_name, weeks).select("event_id")
        events = lookup(
            events, {"event_id": seen_ids}, "left_anti", skewed_like=batch_df
        )
    return materialize_if_large(events)


def add_to_totals(
    tables: Snapshot,
    table_name: str,
    increments: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
) -> Change:
    """Build the change that adds ``increments``, one row per key, to the running totals in ``table_name``.

    ``partition_expr`` must be derived from the keys. Only the affected partitions are read and rewritten.
    """
    if table_name not in tables:
        return Change(
            append={table_name: increments.withColumn(PARTITION_COLUMN, partition_expr)}
        )
    increments = materialize_if_large(increments)
    affected_partitions = get_affected_partitions(increments, partition_expr)
    sum_exprs = [
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in keys
    ]
    totals = (
        tables.partitions(table_name, affected_partitions)
        .unionByName(increments)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    return Change(
        append={table_name: totals.withColumn(PARTITION_COLUMN, partition_expr)},
        drop_partitions={table_name: affected_partitions},
    )
