"""As-of joins and interval operators, implemented as sweep-line algorithms over each key's timeline.

A range join compares all pairs of rows within a key. A sweep unions both inputs into one timeline and computes a
running aggregate over it, so it only costs a sort, which ``with_running_aggregates`` distributes for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.operators.joins import lookup
from wardloom.operators.running import (
    RunningMax,
    NearestNonNull,
    RunningSum,
    with_running_aggregates,
)
from wardloom.operators.sizes import materialize_if_large
from wardloom.sources.scratch import materialize

# Timeline sort order: event time, then event type, then a per-row tiebreaker.
_TIMELINE_COLUMNS = ["_time", "_turn", "_tie"]


def _event_columns(
    time: Column | str, event_order: int, tiebreaker: Column | str
) -> list[Column]:
    values = [
        F.col(value) if isinstance(value, str) else value
        for value in (time, F.lit(event_order), tiebreaker)
    ]
    return [value.alias(name) for value, name in zip(values, _TIMELINE_COLUMNS)]


def asof_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    *,
    row_id: str,
    row_time: str,
    history_time: str,
    preference: Column,
    values: Sequence[str],
    forward: bool = False,
    strict: bool = False,
    min_slice_rows: int | None = None,
) -> DataFrame:
    """Add to each row the ``values`` of the latest history record with the same key at or before the row's time.

    ``forward`` matches the earliest record at or after that time instead, and ``strict`` excludes exact time matches.
    Ties are broken by the highest ``preference``, an integer. Rows with no match, or with a null key or time, are
    kept with null values. ``min_slice_rows`` is passed to ``with_running_aggregates``.
    """
    history_sorts_first = forward == strict
    history_events_df = history_df.dropna(subset=[key, history_time]).select(
        key,
        *_event_columns(
            history_time,
            0 if history_sorts_first else 2,
            F.bitwise_not(preference) if forward else preference,
        ),
        F.struct(*values).alias("_entry"),
    )
    timeline_df = df.select("*", *_event_columns(row_time, 1, row_id)).unionByName(
        history_events_df, allowMissingColumns=True
    )
    aggregates = {"_match": NearestNonNull(F.col("_entry"), backward=forward)}
    running_df = with_running_aggregates(
        timeline_df, [key], _TIMELINE_COLUMNS, aggregates, min_slice_rows=min_slice_rows
    )
    match = F.when(F.col("_time").isNotNull(), F.col("_match"))
    return running_df.filter("_turn = 1").select(
        *df.columns, *(match[name].alias(name) for name in values)
    )


def count_covering_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    *,
    point_id: str,
    point_time: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the number of intervals of the same key that contain each point.

    ``intervals_df`` has the columns ``key``, ``id``, ``start`` and ``end``. Intervals are half-open,
    ``[start, end)``. ``end`` must be after ``start``, or null for an unbounded interval.
    """
    starts_df = intervals_df.select(
        key, *_event_columns("start", 1, "id"), F.lit(1).alias("_step")
    )
    ends_df = intervals_df.dropna(subset="end").select(
        key, *_event_columns("end", 0, "id"), F.lit(-1).alias("_step")
    )
    timeline_df = points_df.select(
        "*", *_event_columns(point_time, 2, point_id)
    ).unionByName(starts_df.union(ends_df), allowMissingColumns=True)
    running_df = with_running_aggregates(
        timeline_df, [key], _TIMELINE_COLUMNS, {name: RunningSum(F.col("_step"))}
    )
    return running_df.filter("_turn = 2").select(*points_df.columns, name)


def explode_endpoints(intervals_df: DataFrame) -> DataFrame:
    """Explode each interval into a start row and an end row, with columns ``time`` and ``is_start``.

    Sorting by these puts ends before starts at equal times, so adjacent intervals do not count as overlapping.
    """
    endpoints = F.array(
        F.struct(F.col("start").alias("time"), F.lit(True).alias("is_start")),
        F.struct(F.col("end").alias("time"), F.lit(False).alias("is_start")),
    )
    return intervals_df.select("*", F.inline(endpoints)).drop("start", "end")


def count_overlaps(intervals_df: DataFrame, key: str) -> DataFrame:
    """Return each interval's ``key``, ``id`` and ``overlap_count``, the number of other same-key intervals it overlaps.

    ``intervals_df`` has the columns ``key``, ``id``, ``start`` and an exclusive ``end > start``. The count is the
    number of intervals that start before this one ends, minus those that have ended by its start, minus itself.
    """
    is_start = F.col("is_start")
    aggregates = {
        "started": RunningSum(is_start.cast("int")),
        "ended": RunningSum((~is_start).cast("int")),
    }
    running_df = with_running_aggregates(
        explode_endpoints(intervals_df), [key], ["time", "is_start", "id"], aggregates
    )
    contribution = F.when(is_start, -F.col("ended")).otherwise(F.col("started") - 1)
    return running_df.groupBy(key, "id").agg(F.sum(contribution).alias("overlap_count"))


def with_chain_start(intervals_df: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name`` with the earliest start in each chain of overlapping or adjacent intervals (gaps and islands).

    ``intervals_df`` has the columns ``key``, ``id``, ``start`` and ``end``, with ``end >= start``.
    """
    is_chain_start = F.col("_reach").isNull() | (F.col("start") > F.col("_reach"))
    return with_running_aggregates(
        intervals_df,
        [key],
        ["start", "id"],
        {"_reach": RunningMax(F.col("end"), exclusive=True)},
        {name: RunningMax(F.when(is_chain_start, F.col("start")))},
    ).drop("_reach")


def build_overlap_hubs(intervals_df: DataFrame, key: str, owner: str) -> DataFrame:
    """Encode which owners have overlapping intervals in O(n log n) rows, regardless of how many pairs overlap.

    ``intervals_df`` has the columns ``key``, ``owner``, ``id``, ``start`` and an exclusive ``end > start``. The
    result assigns each ``owner`` to hubs identified by ``key``, ``level`` and ``block``. Two owners overlap if and
    only if they share a hub in which at least one of them has ``is_core`` set.

    The hubs are the nodes of a segment tree over each key's points of peak overlap. An interval is a core member
    of the few nodes that make up its range, and a non-core member of the nodes containing its first point. This
    finds every overlap because, of two overlapping intervals, one has its first point in the other's range.
    """
    peak_end_flag = (F.col("after_start") & ~F.col("is_start")).cast("int")
    running_df = with_running_aggregates(
        explode_endpoints(intervals_df),
        [key],
        ["time", "is_start", "id"],
        {"after_start": NearestNonNull(F.col("is_start"), exclusive=True)},
        {"peaks": RunningSum(peak_end_flag)},
    )
    ranges_df = materialize(
        running_df.groupBy(key, "id", owner)
        .agg(F.min("peaks").alias("low"), F.max("peaks").alias("high"))
        .selectExpr(
            key, owner, "low", "high", "length(bin(high - low)) - 1 AS top_level"
        )
    )
    # At each level, the blocks in [first, beyond) lie inside the range. Only the first or last of them can be missing
    # its sibling, and therefore not be covered by a parent block.
    members_df = (
        lookup(
            ranges_df,
            {
                key: materialize_if_large(
                    ranges_df.groupBy(key).agg(F.max("top_level").alias("height"))
                )
            },
        )
        .selectExpr("*", "explode(sequence(0, height)) AS level")
        .selectExpr(
            "*",
            "shiftright(low - 1, level) + 1 AS first",
            "shiftright(high, level) AS beyond",
        )
        .selectExpr(
            key,
            owner,
            "level",
            """stack(3, IF(first < beyond AND first % 2 = 1, first, NULL), true,
                        IF(first < beyond AND beyond % 2 = 1, beyond - 1, NULL), true,
                        shiftright(low, level), false) AS (block, is_core)""",
        )
        .filter("block IS NOT NULL")
    )
    hub_keys = (key, "level", "block")
    hubs_df = members_df.groupBy(*hub_keys).agg(
        F.expr(f"bool_or(is_core) AND min({owner}) < max({owner}) AS links")
    )
    return lookup(
        members_df, {hub_keys: hubs_df.filter("links").drop("links")}, "left_semi"
    )
