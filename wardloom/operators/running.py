"""Running sums, maxima and nearest non-null values within ordered groups of any size.

A window function sorts each group in one task, which fails when one patient or room accounts for a third of a
table. This module splits hot groups into consecutive slices at sampled boundaries. Each slice evaluates the window
independently and combines the result with a summary of the preceding slices. The result is exact regardless of the
sample, the rows are shuffled once, and normal-sized groups cost no more than a regular window.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wardloom.operators.sizes import is_small
from wardloom.session import MIN_SLICE_ROWS, shuffle_partitions
from wardloom.sources.scratch import materialize

# Limits the slice boundaries collected to the driver, and therefore the number of slice summaries broadcast.
MAX_SLICES = 65_536
# Summaries containing strings or arrays are measured, and shuffled instead of broadcast if they exceed this size.
MAX_BROADCAST_BYTES = 64 * 1024**2
_SAMPLES_PER_SLICE = 20
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_SLICE = "_slice"
_UNSLICED = -1
_POSITION = "_position"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows of a group up to the current row.

    ``exclusive`` excludes the current row. ``backward`` aggregates from the end of the group instead of its start.
    """

    value: Column
    exclusive: bool = False
    backward: bool = False

    def aggregate(self, value: Column) -> Column:
        """Return the window aggregate expression, which is applied to both rows and slice summaries."""
        raise NotImplementedError

    def summary(self, order_by: Sequence[Column]) -> Column:
        """Aggregate a whole slice without requiring its rows to be sorted."""
        return self.aggregate(self.value)

    def combine(self, current: Column, preceding: Column) -> Column:
        """Merge the running value in the current slice with that of the preceding slices; either may be null."""
        raise NotImplementedError


class RunningSum(RunningAggregate):
    """Cumulative sum, or 0 if there are no values. ``RunningSum(lit(1))`` produces row numbers."""

    def aggregate(self, value: Column) -> Column:
        return F.sum(value)

    def combine(self, current: Column, preceding: Column) -> Column:
        return F.coalesce(current, F.lit(0)) + F.coalesce(preceding, F.lit(0))


class RunningMax(RunningAggregate):
    """Cumulative maximum, or null if there are no values."""

    def aggregate(self, value: Column) -> Column:
        return F.max(value)

    def combine(self, current: Column, preceding: Column) -> Column:
        return F.greatest(current, preceding)


class NearestNonNull(RunningAggregate):
    """Nearest non-null value. Acts like ``lag`` when exclusive, and like ``lead`` when exclusive and backward."""

    def aggregate(self, value: Column) -> Column:
        return F.last(value, ignorenulls=True)

    def summary(self, order_by: Sequence[Column]) -> Column:
        last_by = F.min_by if self.backward else F.max_by
        return last_by(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))

    def combine(self, current: Column, preceding: Column) -> Column:
        return F.coalesce(current, preceding)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *passes: Mapping[str, RunningAggregate],
    joined_with: DataFrame | None = None,
    min_slice_rows: int | None = None,
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within each group. Each pass maps new column names to aggregates, and may reference
    columns from earlier passes without another shuffle. A large input is scanned several times to detect and
    summarise its hot groups, so materialize it first if it is expensive to compute.

    ``joined_with`` is a table to inner-join on ``keys`` afterwards. It is co-partitioned with the existing groups and
    slices, so ``rows`` is not shuffled again. For wide rows, set ``min_slice_rows`` to override the session's
    slicing thresholds.
    """
    order_by = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    boundaries = (
        []
        if not min_slice_rows and is_small(rows)
        else _compute_slice_boundaries(rows, keys, order_by, min_slice_rows)
    )
    if not boundaries:
        for aggregates in passes:
            rows = rows.withColumns(
                {
                    name: agg.combine(
                        _aggregate_over_window(agg, keys, order_by), F.lit(None)
                    )
                    for name, agg in aggregates.items()
                }
            )
        return rows if joined_with is None else rows.join(joined_with, list(keys))

    output_columns = [
        *rows.columns,
        *(name for aggregates in passes for name in aggregates),
    ]
    hot_group_hashes = ", ".join(
        f"{group_hash}L"
        for group_hash in sorted({group_hash for group_hash, _ in boundaries})
    )
    is_hot = F.expr(f"xxhash64({', '.join(keys)}) IN ({hot_group_hashes})")
    position = _position(keys, order_by)
    slice_index = _find_slice_index(
        position,
        rows.select(position).schema[0].dataType,
        [boundary for _, boundary in boundaries],
    )
    rows = rows.withColumn(_SLICE, F.when(is_hot, slice_index).otherwise(_UNSLICED))
    for aggregates in passes:
        rows = _aggregate_by_slice(rows, keys, order_by, is_hot, aggregates)
    if joined_with is None:
        return rows.select(*output_columns)
    replicated_df = joined_with.withColumn(
        _SLICE,
        F.explode(_group_slice_ids(keys, [group_hash for group_hash, _ in boundaries])),
    )
    return (
        rows.select(*output_columns, _SLICE)
        .join(replicated_df, [*keys, _SLICE])
        .drop(_SLICE)
    )


def _group_slice_ids(keys: Sequence[str], group_hashes: list[int]) -> Column:
    """Return all possible slice IDs for a row's group, given each boundary's group hash in ascending order."""
    map_entries = (
        f"{g}L, sequence({bisect_left(group_hashes, g)}, {bisect_right(group_hashes, g)})"
        for g in set(group_hashes)
    )
    return F.expr(
        f"coalesce(try_element_at(map({', '.join(map_entries)}), xxhash64({', '.join(keys)})), array({_UNSLICED}))"
    )


def _window_spec(
    keys: Sequence[str], order_by: Sequence[Column], backward: bool, exclusive: bool
) -> WindowSpec:
    sort_columns = [column.desc() for column in order_by] if backward else order_by
    frame_end = -1 if exclusive else Window.currentRow
    return (
        Window.partitionBy(*keys)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _aggregate_over_window(
    agg: RunningAggregate, keys: Sequence[str], order_by: Sequence[Column]
) -> Column:
    return agg.aggregate(agg.value).over(
        _window_spec(keys, order_by, agg.backward, agg.exclusive)
    )


def _position(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Build a composite sort key from the group hash followed by the ordering columns."""
    fields = [F.xxhash64(*keys), *order_by]
    return F.struct(*(field.alias(f"p{index}") for index, field in enumerate(fields)))


def _compute_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    min_slice_rows: int | None,
) -> list[tuple[int, str]]:
    """Return the slice boundaries of hot groups as ascending (group hash, JSON-encoded position) pairs."""
    spark = rows.sparkSession
    row_count = rows.count()
    max_slices = min(4 * shuffle_partitions(spark), MAX_SLICES)
    slice_rows = max(
        min_slice_rows or MIN_SLICE_ROWS.get(spark), row_count / max_slices
    )
    if row_count <= slice_rows:
        return []
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    group_hash = F.col(f"{_POSITION}.p0")
    # The sample has about _SAMPLES_PER_SLICE rows per slice, so it is bounded regardless of input size.
    boundaries_df = (
        rows.sample(fraction=fraction, seed=0)
        .select(_position(keys, order_by).alias(_POSITION))
        .repartition(1)
        .withColumn(
            "nth",
            F.row_number().over(Window.partitionBy(group_hash).orderBy(_POSITION)),
        )
        .filter(F.col("nth") % round(fraction * slice_rows) == 0)
        .sortWithinPartitions(_POSITION)
        .select(group_hash, F.to_json(_POSITION, _JSON_OPTIONS))
    )
    return [tuple(boundary) for boundary in boundaries_df.collect()]


def _find_slice_index(
    position: Column, position_type: DataType, boundaries: list[str]
) -> Column:
    """Count the boundaries at or before ``position`` by traversing a binary search tree."""
    strides = (1 << height for height in reversed(range(len(boundaries).bit_length())))
    levels = ",".join(
        f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]" for stride in strides
    )
    tree = F.from_json(
        F.lit(f"[{levels}]"), ArrayType(ArrayType(position_type)), _JSON_OPTIONS
    )
    return F.aggregate(
        tree,
        F.lit(0),
        lambda index, level: 2 * index
        + F.when(F.get(level, index) <= position, 1).otherwise(0),
    )


def _aggregate_by_slice(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    is_hot: Column,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    slice_keys = [*keys, _SLICE]
    summary_exprs = [
        agg.summary(order_by).alias(name) for name, agg in aggregates.items()
    ]
    summaries_df = rows.filter(is_hot).groupBy(*slice_keys).agg(*summary_exprs)
    preceding_exprs = {
        f"_before_{name}": agg.aggregate(F.col(name)).over(
            _window_spec(keys, [F.col(_SLICE)], agg.backward, exclusive=True)
        )
        for name, agg in aggregates.items()
    }
    # Join on a struct for null-safe key equality, consistent with window partitioning.
    slice_id = F.struct(*slice_keys)
    preceding_df, can_broadcast = _check_summaries_broadcastable(
        summaries_df.withColumns(preceding_exprs).select(
            slice_id.alias("_of"), *preceding_exprs
        )
    )
    if can_broadcast:
        preceding_df = F.broadcast(preceding_df)
        slice_id = F.when(F.col(_SLICE) != _UNSLICED, slice_id)
    return (
        rows.withColumns(
            {
                name: _aggregate_over_window(agg, slice_keys, order_by)
                for name, agg in aggregates.items()
            }
        )
        .join(preceding_df, slice_id == F.col("_of"), "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col(f"_before_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .drop("_of", *preceding_exprs)
    )


def _check_summaries_broadcastable(summaries_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the summaries and whether they can be broadcast. Their row count is bounded, but row width is not."""
    if _has_fixed_width(summaries_df.schema):
        return summaries_df, True
    materialized_df = materialize(summaries_df)
    (size_bytes,) = materialized_df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    can_broadcast = size_bytes <= MAX_BROADCAST_BYTES
    # Without the merge hint, Spark could still broadcast based on the compressed file size.
    return (
        materialized_df if can_broadcast else materialized_df.hint("merge")
    ), can_broadcast


def _has_fixed_width(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_has_fixed_width(field.dataType) for field in kind)
    return isinstance(
        kind, (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
    )
