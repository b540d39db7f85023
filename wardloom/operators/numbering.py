"""Consecutive row numbering across a whole table, without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.operators.sizes import is_small
from wardloom.sources.scratch import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores a row's index within its partition.
_INDEX_BITS = 33


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    *,
    after: Column | int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Set column ``name`` to consecutive numbers from ``after + 1``, sorted by the unique key ``order_by``.

    If ``where`` is given, only matching rows are numbered and the others get null.

    The rows are range-partitioned, sorted and materialized once. Each row number is the row's index within its
    partition plus the row count of all preceding partitions, so it is stable across reads of the result.
    """
    if where is not None:
        order_by = [where.desc_nulls_last(), *order_by]
    # Range partitioning recomputes the input to sample boundaries, which is not worth it for a small input.
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*order_by)
        if is_small(df)
        else df.orderBy(*order_by)
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {name: F.monotonically_increasing_id(), "_after": F.lit(after)}
        )
    )
    local_index = F.col(name).bitwiseAND((1 << _INDEX_BITS) - 1)
    row_number = (
        F.col("_after")
        + _partition_offset(indexed_df, F.shiftright(name, _INDEX_BITS).cast("int"))
        + local_index
        + 1
    )
    return indexed_df.withColumn(
        name, row_number if where is None else F.when(where, row_number)
    ).drop("_after")


def _partition_offset(table: DataFrame, partition_id: Column) -> Column:
    """Return the total row count of the partitions preceding each row's partition."""
    if is_small(table) and len(table.inputFiles()) <= 1:
        return F.lit(0)
    row_counts = dict(
        table.groupBy(partition_id).count().collect()
    )  # one row per shuffle partition
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    return F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )


def highest_id(column: str, *tables: DataFrame) -> Column:
    """Return a scalar subquery for the maximum of ``column`` across ``tables``, defaulting to 0."""
    ids_df = reduce(DataFrame.union, (table.select(column) for table in tables))
    return ids_df.agg(F.coalesce(F.max(column), F.lit(0))).scalar()
