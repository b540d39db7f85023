"""Exact percentiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module instead builds a
histogram, computes cumulative counts in sorted order with hot groups split across tasks, and selects the first
value whose cumulative count reaches each percentile's rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.operators.running import RunningSum, with_running_aggregates
from wardloom.operators.sizes import materialize_if_large


def compute_exact_stats(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the ``count``, ``mean``, ``max`` and named integer percentiles of ``column`` for each group.

    Uses the nearest-rank method without interpolation: percentile p of n values is the value at rank
    ``ceil(n * p / 100)`` in ascending order. Nulls are ignored.
    """
    histogram_df = (
        df.dropna(subset=column)
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_copies"))
    )
    frequency, value = F.col("_copies"), F.col(column)
    cumulative_df = with_running_aggregates(
        materialize_if_large(histogram_df),
        keys,
        [column],
        {
            "_up_to": RunningSum(frequency),
            "_above": RunningSum(frequency, exclusive=True, backward=True),
        },
    )
    percentile_exprs = [
        F.min(
            F.when(
                F.expr(f"100 * _up_to >= {int(percentile)} * (_up_to + _above)"), value
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    mean = F.sum(value.cast("double") * frequency) / F.sum(frequency)
    return cumulative_df.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        mean.alias("mean"),
        *percentile_exprs,
        F.max(value).alias("max"),
    )
