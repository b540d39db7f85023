"""Size estimates that operators use to choose an execution strategy. They never affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardloom.session import SMALL_INPUT_BYTES, shuffle_partitions
from wardloom.sources.scratch import materialize

_TASKS_PER_SMALL_INPUT = 32


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the sources of ``df``. A source of unknown size is treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Check whether the input is too small for a hot key to cause a straggler task."""
    return estimate_input_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark will broadcast ``rows`` of its own accord, going by ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast threshold in bytes; negative if automatic broadcasts are disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads in a file scan."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its input is so small that recomputing it is cheaper than writing it.

    Materializing also tells Spark whether the result can be broadcast. Otherwise Spark learns the size of an
    aggregate only after it has started shuffling the other side of the join.
    """
    return df if is_small(df) else materialize(df)


def choose_partition_count(df: DataFrame) -> int:
    """Choose a partition count for expensive per-row work on ``df``, capped at the shuffle partition count."""
    spark = df.sparkSession
    bytes_per_task = max(SMALL_INPUT_BYTES.get(spark) // _TASKS_PER_SMALL_INPUT, 1)
    return min(
        estimate_input_bytes(df) // bytes_per_task + 1, shuffle_partitions(spark)
    )
