"""Helpers for row identity, deterministic sampling, and joining narrow tables to documents without shuffling text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wardloom.session import shuffle_partitions

# Row limit for broadcasting tables of IDs and flags.
MAX_BROADCAST_ROWS = 2_000_000


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sampling_key(seed: int) -> Column:
    """Return a seeded 64-bit hash of a document's ID and text, deterministic across runs and task retries."""
    return F.xxhash64(F.lit(seed), doc_id(), "text")


def sample_bottom_k(df: DataFrame, k: int, *tie_break_cols: str) -> DataFrame:
    """Return up to ``k`` rows with the lowest ``draw`` hash. The input is read twice, so materialize it if expensive.

    A threshold prefilters to about ``2 * k`` rows in total; otherwise every task would emit its own ``k`` rows.
    """
    fraction = (2 * k + 1000) / max(df.count(), 1)
    candidates_df = (
        df
        if fraction >= 1
        else df.filter(F.col("draw") < int(2**64 * fraction) - 2**63)
    )
    return candidates_df.orderBy("draw", *tie_break_cols).limit(k)


def tie_breaker(docs_df: DataFrame) -> Column:
    """Hash all columns except ``text`` to deterministically order rows with the same ID and text."""
    return F.xxhash64(
        F.to_json(
            F.struct(*(column(name) for name in docs_df.columns if name != "text"))
        )
    )


def repartition_by_key(df: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Repartition by ``key``, using ``n_partitions`` if it exceeds the session setting and Spark's default otherwise."""
    return (
        df.repartition(n_partitions, key)
        if n_partitions > shuffle_partitions(df.sparkSession)
        else df.repartition(key)
    )


def group_by_key(df: DataFrame, key: str, n_partitions: int) -> GroupedData:
    """Group by ``key``, using ``n_partitions`` if it exceeds the session setting, to keep partition sizes bounded."""
    return (
        repartition_by_key(df, key, n_partitions)
        if n_partitions > shuffle_partitions(df.sparkSession)
        else df
    ).groupBy(key)


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table of fixed-width columns if within the row limit; otherwise joins shuffle it."""
    return (
        F.broadcast(narrow_df) if narrow_df.count() <= MAX_BROADCAST_ROWS else narrow_df
    )
