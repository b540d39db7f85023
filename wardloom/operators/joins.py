"""Equi-joins that salt hot keys to handle data skew.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which rules out
joining against an aggregate. Salting has no such restriction.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.operators.sizes import is_broadcastable, is_small
from wardloom.session import MIN_SLICE_ROWS, shuffle_partitions

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Only the most frequent keys are salted. Any other key has under 0.1% of the rows and is joined without salting.
MAX_SALTED_KEYS = 1000
# Above this many keys, nearly every row group would have a Bloom filter false positive for at least one of them.
MAX_PUSHED_KEYS = 500
_SAMPLES_PER_SLICE = 50
_SALT = "_salt"


def lookup(
    rows: DataFrame,
    tables: Mapping[str | tuple[str, ...], DataFrame],
    how: JoinType = "inner",
    *,
    skewed_like: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` with each lookup table in ``tables``, a mapping from join key columns to table.

    ``lookup(visits, {"patient_id": patients, "doctor_id": doctors})`` is equivalent to two regular joins. The
    lookup tables should have few rows per key, while ``rows`` may be arbitrarily skewed. Broadcasts are never
    forced: Spark broadcasts tables within its threshold, and larger tables are shuffled with hot keys salted.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with all the same keys as ``skewed_like`` to
    use for hot key detection.

    Spark estimates sizes from compressed files and ignores the rows that ``explode`` adds. If either side may be
    much larger than its estimate, set ``may_broadcast=False`` to shuffle both sides.
    """

    def can_broadcast(df: DataFrame) -> bool:
        return may_broadcast and is_broadcastable(df)

    skew_source_df = rows if skewed_like is None else skewed_like
    is_small_input = is_small(skew_source_df)
    tables = {
        (on,) if isinstance(on, str) else tuple(on): table
        for on, table in tables.items()
    }
    large_join_keys = [
        keys
        for keys, table in tables.items()
        if not ((is_small_input and is_small(table)) or can_broadcast(table))
    ]
    saltings = dict(
        zip(large_join_keys, Salting.for_each(skew_source_df, large_join_keys))
    )
    joined_df = rows
    for keys, table in tables.items():
        if not may_broadcast:
            table = table.hint("merge")
        if keys not in saltings:
            joined_df = joined_df.join(table, list(keys), how)
            continue
        if how != "inner" and can_broadcast(
            left_keys_df := skew_source_df.select(*keys)
        ):
            # These join types cannot broadcast the left side. Broadcast its keys to avoid shuffling the full table.
            table = table.join(left_keys_df, list(keys), "left_semi")
        joined_df = saltings[keys].join(saltings[keys].scatter(joined_df), table, how)
    return joined_df


def push_down_key_filter(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Prefilter a large ``table`` before joining it with ``keys`` on ``column``, if ``keys`` has few rows.

    The key values are pushed down to the scan, so Parquet can skip row groups using statistics and Bloom filters.
    """
    if is_small(table):
        return table
    values = [
        value for (value,) in keys.select(column).dropna().take(MAX_PUSHED_KEYS + 1)
    ]
    return (
        table
        if len(values) > MAX_PUSHED_KEYS
        else table.filter(F.col(column).isin(sorted(set(values))))
    )


@dataclass(frozen=True)
class Salting:
    """Salting strategy for a join on ``keys``. ``tasks`` is the salt count per key, or None if no key is hot."""

    keys: Sequence[str]
    tasks: Column | None

    @classmethod
    def for_each(
        cls, rows: DataFrame, key_sets: Sequence[Sequence[str]], slice_rows: int = 0
    ) -> list[Salting]:
        """Build a salting strategy for each set of join keys in a single pass over ``rows``.

        If the joined rows are wide, set ``slice_rows`` to override the session's salting thresholds.
        """
        skip_salting = not key_sets or (not slice_rows and is_small(rows))
        slice_rows = slice_rows or MIN_SLICE_ROWS.get(rows.sparkSession)
        salt_counts_per_join = (
            [{} for _ in key_sets]
            if skip_salting
            else _hot_keys(rows, key_sets, slice_rows)
        )
        return [
            cls._of(rows, keys, salt_counts)
            for keys, salt_counts in zip(key_sets, salt_counts_per_join)
        ]

    @classmethod
    def _of(
        cls, rows: DataFrame, keys: Sequence[str], salt_counts: Mapping[int, int]
    ) -> Salting:
        if not salt_counts:
            return cls(keys, None)
        # Equal values of different types hash differently, so both sides cast the key to its type in `rows`.
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        salt_count_map = F.expr(
            f"map({', '.join(f'{hash_value}L, {count}' for hash_value, count in salt_counts.items())})"
        )
        return cls(
            keys,
            F.when(
                key_hash.isin(list(salt_counts)), F.element_at(salt_count_map, key_hash)
            ).otherwise(1),
        )

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys] if self.tasks is None else [*self.keys, _SALT]

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values.

        The partition ID spreads exact duplicates across salts. Unlike a random number, the partition ID and the
        row's IDs are stable across task retries, so each row gets the same salt again.
        """
        if self.tasks is None:
            return rows
        id_columns = [name for name, dtype in rows.dtypes if dtype == "bigint"]
        return rows.withColumn(
            _SALT, F.pmod(F.hash(*id_columns, F.spark_partition_id()), self.tasks)
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return (
            table
            if self.tasks is None
            else table.withColumn(
                _SALT, F.explode(F.sequence(F.lit(0), self.tasks - 1))
            )
        )

    def join(self, salted_df: DataFrame, table: DataFrame, how: JoinType) -> DataFrame:
        return salted_df.join(self.replicate(table), self.join_keys, how).drop(_SALT)


def _hot_keys(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], slice_rows: int
) -> list[dict[int, int]]:
    """Detect keys too large for one task by sampling. Return a key hash -> salt count mapping per key set."""
    spark = rows.sparkSession
    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    samples_per_slice = fraction * slice_rows
    top_keys = (
        rows.select(*dict.fromkeys(key for keys in key_sets for key in keys))
        .sample(fraction=fraction, seed=0)
        .select(
            F.posexplode(F.array(*(F.xxhash64(*keys) for keys in key_sets))).alias(
                "key_set", "key_hash"
            )
        )
        .groupBy("key_set", "key_hash")
        .agg(F.count("*").alias("sampled"))
        .filter(F.col("sampled") > 2 * samples_per_slice)
        .orderBy(F.desc("sampled"))
        .take(MAX_SALTED_KEYS * len(key_sets))
    )
    salt_counts_per_join = [{} for _ in key_sets]
    max_salts = 4 * shuffle_partitions(spark)
    for key in top_keys:
        salt_counts_per_join[key.key_set][key.key_hash] = min(
            max_salts, math.ceil(key.sampled / samples_per_slice)
        )
    return salt_counts_per_join
