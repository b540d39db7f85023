"""Set operations in a single aggregation.

Spark plans ``intersect`` and ``subtract`` as a join followed by a distinct, which sends all duplicates of a row
to the same task. Tagging each side and grouping deduplicates rows before a single shuffle. As in SQL set
operations, nulls compare equal and columns are matched by position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.operators.joins import lookup
from wardloom.operators.sizes import get_broadcast_threshold, materialize_if_large

_LEFT, _RIGHT = 1, 2
# Limits the number of null masks (combinations of null columns) that ``not_in`` collects to the driver.
MAX_COMPARED_COLUMNS = 12
# Maximum number of 64-bit words in a ``not_in`` Bloom filter, regardless of input size.
FILTER_WORDS = 2**18
# More keys per word would raise the false positive rate above about 3%.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames."""
    return _filter_by_membership(_LEFT | _RIGHT, left, right)


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in ``left`` but not in ``right``."""
    return _filter_by_membership(_LEFT, left, right)


def _filter_by_membership(
    membership_mask: int, left: DataFrame, right: DataFrame
) -> DataFrame:
    tagged_df = left.withColumn("_side", F.lit(_LEFT)).union(
        right.withColumn("_side", F.lit(_RIGHT))
    )
    membership_df = tagged_df.groupBy(*left.columns).agg(
        F.bit_or("_side").alias("_sides")
    )
    return membership_df.filter(F.col("_sides") == membership_mask).drop("_sides")


def not_in(rows: DataFrame, columns: Sequence[str], subquery: DataFrame) -> DataFrame:
    """Return the rows that satisfy SQL's ``(columns) NOT IN (subquery)``, without broadcasting the subquery.

    Comparisons with null are unknown, so a row is kept only if it differs from every subquery row in a column that
    is non-null in both. With one column, a null in the subquery excludes all rows, and a null key is kept only if
    the subquery is empty.

    Spark plans this null-aware anti join as a broadcast join, with a nested loop for multiple columns. This function
    instead collects the few null masks (combinations of null columns) on each side. Each distinct value then gets one
    join key per mask on the other side, built from the columns that are non-null in both, which allows an equi-join.
    These keys are many times larger than their source files, so they are always shuffled. Only bounded-size Bloom
    filters are broadcast, to prefilter them. Both inputs are read several times, so materialize any that is expensive
    to compute.
    """
    if not 0 < len(columns) == len(subquery.columns) <= MAX_COMPARED_COLUMNS:
        raise ValueError(
            f"give as many columns as the subquery has, from 1 to {MAX_COMPARED_COLUMNS}"
        )
    names = [f"_{index}" for index in range(len(columns))]
    left_df = materialize_if_large(rows.select(*columns).toDF(*names).distinct())
    right_df = subquery.toDF(*names)
    null_mask = sum(
        F.isnull(name).cast("int") * (1 << index) for index, name in enumerate(names)
    )
    left_mask_counts, right_mask_counts = (
        dict(df.groupBy(null_mask).count().collect()) for df in (left_df, right_df)
    )
    if not left_mask_counts or not right_mask_counts:
        return rows

    def with_join_key(
        df: DataFrame, left_mask: Column, right_mask: Column
    ) -> DataFrame:
        masked_columns = (
            f"IF(getbit(_left | _right, {index}) = 0, {name}, NULL) AS {name}"
            for index, name in enumerate(names)
        )
        join_key = F.expr(f"struct(_left, _right, {', '.join(masked_columns)}) AS _key")
        return df.select(
            "*", left_mask.alias("_left"), right_mask.alias("_right")
        ).select(*names, join_key)

    excluded_df = right_df
    if any([*left_mask_counts, *right_mask_counts]):
        right_keys_df = with_join_key(
            right_df, F.explode(F.lit(list(left_mask_counts))), null_mask
        ).select("_key")
        left_keys_df = with_join_key(
            left_df, null_mask, F.explode(F.lit(list(right_mask_counts)))
        )
        left_candidates_df = _prefilter_keys(
            left_keys_df,
            right_keys_df,
            "_right",
            _select_rarest_null_masks(right_mask_counts, len(left_mask_counts)),
        )
        right_candidates_df = _prefilter_keys(
            right_keys_df,
            left_keys_df,
            "_left",
            _select_rarest_null_masks(left_mask_counts, len(right_mask_counts)),
        ).distinct()
        matched_df = lookup(
            left_candidates_df,
            {"_key": right_candidates_df},
            "left_semi",
            skewed_like=left_keys_df,
            may_broadcast=False,
        )
        excluded_df = materialize_if_large(matched_df.select(*names))
    value = F.struct(
        *(F.col(column).alias(name) for column, name in zip(columns, names))
    )
    exclusion_lookup = {
        "_value": excluded_df.select(F.struct(*names).alias("_value")).distinct()
    }
    return lookup(
        rows.withColumn("_value", value),
        exclusion_lookup,
        "left_anti",
        may_broadcast=False,
    ).select(*rows.columns)


def _select_rarest_null_masks(
    row_counts: Mapping[int, int], keys_per_row: int
) -> list[int]:
    """Select as many null masks as fit in one Bloom filter, least frequent first."""
    masks = sorted(row_counts, key=row_counts.get)
    cumulative_counts = accumulate(row_counts[mask] * keys_per_row for mask in masks)
    return [
        mask
        for mask, total in zip(masks, cumulative_counts)
        if total <= FILTER_WORDS * _KEYS_PER_WORD
    ]


def _prefilter_keys(
    keys: DataFrame, other_keys: DataFrame, mask_field: str, masks: Sequence[int]
) -> DataFrame:
    """Use a Bloom filter to drop most ``keys`` that are absent from ``other_keys``.

    Only keys whose ``mask_field`` is in ``masks`` are filtered; the rest are kept. Without this, a single row with
    a new null mask would cost another shuffle of the entire other side.
    """
    # Equal values only hash equally if they have the same type, and collated strings may not even then.
    key_type = (
        keys.select("_key").union(other_keys.select("_key")).schema["_key"].dataType
    )
    if (
        not masks
        or "collate" in key_type.simpleString()
        or get_broadcast_threshold(keys.sparkSession) < 0
    ):
        return keys
    is_covered = F.col("_key")[mask_field].isin(*masks)
    key_bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * index}) & 63))"
            for index in range(_BITS_PER_KEY)
        )
    )
    word_index = F.shiftrightunsigned("_hash", 6 * _BITS_PER_KEY) % FILTER_WORDS

    def with_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_hash", F.xxhash64(F.col("_key").cast(key_type))
        ).withColumn("_word", word_index)

    bloom_filter_df = (
        with_hash_columns(other_keys.filter(is_covered))
        .groupBy("_word")
        .agg(F.bit_or(key_bits).alias("_set"))
    )
    probed_df = with_hash_columns(keys).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    return probed_df.filter(
        ~is_covered | (key_bits.bitwiseAND(F.col("_set")) == key_bits)
    ).select(*keys.columns)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames with the same schema are equal as multisets, without shuffling their rows.

    Compares row counts and sums of 64-bit row hashes, so the chance of missing a difference is 1 in 2 ** 64.
    """

    def compute_checksum(rows: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so null flags are needed to distinguish (null, 1) from (1, null).
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in rows.columns)
        return rows.selectExpr(
            "count(*)", f"sum(CAST(xxhash64({hash_inputs}) AS decimal(28,0)))"
        )

    left_checksum, right_checksum = (
        compute_checksum(left).union(compute_checksum(right)).collect()
    )
    return left_checksum == right_checksum
