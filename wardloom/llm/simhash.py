"""Cluster near-duplicate documents using a self-join over a binary trie of SimHash fingerprints.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their paths, and prunes a pair once
it exceeds the threshold. Fingerprints within distance d match exactly in one of d + 1 blocks, so there is one trie
per rotation that puts a block first, and that block only needs an exact match. Spark keeps splitting node pairs that
hold too many fingerprints for one task; tasks traverse the remaining levels locally. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from wardloom.llm.rows import MAX_BROADCAST_ROWS, doc_id, tie_breaker
from wardloom.llm.text import map_texts, split_words
from wardloom.operators.graphs import connected_components
from wardloom.operators.joins import JoinType, lookup
from wardloom.sources.scratch import materialize

SHINGLE_SEED = 42
# Number of fingerprints, and of node pairs, that a task processes at a time.
ROWS_PER_TASK = 50_000
# Number of trie levels Spark descends each time it splits an oversized node pair.
_SPLIT_BITS = 4
# Key of a node pair: its trie, its depth, the smaller of the two paths, and the XOR of the two paths.
_NODE_PAIR_COLUMNS = ("rotation", "depth", "lower_path", "flips")


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and space-joined, including duplicates; a
    shorter text forms a single shingle. A bit is set if it is set in the XXH64 hash of more than half the shingles, so
    a text with no words has fingerprint 0.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long", text
    )


def near_duplicate_groups(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ID in its connected component).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are linked as usual. Rows with a null ID still connect other rows, and ``component_id`` is null
    only if every ID in the component is null. Duplicate rows are preserved, and empty input produces empty output.
    """
    fingerprints_df = materialize(
        docs_df.select(doc_id(), simhash("text", shingle_words).alias("fingerprint"))
    )
    min_ids_df = _min_per_component(fingerprints_df, "doc_id", max_distance, task_rows)
    return lookup(fingerprints_df, {"fingerprint": min_ids_df}).selectExpr(
        "doc_id", "fingerprint", "lowest AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Keep exactly one unmodified row, the one with the lowest ID, from each ``near_duplicate_groups`` component.

    Null IDs sort last, ties are broken by a row hash, and exact duplicates are reduced to one row. Text is shuffled
    only if the list of rows to drop is too large to broadcast, and then only once.
    """
    key_fields = {
        "lacks_id": F.isnull("doc_id"),
        "id": F.zeroifnull(doc_id()),
        "digest": F.xxhash64("text"),
    }
    row_key = F.struct(
        *(field.alias(name) for name, field in key_fields.items())
    ).alias("identity")
    fingerprints_df = materialize(
        docs_df.select(row_key, simhash("text", shingle_words).alias("fingerprint"))
    )
    min_keys_df = _min_per_component(
        fingerprints_df, "identity", max_distance, task_rows
    ).filter("own = lowest")
    duplicate_keys_df = materialize(
        fingerprints_df.selectExpr("identity", "1 AS copies", "false AS survives")
        .union(min_keys_df.selectExpr("lowest", "0", "true"))
        .groupBy("identity")
        .agg(F.sum("copies").alias("copies"), F.bool_or("survives").alias("survives"))
        .filter("copies > 1 OR NOT survives")
    )
    keyed_df = docs_df.select(
        F.struct("*").alias("row"), row_key, tie_breaker(docs_df).alias("tie")
    )

    def filter_by_keys(keys_df: DataFrame, how: JoinType) -> DataFrame:
        if keys_df.count() <= MAX_BROADCAST_ROWS:
            return keyed_df.join(F.broadcast(keys_df), "identity", how)
        return lookup(keyed_df, {"identity": keys_df}, how, skewed_like=fingerprints_df)

    result_df = filter_by_keys(duplicate_keys_df, "left_anti").select("row")
    tied_keys_df = duplicate_keys_df.filter("survives")
    if not tied_keys_df.isEmpty():
        deduped_df = (
            filter_by_keys(tied_keys_df, "left_semi")
            .groupBy("identity")
            .agg(F.min_by("row", "tie"))
        )
        result_df = result_df.union(deduped_df.drop("identity"))
    return result_df.select("row.*")


def _min_per_component(
    fingerprints_df: DataFrame, value_col: str, max_distance: int, task_rows: int
) -> DataFrame:
    """Return each fingerprint's minimum ``value_col`` over its rows (``own``) and over its component (``lowest``)."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(value_col).alias("own"))
    )
    components_df = connected_components(
        link_fingerprints(distinct_df.select("fingerprint"), max_distance, task_rows)
    )
    linked_df = materialize(
        components_df.selectExpr("node AS fingerprint", "component").join(
            distinct_df, "fingerprint"
        )
    )
    minima_df = lookup(
        linked_df,
        {"component": linked_df.groupBy("component").agg(F.min("own").alias("lowest"))},
    )
    return distinct_df.join(
        minima_df.select("fingerprint", "lowest"), "fingerprint", "left"
    ).withColumn("lowest", F.coalesce("lowest", "own"))


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints that yield the same components as all matching pairs.

    Each task emits a spanning forest of the matches it finds, which avoids emitting every pair in a dense cluster of
    near-duplicates.
    """
    if not 0 <= max_distance < 64 or task_rows < 2:
        raise ValueError("max_distance must be from 0 to 63, and task_rows at least 2")
    depth, fingerprint = 64 // (max_distance + 1), F.col("fingerprint")
    rotations = (
        F.shiftleft(fingerprint, shift).bitwiseOR(
            F.shiftrightunsigned(fingerprint, 64 - shift)
        )
        for shift in range(0, depth * (max_distance + 1), depth)
    )
    members_df = distinct_df.select(
        fingerprint, F.posexplode(F.array(*rotations)).alias("rotation", "key")
    )
    members_df = _assign_node_pairs(members_df, depth, F.lit(0).cast("long"))
    finalized_dfs = []
    while not (oversized_df := _find_oversized_pairs(members_df, task_rows)).isEmpty():
        flagged_df = materialize(
            lookup(members_df, {_NODE_PAIR_COLUMNS: oversized_df}, "left")
        )
        finalized_dfs.append(flagged_df.filter("has_both IS NULL").drop("has_both"))
        step = min(_SPLIT_BITS, 64 - depth)
        depth += step
        xor_mask = F.explode(
            F.sequence(
                F.shiftleft("flips", step), F.shiftleft("flips", step) + (2**step - 1)
            )
        )
        children_df = _assign_node_pairs(flagged_df.filter("has_both"), depth, xor_mask)
        members_df = children_df.filter(F.bit_count("flips") <= max_distance)

    pairs_df = reduce(DataFrame.unionByName, finalized_dfs, members_df)
    n_groups = max(
        pairs_df.count() // task_rows + 1,
        distinct_df.sparkSession.sparkContext.defaultParallelism,
    )
    grouped = pairs_df.withColumn(
        "group", F.pmod(F.xxhash64(*_NODE_PAIR_COLUMNS), F.lit(n_groups))
    ).groupBy("group")
    return grouped.applyInArrow(
        lambda table: _build_spanning_forest(table, max_distance, task_rows),
        "a long, b long",
    )


def _assign_node_pairs(
    members_df: DataFrame, depth: int, xor_mask: Column
) -> DataFrame:
    """Assign each fingerprint to the pair of its node at ``depth`` and the node whose path differs by ``xor_mask``."""
    path = F.shiftrightunsigned("key", 64 - depth)
    lower_path = F.least(path, path.bitwiseXOR(F.col("flips")))
    return members_df.select(
        "fingerprint", "rotation", "key", xor_mask.alias("flips")
    ).withColumns(
        {
            "depth": F.lit(depth),
            "lower_path": lower_path,
            "in_upper": path != lower_path,
        }
    )


def _find_oversized_pairs(members_df: DataFrame, task_rows: int) -> DataFrame:
    """Return node pairs with more than ``task_rows`` rows. ``has_both`` is false if either node is empty."""
    has_both = F.expr("flips = 0 OR min(in_upper) <> max(in_upper) AS has_both")
    sizes_df = members_df.groupBy(*_NODE_PAIR_COLUMNS).agg(
        F.count("*").alias("size"), has_both
    )
    return sizes_df.filter(F.col("size") > task_rows).drop("size")


def _build_spanning_forest(
    table: pa.Table, max_distance: int, batch_size: int
) -> pa.Table:
    table = table.sort_by(
        [(name, "ascending") for name in (*_NODE_PAIR_COLUMNS, "key")]
    )
    pair_columns = [table[name].to_numpy() for name in _NODE_PAIR_COLUMNS]
    offsets = run_offsets(*pair_columns)
    starts, ends = offsets[:-1], offsets[1:]
    lower_ends = ends - np.diff(sizes_to_offsets(table["in_upper"].to_numpy())[offsets])
    upper_starts = np.where(table["flips"].to_numpy()[starts] == 0, starts, lower_ends)
    root_pairs = np.array(
        [starts, lower_ends, upper_starts, ends, np.zeros_like(starts)]
    )

    parents = np.arange(len(table))
    for left, right in _find_close_leaf_pairs(
        table["key"].to_numpy(), root_pairs, max_distance, batch_size
    ):
        _union_sets(parents, left, right)
    non_roots = np.flatnonzero(parents != np.arange(len(table)))
    fingerprints = table["fingerprint"].to_numpy()
    return pa.table(
        {"a": fingerprints[non_roots], "b": fingerprints[parents[non_roots]]}
    )


def _find_close_leaf_pairs(
    keys: np.ndarray, root_pairs: np.ndarray, max_distance: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the leaf pairs under ``root_pairs`` whose paths are within Hamming distance ``max_distance``.

    A node is a range of the sorted keys, and its children split that range on the next bit. Each node pair is an
    array column of five values: the start and end of both ranges, and the accumulated distance.
    """
    bit_prefix_sums = [sizes_to_offsets((keys >> bit) & 1) for bit in range(64)]
    stack = [(63, root_pairs)]
    while stack:
        bit, pairs = stack.pop()
        a, a_end, b, b_end, distance = pairs
        # Prune empty nodes, pairs over the distance threshold, symmetric duplicates and single-key self-pairs.
        is_candidate = (
            (a < a_end)
            & (b < b_end)
            & (distance <= max_distance)
            & (a <= b)
            & (b_end - a > 1)
        )
        a, a_end, b, b_end, distance = pairs[:, is_candidate]
        if bit < 0:
            yield a, b
            continue
        cum_ones = bit_prefix_sums[bit]
        a_mid = a_end - cum_ones[a_end] + cum_ones[a]
        b_mid = b_end - cum_ones[b_end] + cum_ones[b]
        matching = [a, a_mid, b, b_mid, distance], [
            a_mid,
            a_end,
            b_mid,
            b_end,
            distance,
        ]
        differing = [a, a_mid, b_mid, b_end, distance + 1], [
            a_mid,
            a_end,
            b,
            b_mid,
            distance + 1,
        ]
        children = np.hstack([*matching, *differing])
        stack += [
            (bit - 1, children[:, i : i + batch_size])
            for i in range(0, children.shape[1], batch_size)
        ]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, pointing every entry of ``parents`` at the smallest member of its set."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts)
    buffer, space_offsets = words.spaced()
    buffer, n_words = buffer.lower(), words.counts()
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    hash_fn = xxhash.xxh64_intdigest
    bounds = zip(memoryview(space_offsets[starts] + 1), memoryview(space_offsets[ends]))
    hashes = np.fromiter(
        (hash_fn(buffer[start:end], SHINGLE_SEED) for start, end in bounds),
        "<u8",
        len(starts),
    )

    # Build a per-text histogram of each hash byte and derive the bit counts from it. This takes 8 passes instead of 64.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
