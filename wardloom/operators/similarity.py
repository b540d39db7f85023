"""An exact edit-distance self-join that avoids comparing all pairs within a block.

Two filters generate candidate pairs, both without false negatives:

- Segment signatures: split a text into ``k + 1`` segments; ``k`` edits leave one intact, near its original position
  (Li, Deng, Wang and Feng, "Pass-Join", 2011). This needs few signatures per text, but a common surname produces a
  hot signature.
- Deletion signatures: texts within ``k`` edits become equal after deleting up to ``k`` characters from each (Bocek,
  Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). This needs many signatures, but only near
  matches share one.

Segment signatures are used wherever they are selective. Texts that match a hot one fall back to deletion signatures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.operators.joins import lookup
from wardloom.operators.sizes import materialize_if_large
from wardloom.session import shuffle_partitions
from wardloom.sources.scratch import materialize

# Rows with identical text are paired in tiles of about this many rows per side.
_TILE_ROWS = 1000


def find_similar_pairs(
    rows: DataFrame, max_edits: int, *, crowded_above: int = 64
) -> DataFrame:
    """Find all pairs of ``rows`` (``id``, ``block``, ``text``) in the same block with texts within ``max_edits``.

    Returns ``id_a``, ``id_b`` and their Levenshtein ``distance``, with ``id_a < id_b``. An edit inserts, deletes or
    replaces a code point. ``crowded_above`` is the frequency above which a segment signature is hot; it only
    selects the candidate filter and does not affect the result.
    """
    agg_exprs = F.min("id").alias("text_id"), F.count("*").alias("copies")
    texts_df = materialize(rows.dropna().groupBy("block", "text").agg(*agg_exprs))
    text_lookups = {
        f"text_id_{side}": texts_df.toDF(
            *(f"{name}_{side}" for name in texts_df.columns)
        )
        for side in "ab"
    }
    fuzzy_matches_df = (
        lookup(
            materialize_if_large(
                _generate_candidate_pairs(texts_df, max_edits, crowded_above)
            ),
            text_lookups,
        )
        .filter("block_a = block_b")
        .selectExpr(
            "text_id_a",
            "text_id_b",
            f"levenshtein(text_a, text_b, {max_edits}) AS distance",
        )
        .filter(
            "distance > 0"
        )  # levenshtein returns -1 when the distance exceeds max_edits
    )
    exact_matches_df = texts_df.filter("copies > 1").selectExpr(
        "text_id", "text_id", "0"
    )
    tile_expr = f"pmod(hash(id), ceil(copies / {_TILE_ROWS})) AS tile"
    members_df = lookup(rows, {("block", "text"): texts_df}).selectExpr(
        "text_id", tile_expr, "id"
    )
    return _expand_to_row_pairs(fuzzy_matches_df.union(exact_matches_df), members_df)


def _generate_candidate_pairs(
    texts_df: DataFrame, max_edits: int, crowded_above: int
) -> DataFrame:
    """Generate distinct candidate pairs with ``text_id_a < text_id_b``, including every pair within ``max_edits``."""
    segments = range(max_edits + 1)
    index_df = _segment_signatures(
        texts_df, max_edits, [(0, segment, 0) for segment in segments]
    )
    # Each text probes for texts up to max_edits shorter. A match has an intact segment with no more edits before it
    # than segments before it, and likewise after it, which bounds that segment's shift.
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    probe_df = _segment_signatures(texts_df, max_edits, probe_specs)

    hot_signatures_df = materialize(
        index_df.groupBy("signature").count().filter(F.col("count") > crowded_above)
    )
    if not hot_signatures_df.isEmpty():
        fallback_ids_df = (
            lookup(probe_df, {"signature": hot_signatures_df}, "left_semi")
            .select("text_id")
            .distinct()
        )
        variants_df = deletion_signatures(
            texts_df.join(fallback_ids_df, "text_id", "left_semi"), max_edits
        )
        pairs_df = _join_on_signature(
            lookup(probe_df, {"signature": hot_signatures_df}, "left_anti"),
            lookup(index_df, {"signature": hot_signatures_df}, "left_anti"),
        ).union(_generate_pairs_by_signature(variants_df))
    else:
        pairs_df = _join_on_signature(probe_df, index_df)
    return (
        pairs_df.filter("x <> y")
        .selectExpr("least(x, y) AS text_id_a", "greatest(x, y) AS text_id_b")
        .distinct()
    )


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    # Prevent a broadcast: signatures far outnumber the source rows that Spark bases its size estimate on.
    right = right.withColumnRenamed("text_id", "y").hint("merge")
    return (
        left.withColumnRenamed("text_id", "x").join(right, "signature").select("x", "y")
    )


def _segment_signatures(
    texts_df: DataFrame, max_edits: int, segment_specs: list[tuple[int, int, int]]
) -> DataFrame:
    """Hash one substring of each text per ``(length_diff, segment, shift)`` spec.

    The segment's bounds are computed for a text ``length_diff`` characters shorter, then offset by ``shift``.
    """
    stack_args = ", ".join(str(value) for spec in segment_specs for value in spec)
    start, end = (
        f"size * {boundary} DIV {max_edits + 1}"
        for boundary in ("segment", "(segment + 1)")
    )
    return (
        texts_df.selectExpr(
            "*",
            f"stack({len(segment_specs)}, {stack_args}) AS (shorter, segment, shift)",
        )
        .selectExpr("*", "char_length(text) - shorter AS size")
        .selectExpr(
            "text_id",
            f"xxhash64(block, size, segment, substr(text, {start} + shift + 1, {end} - {start}))",
        )
        .toDF("text_id", "signature")
    )


def deletion_signatures(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct (block, variant) hashes per ``text_id``, for all variants with up to ``max_edits`` deletions."""
    variants_df = texts_df.repartition(
        shuffle_partitions(texts_df.sparkSession), "text_id"
    ).withColumn("at", F.lit(1))
    for _ in range(max_edits):
        # Delete from left to right so each set of deletions is generated once. Deleting past the end is a no-op.
        variants_df = variants_df.withColumn(
            "at", F.explode(F.sequence("at", F.char_length("text") + 1))
        )
        variants_df = variants_df.withColumn(
            "text", F.overlay("text", F.lit(""), "at", 1)
        )
    return variants_df.select(
        "text_id", F.xxhash64("block", "text").alias("signature")
    ).distinct()


def _generate_pairs_by_signature(signatures_df: DataFrame) -> DataFrame:
    """Pair texts that share a signature. Most signatures occur once and are dropped; hot ones are tiled."""
    signatures_df = materialize_if_large(signatures_df)
    shared_signatures_df = materialize(
        signatures_df.groupBy("signature").count().filter("count > 1")
    )
    tile_expr = f"pmod(hash(text_id), ceil(count / {_TILE_ROWS}))"
    members_df = lookup(signatures_df, {"signature": shared_signatures_df}).selectExpr(
        "signature", tile_expr, "text_id"
    )
    self_pairs_df = shared_signatures_df.selectExpr(
        "signature AS text_id_a", "signature AS text_id_b", "0 AS distance"
    )
    return _expand_to_row_pairs(
        self_pairs_df, members_df.toDF("text_id", "tile", "id")
    ).drop("distance")


def _expand_to_row_pairs(text_pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Expand text pairs into row pairs by tile, so that heavily duplicated texts are spread across tasks."""
    tiles_df = materialize_if_large(
        members_df.groupBy("text_id", "tile").agg(F.collect_list("id").alias("ids"))
    )
    tile_lookups = {
        f"text_id_{side}": tiles_df.toDF(
            f"text_id_{side}", f"tile_{side}", f"ids_{side}"
        )
        for side in "ab"
    }
    return (
        lookup(materialize_if_large(text_pairs_df), tile_lookups)
        .repartition(
            shuffle_partitions(members_df.sparkSession),
            *tile_lookups,
            "tile_a",
            "tile_b",
        )
        .selectExpr("distance", "ids_b", "explode(ids_a) AS a")
        .selectExpr("distance", "a", "explode(ids_b) AS b")
        .filter("distance > 0 OR a < b")
        .selectExpr("least(a, b) AS id_a", "greatest(a, b) AS id_b", "distance")
    )
