"""Collocation mining: find phrases whose words mostly co-occur, such as names and fixed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.llm.phrase_counts import MemoryLimits, count_phrases
from wardloom.operators.joins import lookup
from wardloom.session import shuffle_partitions
from wardloom.sources.scratch import materialize

# The score of a phrase whose subphrases occur only within that phrase.
MAX_SCORE = 1_000_000
_MERGE_FAN_IN = 64


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 10,
    absorbing_percent: int = 50,
    top: int = 2000,
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Return the ``top`` bigrams and trigrams per ``lang`` by ``rank``, using counts from ``count_phrases``.

    A candidate has frequency ``a`` of at least ``min_count`` among the language's ``n`` words. Each split into left
    and right subphrases with frequencies ``l`` and ``r`` scores exactly ``floor(1000000 * a * a / (l * r))``. The
    candidate's ``score`` is the minimum over its splits, with ties going to the earliest split. A candidate is dropped
    if a longer candidate containing it has at least ``absorbing_percent`` percent of its frequency. Ranking ties are
    broken by ``a`` descending, then by ``phrase`` in byte order.

    A null language is treated as ``und``. Null and empty texts contribute nothing, long texts are not truncated, and
    duplicate rows are each counted. Only ``text`` and ``lang`` are read. Empty input returns an empty result.
    """
    # A subphrase is at least as frequent as its phrase, so counts below min_count can be pruned safely.
    counts = materialize(count_phrases(docs, min_count=min_count, limits=limits))
    splits = (
        counts.filter("n_words > 1")
        .selectExpr("*", "explode(sequence(1, n_words - 1)) AS k")
        .selectExpr(
            "lang",
            "phrase",
            "count AS a",
            "k",
            "substring_index(phrase, ' ', k) AS head",
            "substring_index(phrase, ' ', k - n_words) AS tail",
        )
    )
    subphrase_counts = counts.filter("n_words IN (1, 2)")
    split_counts = lookup(
        splits,
        {
            ("lang", "head"): subphrase_counts.selectExpr(
                "lang", "phrase AS head", "count AS l"
            ),
            ("lang", "tail"): subphrase_counts.selectExpr(
                "lang", "phrase AS tail", "count AS r"
            ),
        },
    )
    split_scores = split_counts.select(
        "lang",
        "phrase",
        "a",
        F.struct(exact_score().alias("score"), "k", "l", "r").alias("cut"),
    )
    nested_bigrams = splits.selectExpr(
        "lang", "explode(array(head, tail)) AS phrase", "a AS longer"
    ).filter("phrase LIKE '% %'")
    scored = (
        split_scores.unionByName(nested_bigrams, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(
            F.max("a").alias("a"),
            F.min("cut").alias("cut"),
            F.max("longer").alias("longer"),
        )
        .filter(
            F.isnull("longer")
            | (100 * F.col("longer") < absorbing_percent * F.col("a"))
        )
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    word_totals = counts.filter("n_words = 0").selectExpr("lang", "count AS n")
    return (
        _rank_top_phrases(scored, top)
        .join(word_totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def exact_score() -> Column:
    """Compute the score from ``a``, ``l`` and ``r`` with 38-digit decimals, enough for counts below 10 ** 16."""
    return F.expr(
        f"(CAST(a AS decimal(19)) * a * {MAX_SCORE}) DIV (CAST(l AS decimal(19)) * r)"
    )


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank the ``top`` phrases per language by tree-merging hash buckets, so no task sorts an entire language."""
    sort_order = (F.desc("score"), F.desc("a"), "phrase")
    n_buckets = shuffle_partitions(scored.sparkSession)
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        ).orderBy(*sort_order)
        scored = scored.withColumn(
            "rank", F.row_number().over(window).cast("long")
        ).filter(F.col("rank") <= top)
        if n_buckets == 1:
            return scored
        n_buckets = -(-n_buckets // _MERGE_FAN_IN)
