"""Mixing sources to target weights, exactly to the word, with native expressions only.

Each source gets a budget of words. It is taken whole as often as it fits, and the rest is cut from its documents in
hash-random order. That order is never sorted in one place: the keys are evenly spread, so equal ranges of them share
out even the largest source. A document's place is the sum of the ranges before its own and a running sum within it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.llm.rows import doc_id, sampling_key, tie_breaker
from wardloom.llm.text import WORD
from wardloom.operators.joins import lookup
from wardloom.operators.numbering import number_rows
from wardloom.session import shuffle_partitions
from wardloom.sources.scratch import materialize

# Weights by source name, with 0 for the others; or a cycle of weights for the sources by code point, null last.
Weights = Mapping[str | None, float] | Sequence[float]
_RANGES_PER_PARTITION = 8
# A row gives its whole ``epochs``, and of one more as much as the budget has to ``spare`` when the row's turn comes.
_WORDS_TAKEN_EXPR = "epochs * size + greatest(least(spare, size), 0)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """For each row: ``doc_id``, ``source``, its ``size`` in words, ``source_size``, ``target`` and the words ``taken``.

    The sources divide ``share`` times all words by weight. No ``target`` exceeds ``max_epochs`` times its source's
    size; the excess goes to the others by weight. A source's ``taken`` adds up to its target, rounded to a word.

    Null and empty texts have size 0 and give nothing. Null is a source like any other. Rows with null or repeated
    ids each count. No rows give no rows. The result depends on ``seed``, but not on how the rows are partitioned.
    """
    rows = materialize(_add_sampling_keys(docs, seed, F.struct(doc_id(), "source")))
    return _allocate_word_budgets(rows, weights, share, max_epochs).select(
        "row.*", "size", "source_size", "target", "taken"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """The mix that ``plan_mix`` describes: each row once per ``epoch``, from 0, that takes it, with its ``n_words``.

    The one row of a source in which its budget ends has its text cut after the last word taken. Other values are
    unchanged, except that columns already named ``epoch`` or ``n_words`` are replaced. The texts stay where they are:
    only the key at which each source's budget ends is sent back to them.
    """
    rows = _add_sampling_keys(docs, seed, F.struct("*"))
    by_key = materialize(
        rows.groupBy("source_key", "key").agg(
            F.sum("size").alias("size"), F.lit(0).alias("tie")
        )
    )
    ends = _allocate_word_budgets(by_key, weights, share, max_epochs).filter(
        "spare BETWEEN 0 AND size - 1"
    )
    ends = materialize(
        ends.selectExpr("source_key", "epochs", "key AS last_key", "spare")
    )
    placed = lookup(rows, {"source_key": ends})
    in_turn = (
        Window.partitionBy("source_key")
        .orderBy("tie")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spare = F.col("spare") - F.zeroifnull(F.sum("size").over(in_turn))
    tied = placed.filter("key = last_key").withColumn("spare", spare)
    others = placed.filter("key <> last_key").withColumn(
        "spare", F.expr("IF(key < last_key, size, 0)")
    )
    epoch = F.expr("explode(IF(taken > 0, sequence(0, (taken - 1) DIV size), NULL))")
    copies = (
        others.union(tied)
        .withColumn("taken", F.expr(_WORDS_TAKEN_EXPR))
        .withColumn("epoch", epoch)
    )
    n_words = F.expr("least(size, taken - epoch * size)")
    # Possessive repeats need no stack, however many words they take.
    first_words = F.regexp_substr(
        "row.text", F.format_string(r"^(?:\s*+\S++){%d}+", n_words)
    )
    text = F.when(n_words < F.col("size"), first_words).otherwise(F.col("row.text"))
    row = (
        F.col("row")
        .withField("text", text)
        .withField("epoch", F.col("epoch"))
        .withField("n_words", n_words)
    )
    return copies.select(row.alias("row")).select("row.*")


def _add_sampling_keys(docs: DataFrame, seed: int, row: Column) -> DataFrame:
    return docs.select(
        row.alias("row"),
        _source_key(F.col("source")).alias("source_key"),
        F.zeroifnull(F.regexp_count("text", F.lit(WORD))).cast("long").alias("size"),
        sampling_key(seed).alias("key"),
        tie_breaker(docs).alias("tie"),
    )


def _source_key(source: Column) -> Column:
    """A stand-in for the source that is never null, so that it joins, and sorts by code point with null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _allocate_word_budgets(
    rows: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Add ``source_size``, ``target``, ``epochs``, ``spare`` and ``taken`` to keyed rows."""
    if (
        min(
            share,
            max_epochs,
            *(weights.values() if isinstance(weights, Mapping) else weights),
        )
        < 0
        or not weights
    ):
        raise ValueError(
            "weights must be given, and neither they, share nor max_epochs may be negative"
        )
    range_bits = (
        _RANGES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    ).bit_length()
    rows = rows.withColumn("range", F.shiftright("key", 64 - range_bits))
    ranges = materialize(
        rows.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    )
    sources = _with_weights(
        ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size")),
        weights,
    )

    earlier_ranges = (
        Window.partitionBy("source_key")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges = ranges.withColumn(
        "range_start", F.zeroifnull(F.sum("range_size").over(earlier_ranges))
    )
    ranges = ranges.join(_with_targets(sources, share, max_epochs), "source_key")

    in_range = Window.partitionBy("source_key", "range").orderBy("key", "tie")
    start = F.col("range_start") + F.zeroifnull(
        F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, -1))
    )
    budget = F.round("target").cast("long")
    whole = F.greatest("source_size", F.lit(1))
    shares = {
        "epochs": F.call_function("div", budget, whole),
        "spare": budget % whole - start,
    }
    return (
        rows.join(ranges, ["source_key", "range"])
        .withColumns(shares)
        .withColumn("taken", F.expr(_WORDS_TAKEN_EXPR))
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        names = (_source_key(F.lit(name)) for name in weights)
        values = map(float, weights.values())
        by_name = F.map_from_arrays(F.array(*names), F.lit(list(values)))
        return materialize(
            sources.withColumn(
                "weight", F.zeroifnull(F.try_element_at(by_name, "source_key"))
            )
        )
    turn = ((F.col("rank") - 1) % len(weights)).cast("int")
    return number_rows(sources, "rank", ["source_key"]).withColumn(
        "weight", F.lit(list(map(float, weights)))[turn]
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not yet full take what the full ones cannot."""
    limit = max_epochs * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_full = weight * level >= limit
        spare = share * F.sum("source_size") - F.sum(
            F.when(is_full, limit).otherwise(0)
        )
        (needed,) = sources.agg(
            F.try_divide(spare, F.sum(F.when(~is_full, weight)))
        ).first()
        if needed is None or needed <= level:
            return sources.withColumn("target", F.least(weight * level, limit))
        level = needed
