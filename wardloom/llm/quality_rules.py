"""Filter low-quality documents using heuristic rules and isolation forests over text statistics.

Two base rules reject texts that are too short or too repetitive. The rest get anomaly scores based on how few random
splits isolate their statistics from the corpus. Outliers are not necessarily low quality, so each feature family has
its own forest, and labelled rows calibrate its rejection threshold, which may end up rejecting nothing.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm.arrays import hash_ngrams
from wardloom.llm.rows import doc_id, sampling_key, sample_bottom_k
from wardloom.llm.text import WHITESPACE, Words, map_texts, split_words, to_utf8_buffer
from wardloom.llm.trees import TreeEnsemble, find_best_threshold, fit_isolation_forest
from wardloom.operators.joins import lookup
from wardloom.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# Scores are rounded to this many decimals to bound the size of the histograms used for threshold calibration.
_SCORE_DECIMALS = 3

# The bytes that each character statistic counts. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte not in WHITESPACE and byte >> 6 != 2
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")
# Ratio features for each forest, as (numerator, denominator) pairs of statistics.
FEATURE_FAMILIES = {
    "symbols": (
        ("n_symbols", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_punctuation", "word_chars"),
    ),
    "words": (
        ("word_chars", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_digits", "word_chars"),
    ),
    "repeats": (
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
        ("n_lines", "n_words"),
    ),
}


def rule_statistics(text: Column | str = "text") -> Column:
    """Return a struct of the full text's ``STATISTICS`` (all 0 for null or empty text) and ``base_failed``.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by trigrams that occur more than once, including the first occurrence. A text fails the base
    rules if it has fewer than ``MIN_WORDS`` words or repeated trigrams cover more than ``MAX_REPEAT_PERCENT`` of them.
    """
    return map_texts(
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS) + ", base_failed boolean",
        text,
    )


@dataclass(frozen=True)
class QualityRules:
    """An isolation forest and a maximum allowed anomaly score for each of the ``FEATURE_FAMILIES``."""

    forests: Mapping[str, TreeEnsemble]
    thresholds: Mapping[str, float]

    def verdict(self, statistics: Column) -> Column:
        """Return a struct of ``kept`` and per-family ``anomaly_`` scores (near 0.5 for inliers, 1 for outliers)."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return self._judge(batch)

        score_fields = ", ".join(f"anomaly_{family} double" for family in self.forests)
        return F.arrow_udf(score_batch, f"kept boolean, {score_fields}")(statistics)

    def keeps(self, text: Column | str = "text") -> Column:
        """Return a boolean column that is true when a text passes the base rules and every anomaly threshold."""
        return map_texts(
            lambda texts: self._judge(_compute_statistics(texts)).field("kept"),
            "boolean",
            text,
        )

    def _judge(self, statistics: pa.StructArray) -> pa.StructArray:
        columns = {
            "kept": ~statistics.field("base_failed").to_numpy(zero_copy_only=False)
        }
        for family, forest in self.forests.items():
            scores = np.round(
                2 ** -forest.total(_compute_ratios(statistics, family)), _SCORE_DECIMALS
            )
            columns[f"anomaly_{family}"] = scores
            columns["kept"] &= scores <= self.thresholds.get(family, 1)
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def compute_document_statistics(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return a materialized table of each row's ``doc_id``, ``statistics`` and random sampling key (``draw``)."""
    return materialize(
        docs.select(
            doc_id(),
            rule_statistics().alias("statistics"),
            sampling_key(seed).alias("draw"),
        )
    )


def fit_quality_rules(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    trees: int = 100,
    subsample: int = 128,
    false_rejection_cost: float = 2.0,
    seed: int = 0,
) -> QualityRules:
    """Fit isolation forests on the rows that pass the base rules, and calibrate thresholds on all labelled ones.

    ``doc_stats`` is the output of ``compute_document_statistics``. Each tree trains on ``subsample`` rows from a
    uniform corpus-wide sample of ``trees * subsample`` rows. ``labels`` has ``doc_id`` and ``quality`` (0 for bad).
    Each threshold maximizes the number of bad rows rejected minus ``false_rejection_cost`` per good row rejected.
    Labels containing a null are ignored, and the highest label per document is used. Without bad examples, the
    forests reject nothing.
    """
    passing_stats = doc_stats.filter("NOT statistics.base_failed")
    sample_table = sample_bottom_k(
        passing_stats.select("draw", "statistics"), trees * subsample
    ).toArrow()
    sample = sample_table["statistics"].combine_chunks()
    rng = np.random.default_rng(seed)
    forests = {
        family: fit_isolation_forest(
            _compute_ratios(sample, family), trees, subsample, rng
        )
        for family in FEATURE_FAMILIES
    }

    valid_labels = labels.select(doc_id(), F.col("quality").cast("double")).dropna()
    gain = F.when(F.max("quality") > 0, -false_rejection_cost).otherwise(1.0)
    labelled = lookup(
        passing_stats,
        {"doc_id": valid_labels.groupBy("doc_id").agg(gain.alias("gain"))},
    )
    prediction = QualityRules(forests, {}).verdict(F.col("statistics"))
    scored = labelled.select(
        "gain",
        *(prediction[f"anomaly_{family}"].alias(family) for family in FEATURE_FAMILIES),
    )
    scores = scored.unpivot("gain", list(FEATURE_FAMILIES), "family", "score")
    histogram = (
        scores.groupBy("family", "score").agg(F.sum("gain").alias("gain")).collect()
    )

    def calibrate_threshold(family: str) -> float:
        bins = np.array(
            [(row.score, row.gain) for row in histogram if row.family == family]
        ).reshape(-1, 2)
        return find_best_threshold(*bins.T)

    return QualityRules(
        forests, {family: calibrate_threshold(family) for family in FEATURE_FAMILIES}
    )


def evaluate_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``STATISTICS``, ``base_failed``, ``kept`` and per-family ``anomaly_`` scores.

    ``labels`` and ``options`` are passed to ``fit_quality_rules``. Null and empty texts fail the base rules. Rows
    with a null id are scored but match no label. Duplicate rows get identical results, and empty input produces
    empty output.
    """
    doc_stats = compute_document_statistics(docs)
    prediction = fit_quality_rules(doc_stats, labels, **options).verdict(
        F.col("statistics")
    )
    return doc_stats.withColumn("verdict", prediction).select(
        "doc_id", "statistics.*", "verdict.*"
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Statistics are recomputed to avoid shuffling text."""
    return docs.filter(
        fit_quality_rules(compute_document_statistics(docs), labels, **options).keeps()
    )


def _compute_ratios(statistics: pa.StructArray, family: str) -> np.ndarray:
    counts = {
        name: statistics.field(name).to_numpy()
        for pair in FEATURE_FAMILIES[family]
        for name in pair
    }
    return np.column_stack(
        [
            counts[numer] / np.maximum(counts[denom], 1)
            for numer, denom in FEATURE_FAMILIES[family]
        ]
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    data, offsets = to_utf8_buffer(texts)
    byte_counts, n_lines, n_dup_lines = [], [], []
    for text in (data[start:end] for start, end in pairwise(offsets.tolist())):
        byte_counts.append(np.bincount(np.frombuffer(text, np.uint8), minlength=256))
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_lines.append(len(lines))
        n_dup_lines.append(len(lines) - len(set(lines)))
    byte_counts = np.array(byte_counts)
    char_counts = [
        byte_counts[:, list(byte_values)].sum(axis=1)
        for byte_values in _COUNTED_BYTES.values()
    ]
    n_words = words.counts()
    n_repeat_words = _count_repeated_words(words)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    columns = [n_words, *char_counts, n_lines, n_dup_lines, n_repeat_words, base_failed]
    return pa.StructArray.from_arrays(columns, [*STATISTICS, "base_failed"])


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    doc_indices = words.owners()
    window_hashes = hash_ngrams(words.hashes(), REPEAT_WINDOW)[starts] + doc_indices[
        starts
    ].view(np.uint64)
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words.counts()))
