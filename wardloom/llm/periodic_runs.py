"""Detect and collapse periodic repetitions, as found in degenerate generated or scraped text.

A run is a maximal span in which words ``period`` positions apart are identical. By the runs theorem (Bannai et al.,
2017), every run contains a root, one period long, that is the longest Lyndon word at its position under either the
word ordering or its reverse. This leaves two candidates per position. Each is extended to the right using the
document's suffix tree and to the left using that of the reversed document, so periods of any length are found in
near-linear time. Words are compared exactly, never by hash.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm.rows import doc_id
from wardloom.llm.suffix_trees import TERMINATOR, SuffixForest
from wardloom.llm.text import iter_chunks, map_texts, split_words

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed_text: string>"
# Build suffix trees for this much text at a time, so that their arrays stay in the CPU cache.
_FOREST_BYTES = 128 * 1024


def find_periodic_runs(
    docs: DataFrame, *, min_words: int = 24, min_periods: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs``, ``top_run`` and ``collapsed_text``.

    A run has a 0-based ``start`` word index, a ``length`` and its smallest ``period``. Only runs with at least
    ``min_words`` words and ``min_periods`` full periods are reported. Runs can overlap and nest, and are sorted by
    start, then period. The top run has the highest length-to-period ratio (compared exactly, first on ties), and is
    null if there are no runs. The collapsed text drops every word after a run's first period and joins the remaining
    words with single spaces.

    A null or empty text has no words or runs and collapses to the empty string. Very long texts are searched in full,
    using about 500 bytes of memory per word. Ids, including nulls, are passed through, duplicate rows are preserved,
    other columns are ignored, and empty input returns an empty result. No shuffle is required.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")

    def search_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _search(texts[chunk], min_words, min_periods)
                for chunk in iter_chunks(texts, _FOREST_BYTES)
            ]
        )

    runs_df = docs.select(
        doc_id(), map_texts(search_batch, _RESULT_SCHEMA).alias("found")
    ).select("doc_id", "found.*")
    top_run = F.aggregate("runs", F.get("runs", 0), _pick_more_repetitive).alias(
        "top_run"
    )
    return runs_df.select("doc_id", "n_words", "runs", top_run, "collapsed_text")


def _pick_more_repetitive(best: Column, run: Column) -> Column:
    return F.when(
        run["length"] * best.period > best["length"] * run.period, run
    ).otherwise(best)


def _search(texts: pa.Array, min_words: int, min_periods: int) -> pa.StructArray:
    words = split_words(texts)
    word_ids = words.strings().dictionary_encode().indices.to_numpy() + 1
    positions, lengths, periods = _find_runs(
        np.insert(word_ids, words.offsets[1:], TERMINATOR), min_words, min_periods
    )

    # Positions include the terminators of preceding texts; word indices do not.
    run_offsets = np.searchsorted(positions, words.offsets + np.arange(len(texts) + 1))
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(run_offsets))
    start_indices = positions - doc_indices
    bincount = partial(np.bincount, minlength=len(words) + 1)
    coverage = np.cumsum(
        bincount(start_indices + periods) - bincount(start_indices + lengths)
    )[:-1]

    runs = pa.StructArray.from_arrays(
        [start_indices - words.offsets[doc_indices], lengths, periods], _RUN_FIELDS
    )
    collapsed = words.joined(np.flatnonzero(coverage == 0)).cast(pa.string())
    columns = [words.counts(), pa.ListArray.from_arrays(run_offsets, runs), collapsed]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed_text"])


def _find_runs(symbols: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Return the starts, lengths and periods of runs in ``TERMINATOR``-ended texts, sorted by start, then period."""
    forward = SuffixForest.of(symbols)
    backward = SuffixForest.of(np.roll(symbols[::-1], -1))
    is_word = symbols != TERMINATOR
    last_index = len(symbols) - 1
    orderings = (forward.visits, forward.visits.max() - forward.visits)
    ends = np.array(
        [_find_lyndon_ends(np.where(is_word, ranks, -1)) for ranks in orderings]
    )
    # A run's first Lyndon root never reaches the end of its text, where candidates are truncated.
    ordering_indices, roots = np.nonzero(is_word & is_word[ends])
    ends = ends[ordering_indices, roots]

    periods = ends - roots
    left_extensions = backward.common_extensions(last_index - roots, last_index - ends)
    lengths = left_extensions + periods + forward.common_extensions(roots, ends)
    is_run = lengths >= np.maximum(min_words, min_periods * periods)
    starts, periods, lengths = np.unique(
        [(roots - left_extensions)[is_run], periods[is_run], lengths[is_run]], axis=1
    )
    return np.array([starts, lengths, periods])


def _find_lyndon_ends(suffix_ranks: np.ndarray) -> np.ndarray:
    """Return the end of the longest Lyndon word at each position, which is the next suffix of lower rank.

    The last suffix must have the lowest rank.
    """
    ranks = suffix_ranks.tolist()
    ends = [0] * len(ranks)
    for position in range(len(ranks) - 2, -1, -1):
        rank, end = ranks[position], position + 1
        while ranks[end] > rank:
            end = ends[end]
        ends[position] = end
    return np.fromiter(ends, np.int64, len(ends))
