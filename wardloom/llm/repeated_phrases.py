"""Deduplicate passages across the corpus with sharded Aho-Corasick automata, keeping the first occurrence.

Documents are partitioned once into shards of a few megabytes. Each shard builds an automaton from only the repeated
phrases it contains, so each document is matched against one shard's phrases regardless of how many the corpus has.

1. *Generate candidates.* Each word window is anchored at its minimum-hash n-gram, so identical windows share an
   anchor (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Anchors are counted across the corpus. Each shard emits
   the distinct passages around anchors that occur more than once.
2. *Verify.* Passages are grouped by anchor, sorted in corpus order and compared word by word. This yields the exact
   duplicate phrases, each with its origin (the position of its first occurrence). Hashes are used only for
   partitioning, never to decide equality.
3. *Remove.* Each shard compiles its phrases into an automaton and scans all its documents. Every occurrence except
   the origin is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm.arrays import (
    hash_ngrams,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from wardloom.llm.rows import repartition_by_key, doc_id, group_by_key
from wardloom.llm.tally import REQUEST_SCHEMA, DistributedCounter
from wardloom.llm.text import to_valid_utf8, split_words
from wardloom.operators.joins import lookup
from wardloom.sources.scratch import materialize

SHARD_BYTES = 3 * 1024**2
# Anchors above this count are hot keys; their windows are partitioned individually to avoid skew.
ANCHOR_SKEW_THRESHOLD = 10_000
# Shards with more phrase text than this build several automata sequentially. Each uses about 80 bytes per input byte.
AUTOMATON_BYTES = 1024**2
_MAX_MERGED_WORDS = 4096
_SHARDS_PER_TASK = 32
_ROW_BYTES = 64
_BYTES_PER_ANCHOR = 16

# Rows that match on these columns are duplicates of one document. Both are non-null, so they are safe join keys.
_DOCUMENT_COLUMNS = ("key", "digest")
# A corpus position is the document's sort key (rank, digest) plus a word offset.
_POSITION_COLUMNS = ("rank", "digest", "start")
# ``at`` is the word offset of the first occurrence in the shard; ``is_single`` is 1 if the passage is unique in it.
_SHARD_COLUMNS = ("home", "at", "is_single")
_PASSAGE_COLUMNS = ("route", *_POSITION_COLUMNS, *_SHARD_COLUMNS)
_PHRASE_COLUMNS = (*_POSITION_COLUMNS, *_SHARD_COLUMNS, "n_windows")
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_phrases(
    docs: DataFrame,
    *,
    window: int = 20,
    shard_bytes: int = SHARD_BYTES,
    crowded_anchor: int = ANCHOR_SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a lower-id document or earlier in the same text.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` spans (zero-based word offsets, end
    exclusive) and ``kept_text`` (the remaining words joined by single spaces). Words are compared exactly, and windows
    are matched against the original input, not the text left after removal.

    Null and empty texts have no words and an empty ``kept_text``. Null ids sort last, and different texts with the
    same id are ordered by hash. Duplicate rows count as one document, but each gets an output row. Empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(
        doc_id(), to_valid_utf8().alias("text"), F.xxhash64("text").alias("digest")
    ).withColumn("key", _key())
    size = F.max(F.zeroifnull(F.octet_length("text"))).cast("long") + _ROW_BYTES
    sizes = texts.groupBy(*_DOCUMENT_COLUMNS).agg(
        size.alias("size"), (size * (F.count("*") - 1)).alias("in_repeats")
    )
    is_hot_key = F.col("in_repeats") > shard_bytes
    effective_bytes = F.col("size") + F.when(is_hot_key, 0).otherwise(
        F.col("in_repeats")
    )
    corpus_bytes, n_hot_keys = sizes.agg(
        F.zeroifnull(F.sum(effective_bytes)), F.count_if(is_hot_key)
    ).first()
    if not n_hot_keys:
        return _clean_in_shards(
            texts, corpus_bytes, window, shard_bytes, crowded_anchor
        ).drop("digest")

    # Duplicate rows hash to the same shard. If they would overflow it, process one and join its result to the rest.
    hot_keys = {
        _DOCUMENT_COLUMNS: materialize(
            sizes.filter(is_hot_key).select(*_DOCUMENT_COLUMNS)
        )
    }
    hot_rows = lookup(texts, hot_keys, "left_semi")
    shard_input = lookup(texts, hot_keys, "left_anti").unionByName(
        materialize(hot_rows.distinct())
    )
    cleaned = _clean_in_shards(
        shard_input, corpus_bytes, window, shard_bytes, crowded_anchor
    )
    cleaned = materialize(cleaned.withColumn("key", _key()))
    hot_results = lookup(
        hot_rows.select(*_DOCUMENT_COLUMNS),
        {_DOCUMENT_COLUMNS: materialize(lookup(cleaned, hot_keys, "left_semi"))},
    )
    return (
        lookup(cleaned, hot_keys, "left_anti")
        .unionByName(hot_results)
        .drop(*_DOCUMENT_COLUMNS)
    )


def _key() -> Column:
    return F.xxhash64("doc_id", "digest")


def _clean_in_shards(
    texts: DataFrame,
    corpus_bytes: int,
    window: int,
    shard_bytes: int,
    crowded_anchor: int,
) -> DataFrame:
    """Run sharded phrase deduplication and return the result and ``digest`` for each row of ``texts``."""
    n_shards = corpus_bytes // shard_bytes + 1
    shard_id = F.pmod("key", F.lit(n_shards))
    n_tasks = n_shards // _SHARDS_PER_TASK
    # All three passes group by shard, so Spark shuffles the texts once and reads that shuffle three times.
    shards = group_by_key(
        texts.select("doc_id", "text", "digest", shard_id.alias("shard")),
        "shard",
        n_tasks,
    )
    counter = DistributedCounter.for_keys(corpus_bytes // _BYTES_PER_ANCHOR)

    def count_anchors(rows: pa.Table) -> pa.Table:
        shard = _Shard(rows, window)
        anchors, counts = np.unique(shard.anchored_runs()[0], return_counts=True)
        return counter.request(shard.number, anchors, counts[None])

    def generate_candidates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _Shard(rows, window).passages(
            counter.totals(responses)[0], crowded_anchor
        )

    def remove_duplicates(rows: pa.Table, phrases: pa.Table) -> pa.Table:
        shard = _Shard(rows, window)
        return shard.without(shard.repeated_words(_merge_adjacent_phrases(phrases)))

    responses = group_by_key(
        counter.answer(shards.applyInArrow(count_anchors, REQUEST_SCHEMA)),
        "asker",
        n_tasks,
    )
    passages = shards.cogroup(responses).applyInArrow(
        generate_candidates, f"{_build_long_schema(_PASSAGE_COLUMNS)}, passage binary"
    )
    sorted_passages = repartition_by_key(
        passages, "route", n_tasks
    ).sortWithinPartitions("route", *_POSITION_COLUMNS)
    phrases = sorted_passages.mapInArrow(
        lambda batches: _verify_passages(batches, window),
        _build_long_schema(_PHRASE_COLUMNS),
    )
    return shards.cogroup(group_by_key(phrases, "home", n_tasks)).applyInArrow(
        remove_duplicates, f"{_RESULT_SCHEMA}, digest long"
    )


def _build_long_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} long" for name in names)


class _Shard:
    """A shard's documents in corpus order, with shard-wide word offsets that are identical in every pass."""

    def __init__(self, rows: pa.Table, window: int):
        rows = rows.append_column(
            "rank", rows["doc_id"].fill_null(np.iinfo(np.int64).max)
        )
        rows = rows.sort_by([("rank", "ascending"), ("digest", "ascending")])
        self.window = window
        self.number = rows["shard"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.ranks = rows["rank"].to_numpy()
        self.digests = rows["digest"].to_numpy()
        self.words = split_words(rows["text"].combine_chunks())

    def owners(self, word_offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, word_offsets, side="right") - 1

    def places(self, word_offsets: np.ndarray) -> np.ndarray:
        doc_indices = self.owners(word_offsets)
        return np.array(
            [
                self.ranks[doc_indices],
                self.digests[doc_indices],
                word_offsets - self.words.offsets[doc_indices],
            ]
        )

    def anchored_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor hash, start offset and window count of each run of windows sharing an anchor position."""
        anchor_words = max(2 * self.window // 5, 1)
        ngram_hashes = hash_ngrams(self.words.hashes(), anchor_words)
        # Pack the position into the low 32 bits so the sliding minimum breaks ties by leftmost position.
        min_hashes = (ngram_hashes >> 32 << 32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        span = 1
        ngrams_per_window = self.window - anchor_words + 1
        while step := min(span, ngrams_per_window - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        starts = self.words.window_starts(self.window)
        anchor_offsets = min_hashes[starts].astype(np.uint32)
        run_bounds = run_offsets(anchor_offsets)
        # Anchor hashes are biased low, so rehash them to distribute evenly across the counter's groups.
        return (
            mix64(ngram_hashes[anchor_offsets[run_bounds[:-1]]]),
            starts[run_bounds[:-1]],
            np.diff(run_bounds),
        )

    def passages(self, anchor_totals: np.ndarray, crowded_anchor: int) -> pa.Table:
        """Return the distinct passages around repeated anchors, each with its first position in the shard."""
        anchors, starts, n_windows = self.anchored_runs()
        totals = anchor_totals[np.unique(anchors, return_inverse=True)[1]]
        is_regular = (totals > 1) & (totals <= crowded_anchor)
        is_hot = totals > crowded_anchor
        hot_starts = concat_ranges(starts[is_hot], n_windows[is_hot])
        starts = np.append(starts[is_regular], hot_starts)
        n_windows = np.append(n_windows[is_regular], np.ones_like(hot_starts))

        buffer, spaces = self.words.spaced()
        bounds = zip(
            (spaces[starts] + 1).tolist(),
            spaces[starts + n_windows + self.window - 1].tolist(),
        )
        first_runs: dict[bytes, int] = {}
        first_run_ids = [
            first_runs.setdefault(buffer[start:end], run)
            for run, (start, end) in enumerate(bounds)
        ]
        run_ids, counts = np.unique(
            np.array(first_run_ids, np.int64), return_counts=True
        )

        texts = list(first_runs)
        word_offsets = starts[run_ids]
        anchor_keys = anchors[is_regular][run_ids[run_ids < is_regular.sum()]]
        text_keys = np.fromiter(
            map(xxhash.xxh64_intdigest, texts[len(anchor_keys) :]), np.uint64
        )
        partition_keys = np.append(anchor_keys, text_keys).view(np.int64)
        is_single = (counts == 1).astype(np.int64)
        columns = [
            partition_keys,
            *self.places(word_offsets),
            np.full_like(word_offsets, self.number),
            word_offsets,
            is_single,
        ]
        return pa.table(
            [*columns, pa.array(texts, pa.binary())], [*_PASSAGE_COLUMNS, "passage"]
        )

    def repeated_words(self, phrases: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any occurrence of a phrase other than its origin."""
        origins = phrases[:3]
        word_offsets = phrases[3]
        lengths = phrases[4] + self.window - 1
        buffer, spaces = self.words.spaced()
        # Latin-1 decoding preserves byte offsets. Including the surrounding spaces restricts matches to whole words.
        text = buffer.decode("latin-1")
        starts = spaces[word_offsets]
        ends = spaces[word_offsets + lengths] + 1
        coverage_deltas = np.zeros(len(self.words) + 1, np.int64)
        for chunk_start, chunk_end in pairwise(
            run_offsets(sizes_to_offsets(ends - starts)[:-1] // AUTOMATON_BYTES)
        ):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for phrase_id in range(chunk_start, chunk_end):
                automaton.add_word(text[starts[phrase_id] : ends[phrase_id]], phrase_id)
            automaton.make_automaton()
            last_space, matched_ids = np.fromiter(automaton.iter(text), (np.int64, 2)).T
            end = np.searchsorted(spaces, last_space)
            start = end - lengths[matched_ids]
            in_same_doc = self.owners(start) == self.owners(end - 1)
            is_duplicate = in_same_doc & (
                self.places(start) != origins[:, matched_ids]
            ).any(axis=0)
            np.add.at(coverage_deltas, start[is_duplicate], 1)
            np.add.at(coverage_deltas, end[is_duplicate], -1)
        return np.cumsum(coverage_deltas[:-1]) > 0

    def without(self, is_removed: np.ndarray) -> pa.Table:
        doc_indices = self.words.owners()
        offsets = self.words.offsets
        run_bounds = run_offsets(doc_indices, is_removed)
        removed_ranges = np.array([run_bounds[:-1], run_bounds[1:]])[
            :, is_removed[run_bounds[:-1]]
        ]
        spans = pa.StructArray.from_arrays(
            list(removed_ranges - offsets[doc_indices[removed_ranges[0]]]),
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_words": self.words.counts(),
                "n_removed": np.diff(sizes_to_offsets(is_removed)[offsets]),
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(removed_ranges[0], offsets), spans
                ),
                "kept_text": self.words.joined(np.flatnonzero(~is_removed)).cast(
                    pa.string()
                ),
                "digest": self.digests,
            }
        )


def _verify_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split passages, pre-sorted by ``route`` and position, into phrases whose windows have consecutive origins."""
    current_key, origins = None, {}
    for batch in batches:
        phrases = []
        columns = (batch[name].to_numpy().tolist() for name in _PASSAGE_COLUMNS)
        for key, rank, digest, start, shard_id, word_offset, is_single, passage in zip(
            *columns, batch["passage"].to_pylist()
        ):
            if key != current_key:
                current_key, origins = key, {}
            words = tuple(passage.split(b" "))
            # Subtract each window's offset from its origin, so windows with consecutive origins share an alignment.
            alignments = []
            for offset in range(len(words) - window + 1):
                origin = origins.setdefault(
                    words[offset : offset + window], (rank, digest, start + offset)
                )
                alignments.append((origin[0], origin[1], origin[2] - offset))
            offset = 0
            for alignment, windows in groupby(alignments):
                n_windows = len(list(windows))
                if not is_single or alignment != (rank, digest, start):
                    phrases.append(
                        (
                            *alignment[:2],
                            alignment[2] + offset,
                            shard_id,
                            word_offset + offset,
                            is_single,
                            n_windows,
                        )
                    )
                offset += n_windows
        yield pa.record_batch(
            list(np.array(phrases, np.int64).reshape(-1, len(_PHRASE_COLUMNS)).T),
            _PHRASE_COLUMNS,
        )


def _merge_adjacent_phrases(phrases: pa.Table) -> np.ndarray:
    """Merge phrases that only occur consecutively, returning three origin rows followed by ``at`` and ``n_windows``.

    Adjacent phrases overlap by ``window - 1`` words, so merging makes the automaton several times smaller.
    """
    phrases = phrases.sort_by("at")
    rank, digest, start, _, offsets, is_single, n_windows = (
        phrases[name].to_numpy() for name in _PHRASE_COLUMNS
    )
    window_offsets = sizes_to_offsets(n_windows)
    merge_keys = np.where(is_single, -1, np.arange(len(offsets)))
    run_bounds = run_offsets(
        rank,
        digest,
        start - offsets,
        offsets - window_offsets[:-1],
        merge_keys,
        offsets // _MAX_MERGED_WORDS,
    )
    return np.vstack(
        [
            np.array([rank, digest, start, offsets])[:, run_bounds[:-1]],
            np.diff(window_offsets[run_bounds]),
        ]
    )
