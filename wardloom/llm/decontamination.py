"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

Texts are compared as sequences of lowercased terms, ignoring case, whitespace and punctuation. The CGK random walk
(Chakraborty, Goldenberg and Koucký, 2016) maps sequences with a small edit distance to embeddings with a small
Hamming distance. Items and item-sized document windows are embedded with the same walks, and a few sampled positions of
an embedding form an LSH key. Enough walks are run for items that use the full edit budget, in any pattern, to collide
at the target recall. Each collision is then verified by exact edit distance.

A window is skipped for an item only if it provably cannot match: an edit affects at most two of the item's bigrams, so
a match retains some of its rarest bigrams, roughly aligned, and most of its words (Ukkonen's q-gram bound). The cost
per document therefore depends on the items it resembles rather than on the benchmark size. Walks diverge over many
edits, so very long items are indexed as consecutive segments, at least one of which has no more than its proportional
share of the edits. Verification always uses the whole item.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm.arrays import (
    GOLDEN_GAMMA,
    hash_ngrams,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from wardloom.llm.rows import broadcast_if_small, doc_id
from wardloom.llm.text import to_valid_utf8, map_texts, split_terms
from wardloom.operators.joins import lookup
from wardloom.sources.scratch import materialize

# Approximate text size of a benchmark index block. Each block requires one pass over the documents.
BLOCK_BYTES = 12 * 1024**2
MAX_WINDOW_TERMS = 128
_KEYS_PER_WALK, _STEPS_PER_KEY = 8, 3
_MIN_SHARED_NGRAMS = 3
_HITS_AT_ONCE, _WINDOWS_AT_ONCE = 1_000_000, 4096
_TRIAL_LENGTHS = (4, 9, 20, 48, MAX_WINDOW_TERMS)
_TRIALS = 20
_MATCHES_SCHEMA = "array<struct<item_id: long, distance: int, end_term: long>>"


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``matches`` (sorted by item id) for each row.

    Each match holds the ``item_id``, the minimum term-level edit ``distance`` between the item and any span of the
    text, and that span's exclusive ``end_term``. Ties go to the span that ends first. See ``index_benchmark`` for
    ``benchmark`` and ``options``.

    Null and empty texts never match, and long texts are not truncated. Ids are passed through, duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    last_index, prior_matches = _match_all_but_last_block(docs, benchmark, options)
    result_df = docs.select(
        doc_id(), _text_digest().alias("digest"), last_index.matches().alias("matches")
    )
    if prior_matches is not None:
        matches_by_digest = prior_matches.groupBy("digest").agg(
            F.flatten(F.collect_list("matches")).alias("earlier")
        )
        result_df = lookup(
            materialize(result_df), {"digest": materialize(matches_by_digest)}, "left"
        )
        result_df = result_df.withColumn(
            "matches", F.coalesce(F.concat("matches", "earlier"), "matches")
        )
    return result_df.selectExpr(
        "doc_id", "size(matches) > 0 AS contaminated", "sort_array(matches) AS matches"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    last_index, prior_matches = _match_all_but_last_block(docs, benchmark, options)
    if prior_matches is not None:
        keyed_docs = docs.select(
            F.struct("*").alias("row"), _text_digest().alias("digest")
        )
        contaminated_digests = broadcast_if_small(
            materialize(prior_matches.select("digest").distinct())
        )
        docs = keyed_docs.join(contaminated_digests, "digest", "left_anti").select(
            "row.*"
        )
    return docs.filter(F.size(last_index.matches()) == 0)


def _match_all_but_last_block(
    docs: DataFrame, benchmark: DataFrame, options: dict
) -> tuple[BenchmarkIndex, DataFrame | None]:
    """Return the last block's index and any earlier blocks' non-empty ``matches``, keyed by text ``digest``."""
    indexes = index_benchmark(benchmark, **options)
    prior_matches = None
    index = next(indexes)
    for next_index in indexes:
        hits = docs.select(
            _text_digest().alias("digest"), index.matches().alias("matches")
        ).filter("size(matches) > 0")
        hits = materialize(hits.distinct())
        index = next_index
        prior_matches = hits if prior_matches is None else prior_matches.union(hits)
    return index, prior_matches


def _text_digest() -> Column:
    return F.struct(
        F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low")
    )


def index_benchmark(
    benchmark: DataFrame,
    *,
    max_edit_share: float = 0.25,
    target_recall: float = 0.99,
    block_bytes: int = BLOCK_BYTES,
    seed: int = 0,
) -> Iterator[BenchmarkIndex]:
    """Index all rows of ``benchmark`` (``item_id``, ``text``), one block at a time.

    An item of n terms matches within ``max_edit_share * n`` edits. Recall at that distance is at least
    ``target_recall``, and exact matches are always found. Items without terms never match, and rows are deduplicated.
    """
    if not 0 <= max_edit_share < 0.5 or not 0 < target_recall < 1:
        raise ValueError(
            "max_edit_share must be from 0 to under 0.5, and target_recall between 0 and 1"
        )
    n_walks = calibrate(max_edit_share, target_recall, seed)
    items = benchmark.select(
        F.col("item_id").cast("long"), to_valid_utf8().alias("text")
    ).filter("text <> ''")
    n_blocks = (
        items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0] // block_bytes
        + 1
    )
    for block in range(n_blocks):
        table = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
            )
            .distinct()
            .toArrow()
        )
        table = table.sort_by([("item_id", "ascending"), ("text", "ascending")])
        terms = split_terms(table["text"].combine_chunks())
        segments = _SegmentIndex.of(terms.hashes(), terms.offsets, max_edit_share)
        normalized = terms.joined(np.arange(len(terms)))
        yield BenchmarkIndex(
            table["item_id"].combine_chunks(),
            normalized,
            segments,
            max_edit_share,
            n_walks,
            seed,
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index for one block of benchmark items, holding their ids, space-joined terms and segments."""

    item_ids: pa.Array
    spellings: pa.Array
    pieces: _SegmentIndex
    max_edit_share: float
    n_walks: int
    seed: int

    def matches(self, text: Column | str = "text") -> Column:
        return map_texts(self._search, _MATCHES_SCHEMA, text)

    def _search(self, texts: pa.Array) -> list[list[tuple]]:
        terms = split_terms(texts)
        collisions = defaultdict(list)
        hashes = terms.hashes()
        for spans in self.pieces.possible_spans(hashes, terms.offsets):
            walk_counts = self.pieces.walks_to_collide(
                spans, hashes, terms.offsets, self.n_walks, self.seed
            )
            for text_idx, segment_idx, first, last in spans[walk_counts > 0].tolist():
                offset = int(self.pieces.terms_before[segment_idx])
                collisions[text_idx, self.pieces.items[segment_idx]].append(
                    (first - offset, last - offset)
                )

        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in collisions.items():
            pattern = self.spellings[item_idx].as_py().encode().split()
            text_start, text_end = terms.offsets[text_idx : text_idx + 2].tolist()
            best, max_edits = (len(pattern), 0), int(self.max_edit_share * len(pattern))
            for start, stop in _merge_intervals(
                (lo - max_edits, hi + len(pattern) + max_edits) for lo, hi in starts
            ):
                start = max(start, text_start)
                stop = min(stop, text_end)
                distance, end = find_best_substring_match(
                    pattern, terms.between(start, stop)
                )
                best = min(best, (distance, start + end - text_start))
            if best[0] <= max_edits:
                matches[text_idx].append((self.item_ids[item_idx].as_py(), *best))
        return matches


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, stop in sorted(intervals):
        if not merged or start > merged[-1][1]:
            merged.append([start, stop])
        merged[-1][1] = max(merged[-1][1], stop)
    return merged


def cgk_keys(
    sequences: np.ndarray, lengths: np.ndarray, walk_ids: np.ndarray, seed: int
) -> np.ndarray:
    """Compute LSH keys indexed by (table, walk, row). Each row of symbols must end with at least one 0.

    At each step, a walk emits the current symbol and advances based on a random bit for that step and symbol. It
    spends two steps per symbol on average, so keys are sampled from the first ``2 * length`` steps.
    """
    (n_rows, width), n_samples = sequences.shape, _STEPS_PER_KEY * _KEYS_PER_WALK
    streams = mix64(
        walk_ids.astype(np.uint64) + mix64(np.array([seed]).view(np.uint64))
    )
    draws = mix64(
        streams
        + GOLDEN_GAMMA
        * np.arange(1, n_samples + 2 * width + 1, dtype=np.uint64)[:, None]
    )[..., None]
    symbols = sequences.ravel()
    positions = np.tile(np.arange(n_rows) * width, (len(walk_ids), 1))
    embedding = np.empty((2 * width, *positions.shape), np.uint64)
    for emitted, multipliers in zip(embedding, draws[n_samples:] | 1):
        positions += (
            symbols.take(positions, out=emitted, mode="clip") * multipliers >> 63
        ).view(np.int64)
    sampled_steps = (draws[:n_samples] >> 32).view(np.int64) * 2 * lengths >> 32
    sampled = np.take_along_axis(embedding, sampled_steps, axis=0).reshape(
        _STEPS_PER_KEY, -1, *positions.shape
    )
    return reduce(lambda acc, x: acc * GOLDEN_GAMMA + x, sampled)


@dataclass(frozen=True)
class _SegmentIndex:
    """Inverted index from rare n-grams to benchmark item segments.

    Stores each segment's offset in its item and in the term ``hashes``, its edit budget, and the number of shared
    n-grams required for a match. ``grams`` holds every segment's rarest n-grams in ascending order, with their segment
    ids in ``owners`` and their positions within the segment in ``places``. ``sieve`` is a membership filter on their
    low bits. The n-grams are bigrams, or unigrams for segments where edits could affect every bigram.
    """

    hashes: np.ndarray
    items: np.ndarray
    terms_before: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    gram_sizes: list[int]
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, offsets: np.ndarray, max_edit_share: float
    ) -> _SegmentIndex:
        n_terms = np.diff(offsets)
        n_segments = -(-n_terms // MAX_WINDOW_TERMS)
        items = np.repeat(np.arange(len(n_segments)), n_segments)
        ordinals = concat_ranges(np.zeros_like(n_segments), n_segments)
        rel_starts, rel_ends = (
            n_terms[items] * boundary // n_segments[items]
            for boundary in (ordinals, ordinals + 1)
        )
        starts = offsets[items] + rel_starts
        lengths = rel_ends - rel_starts
        max_edits = (max_edit_share * lengths).astype(np.int64)
        sizes = np.where(lengths - 1 > 2 * max_edits, 2, 1)
        ngram_counts = lengths - sizes + 1
        min_shared = np.minimum(ngram_counts - sizes * max_edits, _MIN_SHARED_NGRAMS)

        segment_ids = np.repeat(np.arange(len(items), dtype=np.int32), ngram_counts)
        pos = concat_ranges(starts, ngram_counts)
        padded = np.append(hashes, np.uint64(0))
        ngrams = np.where(
            sizes[segment_ids] == 2,
            hash_ngrams(padded, 2)[pos],
            hash_ngrams(padded, 1)[pos],
        )
        term_counts = _count_occurrences(padded)
        rarest_first = np.lexsort(
            [
                term_counts[pos] * term_counts[pos + 1],
                _count_occurrences(ngrams),
                segment_ids,
            ]
        )
        selected = rarest_first[
            concat_ranges(
                sizes_to_offsets(ngram_counts)[:-1], sizes * max_edits + min_shared
            )
        ]
        selected = selected[np.argsort(ngrams[selected])]
        ngrams, segment_ids, rel_pos = (
            ngrams[selected],
            segment_ids[selected],
            (pos - starts[segment_ids])[selected].astype(np.uint8),
        )
        bitmap = np.zeros(8 << len(ngrams).bit_length(), bool)
        bitmap[ngrams.view(np.int64) & (len(bitmap) - 1)] = True
        ngram_sizes = np.unique(sizes).tolist()
        return cls(
            hashes,
            items,
            rel_starts,
            starts,
            lengths,
            max_edits,
            min_shared,
            ngram_sizes,
            ngrams,
            segment_ids,
            rel_pos,
            bitmap,
        )

    def possible_spans(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate spans as rows of (text, segment, first possible start, last possible start)."""
        for size in self.gram_sizes:
            ngrams = hash_ngrams(hashes, size)
            pos = np.flatnonzero(
                self.sieve[ngrams.view(np.int64) & (len(self.sieve) - 1)]
            )
            order, bounds = np.argsort(ngrams[pos]), np.empty((2, len(pos)), np.int64)
            bounds[:, order] = [
                np.searchsorted(self.grams, ngrams[pos][order], side)
                for side in ("left", "right")
            ]
            low, n_hits = bounds[0], bounds[1] - bounds[0]
            for hit_batch in _iter_batch_slices(n_hits, _HITS_AT_ONCE):
                hit_batch = slice(
                    hit_batch.start,
                    np.searchsorted(
                        pos, pos[hit_batch.stop - 1] + 2 * MAX_WINDOW_TERMS
                    ),
                )
                spans = self._in_line(
                    np.repeat(pos[hit_batch], n_hits[hit_batch]),
                    concat_ranges(low[hit_batch], n_hits[hit_batch]),
                    offsets,
                )
                for span_batch in _iter_batch_slices(
                    np.ones(len(spans), np.int64), _WINDOWS_AT_ONCE
                ):
                    candidates = spans[span_batch][
                        self._has_enough_words(spans[span_batch], hashes)
                    ]
                    yield from (
                        candidates[batch]
                        for batch in _iter_batch_slices(
                            candidates[:, 3] - candidates[:, 2] + 1, _WINDOWS_AT_ONCE
                        )
                    )

    def _in_line(
        self, positions: np.ndarray, entries: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return spans where enough n-gram hits imply the same segment start, within the edit budget."""
        text_ids = np.searchsorted(offsets, positions, side="right") - 1
        shifts = self.owners[entries].astype(np.int64) << 40 | 4 * MAX_WINDOW_TERMS * (
            text_ids + 1
        )  # Separate by segment and text
        order = np.argsort(starts := shifts + positions - self.places[entries])
        starts = np.append(starts[order], [1 << 62] * _MIN_SHARED_NGRAMS)
        segment_ids = self.owners[entries[order]]
        latest_starts = starts[np.arange(len(order)) + self.needed[segment_ids] - 1]
        max_edits = self.edits[segment_ids]
        aligned = np.flatnonzero(latest_starts - starts[: len(order)] <= max_edits)
        first = (latest_starts - max_edits)[aligned]
        last = starts[aligned] + max_edits[aligned]
        overlap_groups = np.cumsum(first > np.roll(last, 1) + 1)
        bounds = run_offsets(overlap_groups, first // _WINDOWS_AT_ONCE)
        first = first[bounds[:-1]]
        last = last[bounds[1:] - 1]
        hits = order[aligned[bounds[:-1]]]
        return np.column_stack(
            [
                text_ids[hits],
                self.owners[entries[hits]],
                first - shifts[hits],
                last - shifts[hits],
            ]
        )

    def _has_enough_words(self, spans: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Check whether the number of segment words missing from each span's search range is within the edit budget."""
        _, segment_ids, first, last = spans.T
        lengths = self.lengths[segment_ids]
        salts = GOLDEN_GAMMA * np.arange(len(spans), dtype=np.uint64)
        widths = last - first + lengths + self.edits[segment_ids]
        span_hashes = np.sort(
            hashes.take(concat_ranges(first, widths), mode="clip")
            + np.repeat(salts, widths)
        )
        segment_hashes = self.hashes[
            concat_ranges(self.starts[segment_ids], lengths)
        ] + np.repeat(salts, lengths)
        is_missing = (
            span_hashes.take(np.searchsorted(span_hashes, segment_hashes), mode="clip")
            != segment_hashes
        )
        return (
            np.add.reduceat(is_missing, sizes_to_offsets(lengths)[:-1], dtype=np.int64)
            <= self.edits[segment_ids]
        )

    def walks_to_collide(
        self,
        spans: np.ndarray,
        hashes: np.ndarray,
        offsets: np.ndarray,
        max_walks: float,
        seed: int,
    ) -> np.ndarray:
        """Count the walks until a window in each span shares an LSH key with its segment; 0 if over ``max_walks``."""
        walk_counts = np.zeros(len(spans), np.int64)
        pending = np.arange(len(spans))
        n_completed = 0
        while len(pending) and n_completed < max_walks:
            text_ids, segment_ids, first, last = spans[pending].T
            n_windows = last - first + 1
            span_ids = np.repeat(np.arange(len(segment_ids)), n_windows)
            lengths = self.lengths[np.append(segment_ids, segment_ids[span_ids])]
            steps = np.arange(lengths.max() + 1)
            pos = concat_ranges(first, n_windows)[:, None] + steps
            # An item with deleted words may only align with a window that extends past the text boundary.
            in_text = (pos >= offsets[text_ids[span_ids], None]) & (
                pos < offsets[text_ids[span_ids] + 1, None]
            )
            padding = mix64(
                (pos - offsets[text_ids[span_ids], None]).view(np.uint64) + GOLDEN_GAMMA
            )
            windows = np.where(in_text, hashes.take(pos, mode="clip"), padding)
            segments = self.hashes.take(
                self.starts[segment_ids, None] + steps, mode="clip"
            )

            walk_ids = np.arange(
                n_completed,
                min(
                    n_completed
                    + min(3 * n_completed, _WINDOWS_AT_ONCE // len(lengths))
                    + 1,
                    max_walks,
                ),
            )
            keys = cgk_keys(
                np.vstack([segments, windows]) * (steps < lengths[:, None]),
                lengths,
                walk_ids,
                seed,
            )
            window_collides = (
                keys[..., len(segment_ids) :] == keys[..., span_ids]
            ).any(axis=0)
            span_collides = np.logical_or.reduceat(
                window_collides, sizes_to_offsets(n_windows)[:-1], axis=1
            )
            walk_counts[pending] = span_collides.any(axis=0) * (
                walk_ids[span_collides.argmax(axis=0)] + 1
            )
            pending = np.flatnonzero(walk_counts == 0)
            n_completed = walk_ids[-1] + 1
        return walk_counts


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _iter_batch_slices(sizes: np.ndarray, batch_size: int) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // batch_size).tolist()
        )
    )


@cache
def calibrate(max_edit_share: float, target_recall: float, seed: int) -> int:
    """Estimate the number of walks needed to reach ``target_recall`` at the full edit budget. The result is not capped.

    Synthetic items receive deletions, insertions, substitutions or a mix, placed at the start, at the end, in a
    contiguous run or at random. Walks are added until all twenty trials of every length and pattern are found. This is
    conservatively treated as 0.95 recall for the hardest case, and the count is scaled up to the target.
    """
    rng = np.random.default_rng(seed)
    items = []
    texts = []
    for length, edit_types, placement, _ in product(
        _TRIAL_LENGTHS, ([0], [1], [2], [0, 1, 2]), range(4), range(_TRIALS)
    ):
        item = rng.integers(1, 2**64, length, np.uint64)
        n_edits = int(max_edit_share * length)
        run = np.arange(n_edits)
        edit_pos = (
            run,
            run + length - n_edits,
            run + rng.integers(length - n_edits),
            rng.permutation(length)[:n_edits],
        )[placement]
        repeats = np.ones(length, np.int64)
        repeats[edit_pos] = rng.choice(edit_types, n_edits)
        text = np.repeat(item, repeats)
        new_term_pos = sizes_to_offsets(repeats)[edit_pos[repeats[edit_pos] > 0]]
        text[new_term_pos] = rng.integers(1, 2**64, len(new_term_pos), np.uint64)
        items.append(item)
        texts.append(text)

    segments = _SegmentIndex.of(
        np.concatenate(items), sizes_to_offsets(list(map(len, items))), max_edit_share
    )
    hashes = np.concatenate(texts)
    offsets = sizes_to_offsets(list(map(len, texts)))
    min_walks = np.full(len(texts), np.inf)
    for spans in segments.possible_spans(hashes, offsets):
        np.minimum.at(
            min_walks,
            spans[:, 0],
            segments.walks_to_collide(spans, hashes, offsets, math.inf, seed),
        )
    return math.ceil(min_walks.max() * max(math.log(1 - target_recall, 0.05), 1))


def find_best_substring_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and its earliest end offset.

    Uses Myers' bit-parallel algorithm (1999). ``v_pos`` and ``v_neg`` mark the positive and negative vertical deltas
    in a column of the distance matrix.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = ((h_neg << 1) | ~(diag_zero | (h_pos << 1))) & full_mask
        v_neg = (h_pos << 1) & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
