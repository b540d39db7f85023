"""Compute exact unigram, bigram and trigram counts for a corpus, per language.

Each task counts phrases in a HAT-trie keyed by task-local word ids. When the trie is full, and at the end of the task,
whole subtrees are spilled as sorted runs, partitioned by two-word prefix. The runs of each partition are then merged.
Every run stores its own vocabulary, so there is no shared dictionary and words are never identified by hash.

A phrase takes one entry per spill, regardless of its frequency. Skewed prefixes, those followed by very many distinct
words, are detected from a sample up front and partitioned by the next word too. With very many partitions a spill
would produce tiny runs, so runs are then merged in multiple passes, each with a fan-out of about a thousand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    pack,
    run_offsets,
    unpack,
)
from wardloom.llm.hat_trie import ID_BITS, MAX_WORDS, HatTrie, unpack_keys
from wardloom.llm.text import (
    Words,
    to_valid_utf8,
    iter_chunks,
    split_at_punctuation,
    to_utf8_buffer,
)
from wardloom.session import shuffle_partitions

# Phrases never span one of these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
# Only the most skewed prefixes are also partitioned by their next word; any other has a share below 1 / this limit.
MAX_SKEWED_PREFIXES = 100_000

_RUN_SCHEMA = "partition long, n_entries long, spelling binary, lengths binary, ids binary, counts binary"
_COUNT_SCHEMA = "lang string, phrase string, n_words int, count long"
_SAMPLED_SHARE = 0.005
_PARTITIONS_PER_TASK = 16
_WORDS_AT_ONCE = 1 << 18
_ENTRIES_PER_WORD = 4  # a word in a task's vocabulary uses about as much memory as this many trie entries


@dataclass(frozen=True)
class MemoryLimits:
    """Size limits that bound memory usage without affecting results."""

    burst_size: int = 1 << 15
    trie_entries: int = 1_400_000
    partition_bytes: int = 4 * 1024**2
    pass_bits: int = 10


def count_phrases(
    docs: DataFrame, *, min_count: int = 1, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Count phrases of up to three words per language, keeping those that occur at least ``min_count`` times.

    The output columns are ``lang``, ``phrase``, ``n_words`` and ``count``. ASCII letters are lowercased, words are
    split on spaces and tabs, phrases never span ``PHRASE_DELIMITERS``, and overlapping occurrences are all counted.
    The empty phrase is counted once per word, so it gives the language's total word count.

    A null language becomes ``und``. Null and empty texts contribute nothing, very long texts are counted in full, and
    duplicate rows are all counted. Only ``text`` and ``lang`` are read, and empty input returns an empty result.
    """
    texts = docs.select(
        to_valid_utf8().alias("text"),
        F.coalesce(to_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
    )
    (n_bytes,) = docs.agg(
        F.zeroifnull(F.sum(F.octet_length(F.col("text").cast("string"))))
    ).first()
    partitioner = _PhrasePartitioner(
        max((n_bytes // limits.partition_bytes).bit_length(), 3),
        _find_skewed_prefixes(texts, limits),
    )
    first_pass_bits, *later_pass_bits = (
        *range(limits.pass_bits, partitioner.bits, limits.pass_bits),
        partitioner.bits,
    )

    def spill_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A count's partition depends on its task but not its spill, so a retried task may read its rows in any order.
        return (
            partitioner.deal(run, TaskContext.get().partitionId(), first_pass_bits)
            for run in _count_and_spill(batches, limits)
        )

    n_tasks = max(
        (1 << partitioner.bits) // _PARTITIONS_PER_TASK,
        shuffle_partitions(docs.sparkSession),
    )
    runs = texts.mapInArrow(spill_runs, _RUN_SCHEMA)
    for bits in later_pass_bits:
        runs = _merge_runs(
            runs,
            n_tasks,
            limits,
            partial(partitioner.deal, settled_bits=bits),
            _RUN_SCHEMA,
        )
    return _merge_runs(
        runs, n_tasks, limits, lambda run, _: run.rows(min_count), _COUNT_SCHEMA
    )


@dataclass(frozen=True)
class _SortedRun:
    """Distinct phrases in ascending order. ``ids`` has one row per word position, indexing into the sorted ``words``.

    Each word is prefixed with its language and a line feed. The first entry is the empty string, used for padding.
    """

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        words: pa.Array,
        ids: np.ndarray,
        counts: np.ndarray,
        kind: str | None = None,
    ) -> _SortedRun:
        """Build a run from unsorted phrases and distinct words, summing duplicates. ``kind`` is NumPy's sort kind."""
        word_order = pc.sort_indices(words).to_numpy()
        ranks = np.empty(len(words), np.int32)
        ranks[word_order] = np.arange(len(words))
        ids = ranks[ids]
        keys = np.zeros(len(counts), np.int64)
        for word_ids in ids:
            if (int(keys.max(initial=0)) + 1) * len(words) >= 1 << 63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(words) + word_ids
        order = np.argsort(keys, kind=kind)
        group_starts = run_offsets(keys[order])[:-1]
        return cls(
            words.take(word_order),
            ids.take(order[group_starts], axis=1),
            np.add.reduceat(counts[order], group_starts),
        )

    @classmethod
    def merged(cls, runs: Sequence[_SortedRun]) -> _SortedRun:
        """Merge runs into one. Remapping word ids keeps each run sorted, so the stable sort only has to merge them."""
        words = pa.concat_arrays([run.words for run in runs]).dictionary_encode()
        id_maps = np.split(
            words.indices.to_numpy(),
            sizes_to_offsets([len(run.words) for run in runs])[1:-1],
        )
        ids = np.hstack([id_map[run.ids] for id_map, run in zip(id_maps, runs)])
        return cls.of(
            words.dictionary,
            ids,
            np.concatenate([run.counts for run in runs]),
            "stable",
        )

    @classmethod
    def unpacked(
        cls, word_bytes: bytes, lengths: bytes, ids: bytes, counts: bytes
    ) -> _SortedRun:
        offsets = sizes_to_offsets(unpack(lengths).view(np.int64))
        data = zstandard.decompress(word_bytes)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return cls(
            words,
            unpack(ids).astype(np.int32).reshape(MAX_WORDS, -1),
            unpack(counts).view(np.int64),
        )

    def packed(self, groups: Iterable[np.ndarray]) -> Iterator[tuple[bytes, ...]]:
        """Serialize each group of ascending entries as a run with only the words it uses, for ``unpacked`` to read."""
        id_map = np.zeros(len(self.words), np.int32)
        for entries in groups:
            ids = self.ids.take(entries, axis=1)
            used_ids = np.sort(np.append(ids, np.int32(0)))
            used_ids = used_ids[run_offsets(used_ids)[:-1]]
            id_map[used_ids] = np.arange(len(used_ids))
            word_bytes, offsets = to_utf8_buffer(self.words.take(used_ids))
            yield zstandard.compress(word_bytes, 1), *map(
                pack, (np.diff(offsets), id_map[ids], self.counts[entries])
            )

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each phrase's two-word prefix and of its third word."""
        word_bytes, offsets = to_utf8_buffer(self.words[1:])
        word_hashes = np.append(
            np.uint64(0),
            Words(word_bytes, offsets[:-1], offsets[1:], offsets[:1]).hashes(),
        )
        return (
            mix64(word_hashes[self.ids[0]] * GOLDEN_GAMMA + word_hashes[self.ids[1]]),
            word_hashes[self.ids[2]],
        )

    def rows(self, min_count: int) -> pa.RecordBatch:
        frequent_indices = np.flatnonzero(self.counts >= min_count)
        ids = self.ids[:, frequent_indices].T
        parts = pc.split_pattern(
            self.words.take(ids[ids > 0]).cast(pa.string()),
            "\n",
            max_splits=1,
            reverse=True,
        )
        offsets = sizes_to_offsets(np.count_nonzero(ids, axis=1))
        phrases = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pc.list_element(parts, 1)), " "
        )
        n_words = (
            np.diff(offsets) * (pc.binary_length(phrases).to_numpy() > 0)
        ).astype(np.int32)
        languages = pc.list_element(parts, 0).take(offsets[:-1])
        return pa.record_batch(
            {
                "lang": languages,
                "phrase": phrases,
                "n_words": n_words,
                "count": self.counts[frequent_indices],
            }
        )


def _count_and_spill(
    batches: Iterable[pa.RecordBatch], limits: MemoryLimits
) -> Iterator[_SortedRun]:
    """Count the phrases in a task's texts, spilling the trie whenever it is full or its word ids could overflow."""
    trie, vocab = HatTrie(limits.burst_size), {"": 0}

    def spill() -> _SortedRun:
        words, (keys, counts) = pa.array(list(vocab), pa.large_string()), trie.drain()
        vocab.clear()
        return _SortedRun.of(words, unpack_keys(keys), counts)

    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
    ):
        words, lang_tags = _tokenize_with_language(rows)
        for start in range(0, len(words), _WORDS_AT_ONCE):
            ids = _assign_word_ids(
                words[start : start + _WORDS_AT_ONCE + MAX_WORDS - 1], vocab
            )
            keys = [
                _build_phrase_keys(ids, length)[:_WORDS_AT_ONCE]
                for length in range(1, MAX_WORDS + 1)
            ]
            keys = np.concatenate(
                [
                    *keys,
                    _build_phrase_keys(
                        _assign_word_ids(
                            lang_tags[start : start + _WORDS_AT_ONCE], vocab
                        ),
                        1,
                    ),
                ]
            )
            trie.count(keys[keys > 0])
            is_full = len(trie) + _ENTRIES_PER_WORD * len(vocab) >= limits.trie_entries
            if is_full or len(vocab) + 3 * _WORDS_AT_ONCE >= 1 << ID_BITS:
                yield spill()
                trie, vocab = HatTrie(limits.burst_size), {"": 0}
    yield spill()


def _tokenize_with_language(rows: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """Return the language-prefixed words and, separately, their language tags. Empty strings mark phrase boundaries."""
    tokens = split_at_punctuation(pc.ascii_lower(rows["text"]), PHRASE_DELIMITERS)
    is_delimiter = np.isin(
        np.frombuffer(tokens.data, np.uint8)[tokens.starts], list(PHRASE_DELIMITERS)
    )
    is_boundary = np.insert(is_delimiter, tokens.offsets[1:], True)
    positions, doc_indices = (
        np.insert(values, tokens.offsets[1:], 0)
        for values in (np.arange(len(tokens)), tokens.owners())
    )
    separator = pa.scalar("", pa.large_string())
    doc_tags = pc.binary_join_element_wise(rows["lang"], "", "\n").cast(
        pa.large_string()
    )
    lang_tags = doc_tags.take(pa.array(doc_indices, mask=is_boundary))
    words = pc.binary_join_element_wise(
        lang_tags,
        tokens.strings().take(pa.array(positions, mask=is_boundary)),
        separator,
    )
    return words.fill_null(""), lang_tags.fill_null("")


def _assign_word_ids(words: pa.Array, vocab: dict[str, int]) -> np.ndarray:
    encoded = words.dictionary_encode()
    ids = [
        vocab.setdefault(word, len(vocab))
        for word in encoded.dictionary.to_numpy(False)
    ]
    return np.array(ids, np.int64)[encoded.indices.to_numpy()]


def _build_phrase_keys(ids: np.ndarray, length: int) -> np.ndarray:
    """Return the key of the ``length``-word n-gram at each position, or 0 if it spans a phrase boundary."""
    shifted_ids = [
        ids[offset : max(len(ids) - length + 1, 0) + offset] for offset in range(length)
    ]
    keys = sum(
        word_ids << ID_BITS * (MAX_WORDS - 1 - offset)
        for offset, word_ids in enumerate(shifted_ids)
    )
    return keys * np.logical_and.reduce([word_ids > 0 for word_ids in shifted_ids])


def _find_skewed_prefixes(texts: DataFrame, limits: MemoryLimits) -> np.ndarray:
    """Return the hashes of prefixes whose subtrees would dominate their partition, estimated from a sample."""

    def compute_subtree_sizes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in _count_and_spill(batches, limits):
            prefixes, sizes = np.unique(
                run.hashes()[0].view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"prefix": prefixes[sizes > 2], "size": sizes[sizes > 2]}
            )

    sampled_df = texts.sample(_SAMPLED_SHARE, seed=0).mapInArrow(
        compute_subtree_sizes, "prefix long, size long"
    )
    sizes_df = sampled_df.groupBy("prefix").agg(
        (F.sum("size") / _SAMPLED_SHARE).alias("size")
    )
    skewed_df = sizes_df.filter(F.col("size") > limits.partition_bytes / 16).orderBy(
        F.desc("size"), "prefix"
    )
    return (
        skewed_df.limit(MAX_SKEWED_PREFIXES)
        .toArrow()["prefix"]
        .to_numpy()
        .view(np.uint64)
    )


@dataclass(frozen=True)
class _PhrasePartitioner:
    """Assigns phrases to ``2 ** bits`` partitions by prefix, or by all words for the skewed prefixes in ``crowded``."""

    bits: int
    crowded: np.ndarray

    def deal(self, run: _SortedRun, sender: int, settled_bits: int) -> pa.RecordBatch:
        """Split a run by the leading bits of its partition ids, salting the rest by ``sender`` to balance the load."""
        hashes, last_word_hashes = run.hashes()
        skewed_indices = np.flatnonzero(np.isin(hashes, self.crowded))
        hashes[skewed_indices] = mix64(
            hashes[skewed_indices] + last_word_hashes[skewed_indices]
        )
        buckets = (hashes >> np.uint64(64 - settled_bits)).astype(
            np.min_scalar_type(1 << settled_bits)
        )
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        salt_bits = self.bits - settled_bits
        salt = int(mix64(np.array([sender], np.uint64))[0]) % (1 << salt_bits)
        packed = list(run.packed(order[start:end] for start, end in pairwise(offsets)))
        fields = ("spelling", "lengths", "ids", "counts")
        return pa.record_batch(
            {
                "partition": (
                    buckets[order[offsets[:-1]]].astype(np.int64) << salt_bits
                )
                + salt,
                "n_entries": np.diff(offsets),
            }
            | {
                name: pa.array([row[i] for row in packed], pa.binary())
                for i, name in enumerate(fields)
            }
        )


def _merge_runs(
    runs: DataFrame,
    n_tasks: int,
    limits: MemoryLimits,
    finalize: Callable[[_SortedRun, int], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Merge each partition's runs incrementally, then call ``finalize`` with the merged run and the partition id."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_runs, n_pending = [], 0
        for batch in batches:
            for partition, n_entries, *packed in zip(*batch.to_pydict().values()):
                buffered_runs.append(_SortedRun.unpacked(*packed))
                n_pending += n_entries
                if n_pending > max(
                    limits.trie_entries // 2, len(buffered_runs[0].counts)
                ):
                    buffered_runs = [_SortedRun.merged(buffered_runs)]
                    n_pending = 0
        yield finalize(_SortedRun.merged(buffered_runs), partition)

    return (
        runs.repartition(n_tasks, "partition")
        .groupBy("partition")
        .applyInArrow(merge_partition, schema)
    )
