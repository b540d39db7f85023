"""Score documents by the cross-entropy difference between a target model and a background model of the full corpus
(Moore and Lewis, "Intelligent selection of language model training data", 2010).

Both n-gram models use the same tokenization, order, smoothing and vocabulary, which covers every token in the corpus.
Neither model is ever collected on a single node. Documents are encoded once into blocks, and each block queries a
``DistributedCounter`` for the corpus-wide counts of only the n-grams it contains.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    pack,
    pack_ascending,
    run_offsets,
    unpack,
    unpack_ascending,
)
from wardloom.llm.rows import doc_id, group_by_key
from wardloom.llm.tally import REQUEST_SCHEMA, DistributedCounter
from wardloom.llm.text import to_valid_utf8, iter_chunks, split_terms
from wardloom.sources.scratch import materialize

BLOCK_BYTES = 6 * 1024**2
_BLOCKS_PER_TASK = 32
_TOKEN_BATCH_SIZE = 100_000
_END_OF_TEXT = GOLDEN_GAMMA
_BLOCK_SCHEMA = """block long, doc_ids array<long>, in_target binary, sizes binary, vocabulary binary, tokens binary,
    n_target long, n_tokens long"""
_LOSS_SCHEMA = "doc_id long, n_tokens long, target_bits double, background_bits double"


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    *,
    weights: Sequence[float] = (0.9, 0.3),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row with a target model trained on ``in_target`` rows and a background model trained on all rows.

    Returns ``doc_id``, ``n_tokens``, the mean loss per token under each model as ``target_bits`` and
    ``background_bits``, and their difference as ``score``. Lower scores mean the text is more similar to the target.

    Tokens are lowercased terms, punctuation runs and an end-of-text token, identified by 64-bit hashes. ``weights``
    holds one interpolation weight in ``[0, 1)`` per n-gram order. Each order gives that weight to its relative
    frequencies and the remainder to the next lower order, with corpus-wide token frequencies as the base distribution.
    Scoring is leave-one-out: a row's own n-grams are excluded from both models, so that target and non-target rows
    are comparable.

    A null or empty text has only the end-of-text token, and a null ``in_target`` is treated as false. IDs are passed
    through, and duplicate rows are each counted and returned. With no target rows, the target model falls back to the
    base distribution. Empty input returns an empty result.
    """
    if not weights or not all(0 <= weight < 1 for weight in weights):
        raise ValueError(
            "weights needs at least one entry, each from 0 up to but not including 1"
        )
    texts = docs.select(
        doc_id(),
        to_valid_utf8().alias("text"),
        in_target.eqNullSafe(True).alias("in_target"),
    )
    blocks = materialize(
        texts.mapInArrow(
            lambda batches: _encode_blocks(batches, block_bytes), _BLOCK_SCHEMA
        )
    )
    sums = (F.zeroifnull(F.sum(name)) for name in ("n_target", "n_tokens"))
    n_target, n_tokens, n_tasks = blocks.agg(
        *sums, F.ceil(F.count("*") / _BLOCKS_PER_TASK)
    ).first()
    counter = DistributedCounter.for_keys(n_tokens * len(weights), width=2)

    def request_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                block = _Block(batch.slice(row_index, 1), len(weights))
                yield from counter.request(
                    block.number, block.keys, block.counts()
                ).to_batches()

    def score_block(stored: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(stored, len(weights))
        losses = block.losses(counter.totals(responses), (n_target, n_tokens), weights)
        return pa.table(
            [block.doc_ids, block.sizes, *losses],
            ["doc_id", "n_tokens", "target_bits", "background_bits"],
        )

    responses = group_by_key(
        counter.answer(blocks.mapInArrow(request_counts, REQUEST_SCHEMA)),
        "asker",
        n_tasks,
    )
    losses = (
        group_by_key(blocks, "block", n_tasks)
        .cogroup(responses)
        .applyInArrow(score_block, _LOSS_SCHEMA)
    )
    return losses.withColumn("score", F.col("target_bits") - F.col("background_bits"))


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document block, encoding tokens as indices into a per-block vocabulary, most frequent first."""
    block_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunks(batch["text"], block_bytes)
    ):
        terms = split_terms(docs["text"], punctuation=True)
        hashes = np.insert(terms.hashes(), terms.offsets[1:], _END_OF_TEXT)
        vocabulary, token_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts, kind="stable")
        doc_lengths = terms.counts() + 1
        in_target = docs["in_target"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "block": mix64(np.array([next(block_ids)], np.uint64)).view(np.int64),
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "in_target": [pack(in_target)],
                "sizes": [pack(doc_lengths)],
                "vocabulary": [pack_ascending(vocabulary[frequency_order])],
                "tokens": [pack(np.argsort(frequency_order)[token_ids])],
                "n_target": [doc_lengths[in_target].sum()],
                "n_tokens": [doc_lengths.sum()],
            }
        )


class _Block:
    """A decoded block with its distinct n-gram ``keys``.

    ``grams[k]`` holds the index into ``keys`` of the (k + 1)-gram ending at each token.
    """

    def __init__(self, stored: pa.Table | pa.RecordBatch, max_order: int):
        self.number = stored["block"][0].as_py()
        self.doc_ids = stored["doc_ids"][0].values
        self.sizes = unpack(stored["sizes"][0].as_py()).view(np.int64)
        self.in_target = unpack(stored["in_target"][0].as_py()).astype(bool)

        vocabulary = unpack_ascending(stored["vocabulary"][0].as_py())
        token_ids = unpack(stored["tokens"][0].as_py()).astype(np.int32)
        keys, ngrams = [vocabulary], [token_ids]
        for order in range(2, max_order + 1):
            context = np.roll(keys[-1][ngrams[-1]], 1)
            context[sizes_to_offsets(self.sizes)[:-1]] = (
                order  # Start-of-text sentinel for this n-gram order
            )
            unique_keys, indices = np.unique(
                mix64(context * GOLDEN_GAMMA + vocabulary[token_ids]),
                return_inverse=True,
            )
            keys.append(unique_keys)
            ngrams.append(indices.astype(np.int32))
        self.keys, merged_indices = np.unique(np.concatenate(keys), return_inverse=True)
        offsets = sizes_to_offsets([len(unique_keys) for unique_keys in keys])
        self.grams = [
            merged_indices[offset:].astype(np.int32)[indices]
            for offset, indices in zip(offsets, ngrams)
        ]

    def counts(self) -> np.ndarray:
        """Count each key in the block's target documents (row 0) and in all of its documents (row 1)."""
        in_target = np.repeat(self.in_target, self.sizes)
        counts = np.zeros((2, len(self.keys)), np.int64)
        for indices in self.grams:
            counts[0] += np.bincount(indices[in_target], minlength=len(self.keys))
            counts[1] += np.bincount(indices, minlength=len(self.keys))
        return counts

    def losses(
        self, totals: np.ndarray, model_sizes: Sequence[int], weights: Sequence[float]
    ) -> np.ndarray:
        """Return each document's bits per token under both models, given the corpus-wide key counts in ``totals``."""
        offsets = sizes_to_offsets(self.sizes)
        batch_losses = []
        for start, end in itertools.pairwise(
            run_offsets(offsets[:-1] // _TOKEN_BATCH_SIZE)
        ):
            ngrams = [indices[offsets[start] : offsets[end]] for indices in self.grams]
            docs = slice(start, end)
            batch_losses.append(
                _compute_held_out_losses(
                    ngrams,
                    self.sizes[docs],
                    self.in_target[docs],
                    totals,
                    model_sizes,
                    weights,
                )
            )
        return np.hstack(batch_losses)


def _compute_held_out_losses(
    ngrams: list[np.ndarray],
    doc_lengths: np.ndarray,
    in_target: np.ndarray,
    totals: np.ndarray,
    model_sizes: Sequence[int],
    weights: Sequence[float],
) -> np.ndarray:
    """Compute each document's mean leave-one-out loss per token.

    In every two-row array, row 0 is the target model and row 1 is the background model.
    """
    offsets = sizes_to_offsets(doc_lengths)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    in_model = np.array([in_target[doc_indices], np.ones(len(doc_indices), bool)])

    def count_in_other_docs(indices: np.ndarray) -> np.ndarray:
        _, inverse, in_doc_counts = np.unique(
            (doc_indices << 32) | indices, return_inverse=True, return_counts=True
        )
        return totals[:, indices] - in_model * in_doc_counts[inverse]

    counts = [count_in_other_docs(indices) for indices in ngrams]
    probs = totals[1, ngrams[0]] / model_sizes[1]
    context_counts = (
        np.array(model_sizes)[:, None] - in_model * doc_lengths[doc_indices]
    )
    for weight, count in zip(weights, counts):
        probs = np.where(
            context_counts > 0,
            weight * count / np.maximum(context_counts, 1) + (1 - weight) * probs,
            probs,
        )
        # Each n-gram is the next token's context at the next order. Start-of-text counts equal end-of-text counts.
        context_counts = np.roll(count, 1, axis=1)
        context_counts[:, offsets[:-1]] = counts[0][:, offsets[1:] - 1]
    return np.add.reduceat(-np.log2(probs), offsets[:-1], axis=1) / doc_lengths
