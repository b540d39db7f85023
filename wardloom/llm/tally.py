"""Compute exact corpus-wide counts of 64-bit keys and return them to the document blocks that contain those keys.

A corpus has about as many n-grams as words, too many to shuffle as rows or to broadcast. Instead, each block of
documents pre-aggregates its keys, so even a hot key takes one entry per block, and sends them sorted and packed to
range-partitioned groups. Each group sums the counts it receives and responds in each sender's key order, so responses
do not need to include the keys.

With a very large number of groups, each request would be tiny. Keys are then routed over multiple hops, as in a
butterfly network: each hop resolves up to ``hop_bits`` more bits of the group ID and merges the partial counts. This
keeps group size and fan-in constant regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardloom.llm.arrays import (
    sizes_to_offsets,
    pack,
    pack_ascending,
    run_offsets,
    unpack,
    unpack_ascending,
)
from wardloom.llm.rows import group_by_key

REQUEST_SCHEMA = "sender long, receiver long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, answerer long, totals binary"
KEYS_PER_GROUP = 1 << 20
_GROUPS_PER_TASK = 32


@dataclass(frozen=True)
class DistributedCounter:
    """Counter with ``2 ** bits`` groups and ``width`` counts per key. Keys and block IDs must be evenly distributed."""

    bits: int
    width: int = 1
    hop_bits: int = 11

    @classmethod
    def for_keys(cls, n_keys: int, width: int = 1) -> DistributedCounter:
        """Create a counter sized for up to about ``n_keys`` keys across all blocks."""
        return cls(max((n_keys // KEYS_PER_GROUP).bit_length(), 3), width)

    def request(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Build a block's ``REQUEST_SCHEMA`` rows from its ascending distinct keys and ``width`` rows of counts."""
        remaining_bits = self._open_bits(hop)
        prefixes = keys >> (64 - self.bits + remaining_bits)
        offsets = run_offsets(prefixes)
        key_slices = [slice(*bounds) for bounds in pairwise(offsets)]
        return pa.table(
            {
                "sender": np.full(len(key_slices), sender, np.int64),
                "receiver": (prefixes[offsets[:-1]].astype(np.int64) << remaining_bits)
                + sender % (1 << remaining_bits),
                "keys": pa.array(
                    [pack_ascending(keys[key_slice]) for key_slice in key_slices],
                    pa.binary(),
                ),
                "counts": pa.array(
                    [pack(counts[:, key_slice]) for key_slice in key_slices],
                    pa.binary(),
                ),
            }
        )

    def answer(self, requests_df: DataFrame, hop: int = 1) -> DataFrame:
        """Aggregate all requests and return the responses. Pass each block's rows, keyed by ``asker``, to ``totals``."""
        n_partitions = 2**self.bits // _GROUPS_PER_TASK
        grouped = group_by_key(requests_df, "receiver", n_partitions)
        if not self._open_bits(hop):
            return grouped.applyInArrow(
                lambda requests: self._reply(requests, None), _RESPONSE_SCHEMA
            )

        def forward(requests: pa.Table) -> pa.Table:
            keys, counts, _ = self._add_up(requests)
            return self.request(requests["receiver"][0].as_py(), keys, counts, hop + 1)

        next_hop_responses = group_by_key(
            self.answer(grouped.applyInArrow(forward, REQUEST_SCHEMA), hop + 1),
            "asker",
            n_partitions,
        )
        return grouped.cogroup(next_hop_responses).applyInArrow(
            lambda left, right: self._reply(left, right), _RESPONSE_SCHEMA
        )

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Return the corpus-wide counts for one block's keys, in the same shape as the counts it sent."""
        return self._unpack_counts(responses.sort_by("answerer")["totals"])

    def _open_bits(self, hop: int) -> int:
        return max(self.bits - hop * self.hop_bits, 0)

    def _unpack_counts(self, packed: pa.ChunkedArray) -> np.ndarray:
        count_arrays = [
            unpack(blob).view(np.int64).reshape(self.width, -1)
            for blob in packed.to_pylist()
        ]
        return np.hstack([np.empty((self.width, 0), np.int64), *count_arrays])

    def _add_up(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return a group's distinct keys, their summed counts, and each request's indices into those keys."""
        key_arrays = [unpack_ascending(blob) for blob in requests["keys"].to_pylist()]
        keys, inverse = np.unique(np.concatenate(key_arrays), return_inverse=True)
        sums = np.array(
            [
                np.bincount(inverse, counts)
                for counts in self._unpack_counts(requests["counts"])
            ],
            np.int64,
        )
        return (
            keys,
            sums,
            np.split(
                inverse,
                sizes_to_offsets([len(key_array) for key_array in key_arrays])[1:-1],
            ),
        )

    def _reply(
        self, requests: pa.Table, next_hop_responses: pa.Table | None
    ) -> pa.Table:
        _, sums, indices_by_request = self._add_up(requests)
        totals = sums if next_hop_responses is None else self.totals(next_hop_responses)
        packed = [pack(totals[:, indices]) for indices in indices_by_request]
        return pa.table(
            {
                "asker": requests["sender"],
                "answerer": requests["receiver"],
                "totals": packed,
            }
        )
