"""A vectorized HAT-trie (Askitis and Sinha, 2007) for counting n-grams of word ids.

Each key packs up to three ids, with the first in the highest bits; 0 means no word. A trie node range-partitions keys
by the word id at its level. Its children start as hash containers and burst when they grow too large: the container is
split at its median id, and if that id alone has too many keys, it gets its own node keyed on the next word. Rare words
therefore share containers, frequent words get subtrees, and every container stays small enough for the CPU cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wardloom.llm.arrays import GOLDEN_GAMMA, run_offsets

ID_BITS = 21
MAX_WORDS = 3
_EMPTY_SLOT = -1

Entries = tuple[np.ndarray, np.ndarray]


def unpack_keys(keys: np.ndarray) -> np.ndarray:
    """Unpack keys into word ids, with one row per n-gram position."""
    shifts = ID_BITS * np.arange(MAX_WORDS)[::-1]
    return np.array(
        [(keys >> shift & (1 << ID_BITS) - 1).astype(np.int32) for shift in shifts]
    )


class HatTrie:
    """A trie node and its subtree. ``shift`` is the bit offset of this level's word id within a key."""

    def __init__(self, burst_size: int, shift: int = ID_BITS * (MAX_WORDS - 1)):
        self.burst_size, self.shift = burst_size, shift
        self.lowest_ids = [0]
        self.children: list[HatTrie | Container] = [Container()]

    def __len__(self) -> int:
        return sum(map(len, self.children))

    def count(self, keys: np.ndarray) -> None:
        """Increment each key's count once per occurrence in ``keys``."""
        keys = np.sort(keys)
        offsets = run_offsets(keys)
        self.add(keys[offsets[:-1]], np.diff(offsets))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add ``counts`` to the totals for ``keys``, which must be unique and sorted ascending."""
        bounds = [
            *np.searchsorted(keys >> self.shift, self.lowest_ids).tolist(),
            len(keys),
        ]
        for slot in np.flatnonzero(np.diff(bounds))[
            ::-1
        ]:  # Iterate in reverse because bursting inserts slots
            child = self.children[slot]
            key_range = slice(bounds[slot], bounds[slot + 1])
            child.add(keys[key_range] - self._prefix(slot), counts[key_range])
            if isinstance(child, Container) and len(child) > self.burst_size:
                self._burst(slot)

    def subtrees(self) -> Iterator[Entries]:
        """Drain each child's subtree in turn, yielding its sorted keys and their counts."""
        for slot, child in enumerate(self.children):
            keys, counts = child.drain()
            yield keys + self._prefix(slot), counts

    def drain(self) -> Entries:
        """Remove and return all keys and counts, sorted by key."""
        keys, counts = zip(*self.subtrees())
        return np.concatenate(keys), np.concatenate(counts)

    def _prefix(self, slot: int) -> int:
        """Return the key prefix implied by the path to a child, which the child does not need to store."""
        return (
            self.lowest_ids[slot] << self.shift
            if isinstance(self.children[slot], HatTrie)
            else 0
        )

    def _burst(self, slot: int) -> None:
        keys, counts = self.children[slot].drain()
        ids = keys >> self.shift
        median = int(ids[len(ids) // 2])
        needs_subtree = (
            self.shift and 2 * np.count_nonzero(ids == median) > self.burst_size
        )
        if needs_subtree:
            self.lowest_ids[slot + 1 : slot + 1] = [median, median + 1]
            self.children[slot + 1 : slot + 1] = [
                HatTrie(self.burst_size, self.shift - ID_BITS),
                Container(),
            ]
        else:
            self.lowest_ids.insert(slot + 1, median)
            self.children.insert(slot + 1, Container())
        self.add(keys, counts)


class Container:
    """A hash table of keys and counts with linear probing and a maximum load factor of 0.5."""

    def __init__(self) -> None:
        self._allocate(1)

    def __len__(self) -> int:
        return self._size

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add ``counts`` to the totals for ``keys``, which must be unique."""
        if 2 * (self._size + len(keys)) > len(self._keys):
            old_entries = self._entries()
            self._allocate(self._size + len(keys))
            self.add(*old_entries)
        slots = (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)
        while len(keys):
            free = np.flatnonzero(self._keys[slots] == _EMPTY_SLOT)
            self._keys[slots[free]] = keys[
                free
            ]  # If several keys collide on a slot, only one is stored
            is_match = self._keys[slots] == keys
            self._size += np.count_nonzero(is_match[free])
            matched = np.flatnonzero(is_match)
            collided = np.flatnonzero(~is_match)
            self._counts[slots[matched]] += counts[matched]
            keys = keys[collided]
            counts = counts[collided]
            slots = slots[collided] + 1 & len(self._keys) - 1

    def drain(self) -> Entries:
        """Remove and return all keys and counts, sorted by key."""
        keys, counts = self._entries()
        self._allocate(1)
        order = np.argsort(keys)
        return keys[order], counts[order]

    def _entries(self) -> Entries:
        occupied = np.flatnonzero(self._keys != _EMPTY_SLOT)
        return self._keys[occupied], self._counts[occupied]

    def _allocate(self, n_keys: int) -> None:
        self._bits, self._size = (2 * int(n_keys) - 1).bit_length(), 0
        self._keys, self._counts = np.full(1 << self._bits, _EMPTY_SLOT), np.zeros(
            1 << self._bits, np.int64
        )
