"""Suffix trees for constant-time longest common extension (LCE) queries over a batch of texts.

One tree is built per text using Ukkonen's algorithm (1995). The LCE of two positions is the string depth of the lowest
common ancestor of their leaves, found with a range minimum query over an Euler tour of the tree
(Bender and Farach-Colton, 2000).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardloom.llm.arrays import sizes_to_offsets, run_offsets

# Sentinel that ends every text and sorts before all other symbols.
TERMINATOR = 0


@dataclass(frozen=True)
class SuffixForest:
    """String depths along the Euler tour of all trees (``tour``) and each position's leaf index in it (``visits``).

    Children are visited in symbol order, so ``visits`` also orders a text's suffixes lexicographically.
    """

    tour: np.ndarray
    visits: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> SuffixForest:
        """Build the forest from one or more concatenated texts, each ending in ``TERMINATOR``."""
        parents, depths, label_starts = _build_suffix_trees(
            symbols.tolist(), np.flatnonzero(symbols == TERMINATOR).tolist()
        )
        first_symbols = np.where(
            parents < 0, 0, symbols.take(label_starts + depths[parents], mode="clip")
        )
        entry_times, exit_times = _compute_euler_tour_times(
            parents, np.argsort(parents * (int(symbols.max()) + 1) + first_symbols)
        )
        tour = np.empty(2 * len(parents), np.int32)
        tour[entry_times], tour[exit_times] = depths, np.where(
            parents < 0, 0, depths[parents]
        )
        return cls(tour, entry_times[: len(symbols)])

    def common_extensions(
        self, positions: np.ndarray, other_positions: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at each pair of distinct positions in the same text.

        Each query reads two sparse table entries. Levels are built and consumed one at a time to keep memory linear.
        """
        leaf_times = self.visits[positions], self.visits[other_positions]
        low = np.minimum(*leaf_times)
        high = np.maximum(*leaf_times)
        levels = (np.frexp(high - low)[1] - 1).astype(np.uint8)
        queries_by_level = np.split(
            np.argsort(levels, kind="stable"), np.cumsum(np.bincount(levels))[:-1]
        )
        extensions = np.empty(len(low), np.int64)
        minima = self.tour
        for level, queries in enumerate(queries_by_level):
            width = 1 << level
            extensions[queries] = np.minimum(
                minima[low[queries]], minima[high[queries] - width]
            )
            minima = np.minimum(minima[:-width], minima[width:])
        return extensions


def _build_suffix_trees(
    text: list[int], terminators: list[int]
) -> tuple[np.ndarray, ...]:
    """Return each node's parent (-1 for roots), its string depth, and a start position of its path label.

    Node i is the leaf for the suffix at position i. During construction, ``suffix`` is the longest suffix without a
    leaf, ``active_node`` lies on its path, and ``pending_node`` is a new internal node that still needs a suffix link.
    """
    n = len(text)
    parents = [-1] * n
    depths = [n] * n
    label_starts = list(range(n))
    suffix_links = [0] * n
    children = [None] * n
    suffix = 0
    for terminator in terminators:
        active_node = root = len(parents)
        for column, value in (
            (parents, -1),
            (depths, 0),
            (label_starts, suffix),
            (suffix_links, root),
            (children, {}),
        ):
            column.append(value)
        for end in range(suffix, terminator + 1):
            symbol, pending_node = text[end], 0
            while suffix <= end:
                edges = children[active_node]
                active_edge = text[suffix + depths[active_node]]
                length = end - suffix
                child = edges.get(active_edge)
                if child is None:
                    edges[symbol] = suffix
                    parents[suffix] = suffix_links[pending_node] = active_node
                    pending_node = 0
                elif depths[child] <= length:
                    active_node = child
                    continue
                elif (next_symbol := text[label_starts[child] + length]) == symbol:
                    suffix_links[pending_node] = active_node
                    break
                else:
                    edges[active_edge] = parents[child] = parents[suffix] = (
                        suffix_links[pending_node]
                    ) = split_node = len(parents)
                    parents.append(active_node)
                    depths.append(length)
                    label_starts.append(suffix)
                    suffix_links.append(root)
                    children.append({next_symbol: child, symbol: suffix})
                    pending_node = split_node
                suffix += 1
                active_node = suffix_links[active_node]
    return tuple(
        np.fromiter(column, np.int64, len(column))
        for column in (parents, depths, label_starts)
    )


def _compute_euler_tour_times(
    parents: np.ndarray, node_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's Euler tour entry and exit times. ``node_order`` sorts nodes by parent, then sibling order.

    Subtree and ancestor sums use pointer doubling, so a deep tree needs only a few extra passes.
    """
    jumps = []
    ancestors = parents.copy()
    nodes = np.flatnonzero(parents >= 0)
    while len(nodes):
        jumps.append((nodes.astype(np.int32), ancestors[nodes].astype(np.int32)))
        ancestors[nodes] = ancestors[ancestors[nodes]]
        nodes = nodes[ancestors[nodes] >= 0]

    subtree_steps = np.full(len(parents), 2)
    for descendant, ancestor in jumps:
        np.add.at(subtree_steps, ancestor, subtree_steps[descendant])

    step_offsets = sizes_to_offsets(subtree_steps[node_order])
    sibling_offsets = run_offsets(parents[node_order])
    entry_times = (parents >= 0).astype(np.int64)
    entry_times[node_order] += step_offsets[:-1] - np.repeat(
        step_offsets[sibling_offsets[:-1]], np.diff(sibling_offsets)
    )
    for descendant, ancestor in jumps:
        entry_times[descendant] += entry_times[ancestor]
    return entry_times, entry_times + subtree_steps - 1
