"""Binary tries over 64-bit keys, with pairwise search for keys within a Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_BATCH = 1 << 15


class Tries:
    """One path-compressed trie per segment of ``keys``. Segments must be sorted and deduplicated.

    For i below ``len(keys)``, node i is the leaf for key i. Node ``len(keys) + i`` is the branch
    node between keys i and i + 1. ``offsets`` holds the segment boundaries.
    """

    def __init__(self, keys: np.ndarray, offsets: np.ndarray):
        size = len(keys)
        # A node's mask covers its branching bit and all lower bits; its keys share all higher bits.
        suffix_masks = keys ^ np.roll(keys, -1)
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        self._keys = np.tile(keys, 2)
        self._open = np.concatenate([np.zeros_like(keys), suffix_masks])
        self._children = np.zeros((2 * size, 2), np.int64)
        height_keys = np.bitwise_count(suffix_masks).astype(
            np.int64
        ) * size + np.arange(size)

        def find_subtree_roots(spans: np.ndarray) -> np.ndarray:
            splits = np.maximum.reduceat(height_keys, spans.ravel())[::2] % size
            return np.where(spans[:, 0] == spans[:, 1], spans[:, 0], size + splits)

        spans = np.column_stack([offsets[:-1], offsets[1:] - 1])
        self.roots = nodes = find_subtree_roots(spans)
        while (is_branch := nodes >= size).any():
            parents, (first, last) = nodes[is_branch], spans[is_branch].T
            splits = parents - size
            spans = np.column_stack([first, splits, splits + 1, last]).reshape(-1, 2)
            nodes = find_subtree_roots(spans)
            self._children[parents] = nodes.reshape(-1, 2)

    def close_leaves(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the leaf pairs under each node pair within Hamming distance ``max_distance``.

        Both subtrees are traversed together, and a pair is pruned once the prefix bits fixed on
        both sides exceed that distance. A node paired with itself yields each leaf pair once. The
        traversal is depth-first to bound the number of pairs in memory.
        """
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            suffix_masks = self._open[left] | self._open[right]
            distances = np.bitwise_count(
                (self._keys[left] ^ self._keys[right]) & ~suffix_masks
            )
            is_close = distances <= max_distance
            if (is_match := is_close & (suffix_masks == 0) & (left != right)).any():
                yield left[is_match], right[is_match]
            if (should_descend := is_close & (suffix_masks != 0)).any():
                stack.append(self._descend(left[should_descend], right[should_descend]))

    def _descend(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace the higher node of each pair with its two children."""
        left_is_higher = self._open[left] >= self._open[right]
        zero, one = self._children[np.where(left_is_higher, left, right)].T
        lower = np.where(left_is_higher, right, left)
        same = left == right
        return (
            np.concatenate([zero, one, zero[same]]),
            np.concatenate(
                [np.where(same, zero, lower), np.where(same, one, lower), one[same]]
            ),
        )


def label_components(
    num_nodes: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node with its connected component's minimum id, using streaming union-find."""
    parents = np.arange(num_nodes)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
            parents[nodes] = grandparents
        return grandparents

    for left, right in edges:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(num_nodes))
