"""SimHash fingerprints of sliding windows, and multi-index search by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickpath.llm.arrays import concat_ranges

BLOCKS, BLOCK_BITS = 4, 16

# 64 bit-sliced counters per window: bit j of plane p is bit p of the count for hash bit j.
BitPlanes = list[np.ndarray]

# Up to this many fingerprints, a brute-force comparison is cheaper than posting list lookups.
_FEW_FINGERPRINTS = 32

_BLOCK_VALUES = np.arange(1 << BLOCK_BITS, dtype=np.uint16)
_BLOCK_FLAGS = (1 << np.arange(BLOCKS)).astype(np.uint8)


def window_fingerprints(
    hashes: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield the SimHash (bitwise majority) of every sliding window, for each size that fits.

    ``window_sizes`` must be ascending. Counts are built incrementally from the previous size, so
    each window costs a few word operations regardless of its length.
    """
    levels, counts, covered = [[hashes]], [], 0
    for size in window_sizes:
        if size > len(hashes):
            return
        while covered < size:
            power = (size - covered).bit_length() - 1
            for level in range(len(levels), power + 1):
                half = [plane.copy() for plane in levels[-1]]
                levels.append(
                    _add_shifted_counts(half, levels[-1], 2 ** (level - 1), 2**level)
                )
            counts = _add_shifted_counts(
                counts, levels[power], covered, covered + (1 << power)
            )
            covered += 1 << power
        yield _exceeds(counts, size // 2)


class HammingIndex:
    """Finds all fingerprints within a Hamming radius (Norouzi et al., "Multi-Index Hashing").

    Fingerprints are split into four blocks, and the radius is divided among them so that any match
    is within the block radius in at least one block. Each fingerprint is indexed under every block
    value within those radii.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flags = np.zeros(1 << BLOCK_BITS, np.uint8)
        keys, postings = [], []
        for block, values in enumerate(
            fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
        ):
            block_radius = (radius - block) // BLOCKS
            flip_masks = _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= block_radius]
            neighbors = np.bitwise_xor.outer(values, flip_masks).ravel()
            flags[neighbors] |= _BLOCK_FLAGS[block]
            keys.append(neighbors.astype(np.int64) * BLOCKS + block)
            postings.append(
                np.repeat(np.arange(len(values), dtype=np.int32), len(flip_masks))
            )
        self._listed = pa.array(flags)
        keys = np.concatenate(keys)
        self._owners = np.concatenate(postings)[np.argsort(keys)]
        self._keys, self._counts = np.unique(keys, return_counts=True)
        self._firsts = np.cumsum(self._counts) - self._counts

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of each match, once per matching block."""
        values = queries.view(np.uint16)
        # Unlike NumPy, Arrow looks up 16-bit indices without upcasting them first.
        flags = pc.array_take(
            self._listed, pa.array(values), boundscheck=False
        ).to_numpy()
        flags = flags.view(np.uint32) & _BLOCK_FLAGS.view(np.uint32)
        (candidates,) = (flags != 0).nonzero()
        if len(self._fingerprints) <= _FEW_FINGERPRINTS:
            distances = np.bitwise_count(
                self._fingerprints[:, None] ^ queries[candidates]
            )
            candidates = candidates[(distances <= self._radius).any(axis=0)]
        if not len(candidates):
            return candidates, candidates
        (hits,) = (flags[candidates].view(np.uint8) != 0).nonzero()
        keys = (
            queries[candidates].view(np.uint16)[hits].astype(np.int64) * BLOCKS
            + hits % BLOCKS
        )
        key_idx = self._keys.searchsorted(keys)
        counts = self._counts[key_idx]
        query_idx = candidates[hits // BLOCKS].repeat(counts)
        fp_idx = self._owners[concat_ranges(self._firsts[key_idx], counts)]
        is_match = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[fp_idx])
            <= self._radius
        )
        return query_idx[is_match], fp_idx[is_match]


def _add_shifted_counts(
    counts: BitPlanes, addend: BitPlanes, shift: int, max_count: int
) -> BitPlanes:
    """Add ``addend`` at window ``i + shift`` to ``counts`` at each window ``i``, in place."""
    addend = [plane[shift:] for plane in addend]
    counts = [plane[: len(addend[0])] for plane in counts]
    counts += [
        np.zeros_like(addend[0]) for _ in range(len(counts), max_count.bit_length())
    ]
    carry = counts[0] & addend[0]
    carry_out = np.empty_like(addend[0])
    counts[0] ^= addend[0]
    for bit, plane in enumerate(counts[1:], 1):
        np.bitwise_and(plane, carry, out=carry_out)
        plane ^= carry
        if bit < len(addend):
            carry_out |= plane & addend[bit]
            plane ^= addend[bit]
        carry, carry_out = carry_out, carry
    return counts


def _exceeds(counts: BitPlanes, limit: int) -> np.ndarray:
    """Return a bitmask of the counts above ``limit``, comparing from its lowest zero bit upward."""
    start_bit = (~limit & limit + 1).bit_length() - 1
    mask = counts[start_bit].copy()
    for bit, plane in enumerate(counts[start_bit + 1 :], start_bit + 1):
        (np.bitwise_and if limit >> bit & 1 else np.bitwise_or)(mask, plane, out=mask)
    return mask
