"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho, Dietzfelbinger).

Keys are hashed into buckets with an average size of two. Each bucket stores a *pilot*: a value
that, when hashed with the bucket's keys, maps them to collision-free slots. A singleton bucket
stores its slot directly, encoded as a negative number. As a result, n keys fill exactly n slots
and a lookup reads a single pilot.

Each key is represented by two independent unsigned 64-bit hashes: a routing hash that selects its
bucket, and a fingerprint.
"""

from __future__ import annotations

import numpy as np

from clickpath.llm.arrays import mix64

PILOT_TYPE = np.dtype("<i4")

_MAX_PILOT = 100_000


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets (one pilot each) for ``num_keys`` keys."""
    return num_keys // 2 + 1


def find_pilots(routing_hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find a collision-free pilot for each bucket.

    The largest buckets are placed first, while most slots are free. Buckets of equal size are
    processed as one batch.
    """
    num_keys = len(routing_hashes)
    buckets = (routing_hashes % bucket_count(num_keys)).astype(np.int64)
    grouped_fingerprints = fingerprints[np.argsort(buckets)]
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    pilots = np.zeros(len(bucket_sizes), PILOT_TYPE)
    occupied = np.zeros(num_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            pilots[pending] += 1
            if pilots[pending[0]] > _MAX_PILOT:
                raise ValueError("two keys have the same hashes")
            keys = grouped_fingerprints[
                bucket_starts[pending, None] + np.arange(bucket_size)
            ]
            candidate_slots = compute_slots(pilots[pending, None], keys, num_keys)
            is_first_occurrence = np.zeros(candidate_slots.shape, bool)
            is_first_occurrence.flat[
                np.unique(candidate_slots, return_index=True)[1]
            ] = True
            is_collision_free = (is_first_occurrence & ~occupied[candidate_slots]).all(
                axis=1
            )
            occupied[candidate_slots[is_collision_free]] = True
            pending = pending[~is_collision_free]
    pilots[bucket_sizes == 1] = -1 - np.flatnonzero(~occupied)
    return pilots


def compute_slots(
    pilots: np.ndarray, fingerprints: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot. Unknown keys map to an arbitrary slot."""
    displaced = mix64(fingerprints ^ mix64(pilots.astype(np.uint64))) % num_slots
    return np.where(pilots < 0, -1 - pilots, displaced.astype(np.int64))
