"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting". Only the suffixes that
start on the cover, about one in eight, are fully ranked. Any two positions reach sampled suffixes
at some small common offset, so suffixes that share their first ``PERIOD`` bytes can be ordered
with a single rank comparison, regardless of the length of their common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from clickpath.llm.arrays import sliding_view, run_bounds, run_starts

# A perfect difference set: every remainder modulo the period is a difference of two members.
PERIOD = 73
COVER = (0, 1, 3, 7, 15, 31, 36, 54, 63)

BUCKET_SUFFIXES = 4096

_ON_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
# Smallest offset that moves two positions onto the cover, indexed by the positions modulo PERIOD.
_STEP_TO_COVER = (_ON_COVER[:, None, :] & _ON_COVER[None, :, :]).argmax(axis=2)
_PLACE_IN_COVER = np.cumsum(_ON_COVER[0]) - 1


def iter_sorted_buckets(
    text: np.ndarray, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the suffix array for the start positions in ``suffixes``, one bucket at a time.

    Suffixes are range-partitioned on their first eight bytes. Sort keys are materialized for only
    one bucket at a time.
    """
    prefixes = sliding_view(np.append(text, np.zeros(PERIOD, np.uint8)), f"S{PERIOD}")
    ranks = _rank_sample(prefixes)
    bucket_keys = sliding_view(text, ">u8")[suffixes].astype(np.uint64)
    key_order = np.argsort(bucket_keys)
    starts = run_bounds(bucket_keys[key_order])[:-1]
    splitters = starts[run_starts(starts // bucket_size)]
    for bucket in np.split(suffixes[key_order], splitters)[1:]:
        order, is_run_start = _sort(prefixes[bucket])
        yield _resolve_ties(bucket[order], is_run_start, ranks)


def find_repeated_prefixes(
    text: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over ``text`` marking ``suffixes`` that share their first ``length`` bytes.

    Suffixes with a common prefix are adjacent in the suffix array.
    """
    prefixes = sliding_view(text, f"S{length}")
    is_repeated = np.zeros(len(text), bool)
    prev_suffix = suffixes[:0]
    for bucket in iter_sorted_buckets(text, suffixes):
        neighbours = np.concatenate([prev_suffix, bucket])
        is_repeated[neighbours[_is_tied(run_starts(prefixes[neighbours]))]] = True
        prev_suffix = bucket[-1:]
    return is_repeated


def _rank_sample(prefixes: np.ndarray) -> np.ndarray:
    """Rank the suffixes on the cover, using prefix doubling to break ties."""
    sample = np.add.outer(np.arange(0, len(prefixes), PERIOD), COVER).ravel()
    order, is_run_start = _sort(prefixes[sample[sample < len(prefixes)]])
    size, step = len(order), len(COVER)
    ranks = np.empty(size, np.int64)
    positions = np.arange(size)
    while len(order):
        ranks[order] = np.maximum.accumulate(np.where(is_run_start, positions, 0))
        tied = _is_tied(is_run_start)
        order, positions = order[tied], positions[tied]
        # When the step goes past the end of two suffixes, the shorter one sorts first.
        next_ranks = np.where(
            order + step < size, ranks.take(order + step, mode="clip"), -1 - order
        )
        permutation, is_run_start = _sort(ranks[order] * 2 * size + next_ranks)
        order, step = order[permutation], 2 * step
    return ranks


def _resolve_ties(
    suffixes: np.ndarray, is_run_start: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Quicksort all runs of equal prefixes at once, comparing by sample rank."""

    def get_ranks(positions: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(positions, PERIOD)
        return ranks[periods * len(COVER) + _PLACE_IN_COVER[remainders]]

    indices = np.arange(len(suffixes))
    while (tied := _is_tied(is_run_start)).any():
        indices = indices[tied]
        run_ids = np.cumsum(is_run_start[tied]) - 1
        starts = suffixes[indices]
        bounds = run_bounds(run_ids)
        pivots = starts[(bounds[:-1] + bounds[1:]) // 2][run_ids]
        step = _STEP_TO_COVER[starts % PERIOD, pivots % PERIOD]
        order, is_run_start = _sort(
            3 * run_ids + np.sign(get_ranks(starts + step) - get_ranks(pivots + step))
        )
        suffixes[indices] = starts[order]
    return suffixes


def _sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and a mask marking the start of each run of equal keys."""
    order = np.argsort(keys, kind="stable")
    return order, run_starts(keys[order])


def _is_tied(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))
