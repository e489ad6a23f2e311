"""NumPy views of Arrow batches, for the work that is done inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets that bound each string."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Undo ``flat_bytes``, without a copy. ``bounds`` count elements of ``data``."""
    offsets = bounds.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """For every offset, the value of type ``dtype`` that starts there; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        for start, end in pairwise(run_bounds((np.cumsum(sizes) - sizes) // max_bytes)):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``column`` to about ``rows`` rows, splitting no group."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        starts = run_bounds(rest[column].to_numpy())[:-1]
        cuts = starts[run_starts(starts // rows)]
        for start, end in pairwise(cuts):
            yield rest.slice(start, end - start)
        rest = rest.slice(cuts.max(initial=0))
    if rest:
        yield rest


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The offsets that bound the runs of equal values."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]`` on, for all i, end to end."""
    shifts = (starts + counts - counts.cumsum()).repeat(counts)
    return shifts + np.arange(len(shifts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
