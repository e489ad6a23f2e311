"""Pack documents into training sequences using best-fit decreasing bin packing.

As in Ding et al., "Fewer Truncations Improve Language Modeling", only documents longer than a
sequence are split. Chunks are hash-partitioned into groups of bounded size, so every group has a
similar length distribution and packs about as efficiently as the full dataset would. Packing tasks
receive only chunk lengths, never token ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickpath.llm import arrays
from clickpath.llm.columns import (
    attach_per_row,
    valid_utf8_text,
    compute_partition_offsets,
    unwrap_docs,
)
from clickpath.llm.encoding import ENCODE_BYTES, ID_TYPE, task_encoder
from clickpath.llm.runtime import Batches, Columns, map_batches, stage

SEQUENCE_TOKENS = 2048


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into full-size chunks and a remainder.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian 32-bit) and ``doc_tokens``. A null or empty text yields one chunk
    containing only ``end_id``. Every row is tokenized, even if its id is null or duplicated.
    Other columns are ignored.
    """
    texts_df = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_batches(
        texts_df, _cut, schema, path=tokenizer_path, end_id=end_id, capacity=capacity
    )


def pack(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    chunks_per_group: int = 50_000,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequence ids are consecutive from 0, and each sequence is filled contiguously from offset 0.
    A task packs about ``chunks_per_group`` chunks at a time. Chunks of equal length are placed in
    read order, and duplicate rows are placed separately. A length that is null, or not between 1
    and ``capacity``, fails the job. Existing ``sequence_id`` and ``offset`` columns are replaced.
    Empty input produces empty output.
    """
    indexed_df = stage(
        chunks_df.select(
            monotonically_increasing_id().alias("piece"), struct("*").alias("doc")
        )
    )
    num_groups = max(1, math.ceil(indexed_df.count() / chunks_per_group))
    lengths_df = (
        indexed_df.select(
            pmod(xxhash64("piece"), num_groups).alias("group"), "piece", "doc.length"
        )
        .repartition(num_groups, "group")
        .sortWithinPartitions("group", desc("length"), "piece")
    )
    schema = "group long, piece long, window long, offset long"
    assignments_df = stage(
        map_batches(lengths_df, _pack_groups, schema, capacity=capacity)
    )
    group_offsets_df = compute_partition_offsets(
        assignments_df, "group", F.max("window") + 1, "first"
    )
    return unwrap_docs(
        attach_per_row(
            indexed_df, assignments_df.join(group_offsets_df, "group"), ["piece"]
        ),
        sequence_id=col("first") + col("window"),
        offset=col("offset"),
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and chunk ``offsets``.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_ids = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences_df.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


class OpenWindows:
    """Partially filled windows (bins), indexed by free space with a range-maximum segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, free_space: int) -> None:
        """Add a window that can hold ``free_space`` more tokens."""
        self._windows[free_space].append(window)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length``; return it and its free space, or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        window = self._windows[free_space].pop()
        if not self._windows[free_space]:
            self._set(free_space, 0)
        return window, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def pack_best_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield ``(window, offset)`` for each length, opening a new window only if none has space."""
    open_windows = OpenWindows(capacity)
    num_windows = 0
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens has no place in a window of {capacity}"
            )
        window, free_space = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window + 1)
        if free_space > length:
            open_windows.add(window, free_space - length)
        yield window, capacity - free_space


def _cut(batches: Batches, path: str, end_id: int, capacity: int) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "text", ENCODE_BYTES):
        ids, bounds = task_encoder(path).encode(batch["text"], end_id)
        doc_lengths = np.diff(bounds)
        chunk_counts = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = arrays.concat_ranges(0, chunk_counts) * capacity
        chunk_bounds = np.append(bounds[row_indices] + starts, len(ids))
        chunks = arrays.unflatten_bytes(ids, chunk_bounds)
        yield batch["doc_id"].take(row_indices), starts, np.diff(
            chunk_bounds
        ), chunks, doc_lengths[row_indices]


def _pack_groups(batches: Batches, capacity: int) -> Iterator[Columns]:
    for group in arrays.rebatch_by_group(batches, "group"):
        windows, offsets = zip(*pack_best_fit(group["length"].to_pylist(), capacity))
        yield group["group"], group["piece"], windows, offsets
