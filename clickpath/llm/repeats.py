"""Suffix-array deduplication: remove every long substring that occurs more than once in a corpus.

A corpus has one suffix per byte, far too many to shuffle individually. Instead:

1. Each suffix is bucketed by the minimizer of its first ``min_bytes`` bytes: the minimum hash of
   the shorter, fixed-length substrings in them. Suffixes with the same prefix share a bucket, as
   do most adjacent suffixes in a text, which are shuffled together as one *run*.
2. A bucket with a single run whose suffixes cannot match each other needs no sorting. Hashes alone
   detect this, so most text is filtered out before the sort.
3. Oversized buckets are deduplicated to one copy of each run and split using longer substrings,
   until all buckets are small.
4. Tasks build the buckets' suffix arrays one block at a time, using a difference cover to break
   ties on long common prefixes. Suffixes with equal prefixes are then adjacent.

Hashes only determine where a suffix is sorted. Removal is based on exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from clickpath.llm import arrays
from clickpath.llm.columns import (
    KEY_TYPE,
    attach_per_row,
    wrap_with_key,
    row_key,
    unwrap_docs,
    text_or_empty,
)
from clickpath.llm.runtime import Batches, Columns, map_batches, stage
from clickpath.llm.salting import salted_join
from clickpath.llm.suffix_array import find_repeated_prefixes

SEGMENT_SUFFIXES = 1 << 16
MAX_RUN_SUFFIXES = 512

_SCAN_BYTES = 1 << 16
_RUNS_PER_BLOCK = 4096
# Each split of an oversized bucket shrinks the minimizer window (``choices``) by this factor.
_NARROWING = 12
_SPANS_SCHEMA = f"key {KEY_TYPE}, start long, end long"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, max_bucket: int = 2000
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` UTF-8 bytes.

    Matches may overlap or occur within the same text, but never cross document boundaries. All
    occurrences are removed, including the first. ``max_bucket`` limits the number of runs sorted
    together and does not affect the result.

    Every row is returned with ``removed_spans`` (maximal byte ranges from ``start`` to ``end``),
    ``kept_bytes``, and those bytes decoded as ``text``, where a truncated character becomes U+FFFD.
    Existing columns with these names are replaced. Null text is treated as empty, and texts shorter
    than ``min_bytes`` are left intact. Duplicate rows match each other regardless of their ids.
    Empty input produces empty output.
    """
    spans_df = find_repeated_spans(docs, min_bytes, max_bucket)
    joined_df = attach_per_row(wrap_with_key(docs), spans_df, ["key"], "left").select(
        "doc",
        text_or_empty("doc.text").cast("binary").alias("data"),
        coalesce("spans", array()).alias("spans"),
    )
    retained_slices = zip_with(
        array_prepend("spans.end", lit(0).cast("long")),
        array_append("spans.start", F.length("data").cast("long")),
        lambda start, end: _slice_data(start, end - start).cast("string"),
    )
    joined_df = joined_df.withColumn("kept", array_join(retained_slices, ""))
    return unwrap_docs(
        joined_df,
        text=make_valid_utf8("kept"),
        kept_bytes=col("kept").cast("binary"),
        removed_spans=col("spans"),
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, max_bucket: int = 2000
) -> DataFrame:
    """Return the ``key`` and sorted maximal ``spans`` of each document that contains repeats."""
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    choices = min_bytes - min_bytes // 4
    runs_df = _find_candidate_runs(
        _split_into_segments(docs, min_bytes), min_bytes, choices
    )
    bucketed_df, duplicate_span_dfs = _split_oversized_buckets(
        runs_df, min_bytes, choices, max_bucket
    )
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    matches_df = map_batches(
        sorted_df, _sort_blocks, _SPANS_SCHEMA, min_bytes=min_bytes
    )
    spans_df = (
        reduce(DataFrame.unionByName, duplicate_span_dfs, matches_df)
        .dropna(subset="key")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("pieces"))
    )
    return stage(spans_df.select("key", _merge_spans(col("pieces")).alias("spans")))


def _split_into_segments(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded segments that overlap so every ``min_bytes`` prefix fits in one."""
    texts_df = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    starts = sequence(lit(0), F.length("data") - min_bytes, lit(SEGMENT_SUFFIXES))

    def build_segment(start: Column) -> Column:
        data = _slice_data(start, lit(SEGMENT_SUFFIXES + min_bytes - 1))
        return struct(start.cast("long").alias("start"), data.alias("data"))

    eligible_df = texts_df.filter(F.length("data") >= min_bytes)
    return eligible_df.select("key", inline(transform(starts, build_segment)))


def _find_candidate_runs(
    segments_df: DataFrame, min_bytes: int, choices: int
) -> DataFrame:
    """Return the ``key``, ``start``, ``bucket`` and ``data`` of runs that may contain a repeat."""
    schema = (
        f"key {KEY_TYPE}, start long, offset int, size int, bucket long, weight int"
    )
    locations_df = map_batches(
        segments_df, _locate_stretches, schema, min_bytes=min_bytes, choices=choices
    )
    shared_buckets_df = stage(
        locations_df.groupBy("bucket")
        .agg(F.sum("weight").alias("count"))
        .filter("count > 1")
    )
    candidates_df = stage(
        salted_join(
            locations_df, shared_buckets_df, shared_buckets_df, "semi", attach_per_row
        )
        .groupBy("key", "start")
        .agg(
            sort_array(collect_set(struct("offset", "size", "bucket"))).alias("places")
        )
    )

    def build_run(location: Column) -> Column:
        return struct(
            (col("start") + location["offset"]).alias("start"),
            location["bucket"].alias("bucket"),
            _slice_data(location["offset"], location["size"]).alias("data"),
        )

    joined_df = attach_per_row(segments_df, candidates_df, ["key", "start"])
    return stage(joined_df.select("key", inline(transform("places", build_run))))


def _split_oversized_buckets(
    runs_df: DataFrame, min_bytes: int, choices: int, max_bucket: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized buckets; return the rebucketed runs and the spans of deduplicated runs.

    A duplicate run is a repeat in its entirety. One representative is retained with a null key so
    that other runs can still match it.
    """
    small_bucket_dfs, duplicate_span_dfs = [], []
    while True:
        oversized_df = stage(
            runs_df.groupBy("bucket").count().filter(col("count") > max_bucket)
        )
        small_bucket_dfs.append(
            salted_join(runs_df, oversized_df, oversized_df, "anti")
        )
        if oversized_df.isEmpty():
            break
        runs_to_split_df = salted_join(runs_df, oversized_df, oversized_df, "semi")
        distinct_runs_df = stage(
            runs_to_split_df.groupBy("bucket", "data").agg(
                F.min(struct("key", "start")).alias("first"), count("*").alias("count")
            )
        )
        end = col("start") + F.length("data")
        duplicate_counts_df = distinct_runs_df.filter("count > 1").drop("first")
        duplicates_df = salted_join(
            runs_to_split_df, duplicate_counts_df, duplicate_counts_df, "semi"
        )
        duplicate_span_dfs.append(
            duplicates_df.select("key", "start", end.alias("end"))
        )
        key = when(col("count") == 1, col("first.key"))
        runs_df = distinct_runs_df.select(
            key.alias("key"), "first.start", "bucket", "data"
        )
        if choices == 1:
            small_bucket_dfs.append(runs_df)
            break
        choices = max(1, choices // _NARROWING)
        schema = f"key {KEY_TYPE}, start long, bucket long, data binary"
        runs_df = stage(
            map_batches(
                runs_df, _cut_stretches, schema, min_bytes=min_bytes, choices=choices
            )
        )
    return reduce(DataFrame.unionByName, small_bucket_dfs), duplicate_span_dfs


def _locate_stretches(
    batches: Batches, min_bytes: int, choices: int
) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "data", _SCAN_BYTES):
        data, bounds = arrays.flatten_bytes(batch["data"])
        hashes = _substring_hashes(data, min_bytes - choices + 1)
        row_indices, offsets, sizes, buckets = _compute_suffix_runs(
            hashes, bounds, min_bytes, choices
        )
        # A run whose minimizer occurs more than once may match itself, so it gets a weight of 2.
        sorted_hashes = np.sort(hashes[hashes <= buckets.max(initial=0)])
        weights = 1 + np.isin(buckets, sorted_hashes[~arrays.run_starts(sorted_hashes)])
        segment_keys = batch.select(["key", "start"]).take(row_indices)
        yield *segment_keys.columns, offsets - bounds[row_indices], sizes, buckets.view(
            np.int64
        ), weights


def _cut_stretches(batches: Batches, min_bytes: int, choices: int) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "data", _SCAN_BYTES):
        data, bounds = arrays.flatten_bytes(batch["data"])
        hashes = _substring_hashes(data, min_bytes - choices + 1)
        row_indices, offsets, sizes, buckets = _compute_suffix_runs(
            hashes, bounds, min_bytes, choices
        )
        starts = batch["start"].to_numpy()[row_indices] + offsets - bounds[row_indices]
        run_bytes = [
            data[start:end].tobytes() for start, end in zip(offsets, offsets + sizes)
        ]
        yield batch["key"].take(row_indices), starts, buckets.view(np.int64), run_bytes


def _compute_suffix_runs(
    hashes: np.ndarray, bounds: np.ndarray, min_bytes: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, offset, size and bucket of each run of suffixes sharing a bucket."""
    minimizers = _rolling_reduce(
        hashes, choices, lambda left, right, _: np.minimum(left, right)
    )
    ends = np.maximum(bounds[1:] - min_bytes + 1, bounds[:-1])
    split_points = np.unique(
        np.concatenate([arrays.run_bounds(minimizers), bounds, ends])
    )
    run_counts = -(-np.diff(split_points) // MAX_RUN_SUFFIXES)
    offsets = (
        np.repeat(split_points[:-1], run_counts)
        + arrays.concat_ranges(0, run_counts) * MAX_RUN_SUFFIXES
    )
    sizes = np.diff(offsets, append=split_points[-1]) + min_bytes - 1
    row_indices = np.searchsorted(bounds, offsets, side="right") - 1
    in_bounds = offsets < ends[row_indices]
    return (
        row_indices[in_bounds],
        offsets[in_bounds],
        sizes[in_bounds],
        minimizers[offsets[in_bounds]],
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    factors = arrays.mix64(np.arange(1, length + 1, dtype=np.uint64)) | 1
    values = (data.astype(np.uint64) + 1) * factors[0]
    return _rolling_reduce(
        values, length, lambda left, right, width: left * factors[width] + right
    )


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def _sort_blocks(batches: Batches, min_bytes: int) -> Iterator[Columns]:
    """Find repeated spans in blocks of complete buckets. Identical runs are sorted only once."""
    for block in arrays.rebatch_by_group(batches, "bucket", _RUNS_PER_BLOCK):
        encoded = block["data"].dictionary_encode()
        text, bounds = arrays.flatten_bytes(encoded.dictionary)
        dict_indices = encoded.indices.to_numpy()
        suffix_counts = np.diff(bounds) - min_bytes + 1
        suffixes = arrays.concat_ranges(bounds[:-1], suffix_counts)
        is_repeated = find_repeated_prefixes(text, suffixes, min_bytes)
        is_repeated[suffixes] |= np.repeat(np.bincount(dict_indices) > 1, suffix_counts)

        split_points = np.union1d(arrays.run_bounds(is_repeated), bounds)
        first_suffixes = split_points[:-1][is_repeated[split_points[:-1]]]
        last_suffixes = split_points[1:][is_repeated[split_points[:-1]]] - 1
        span_offsets = np.searchsorted(first_suffixes, bounds)
        spans_per_row = np.diff(span_offsets)[dict_indices]
        row_indices = np.repeat(np.arange(len(block)), spans_per_row)
        span_indices = arrays.concat_ranges(span_offsets[dict_indices], spans_per_row)
        shift = (block["start"].to_numpy() - bounds[dict_indices])[row_indices]
        yield block["key"].take(row_indices), first_suffixes[
            span_indices
        ] + shift, last_suffixes[span_indices] + shift + min_bytes


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans.

    Spans are sorted by start and no suffix belongs to two of them, so their ends are sorted too.
    """

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(earlier["end"] < later["start"], lit(True))

    return zip_with(
        F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span)),
        F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1))),
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _slice_data(start: Column, size: Column) -> Column:
    return substring("data", (start + 1).cast("int"), size.cast("int"))
