"""Benchmark decontamination: find documents containing exact or near matches of test items.

For each distinct item length, a window of that length slides over each text one word at a time.
Its SimHash is looked up among the items of that length to find all candidates within a Hamming
radius. Each candidate is then verified by exact weighted containment of the item's shingles.

Documents are searched without a shuffle. The benchmark is broadcast in chunks of bounded size,
with one corpus scan per chunk, and only the matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log1p,
    sort_array,
    struct,
    xxhash64,
)

from clickpath.llm import arrays
from clickpath.llm.columns import (
    KEY_TYPE,
    wrap_with_key,
    valid_utf8_text,
    row_key,
    unwrap_docs,
)
from clickpath.llm.runtime import Batches, Columns, map_batches, stage
from clickpath.llm.terms import Terms, shingle_hashes
from clickpath.llm.window_search import HammingIndex, window_fingerprints
from clickpath.operators.joins import attach

_MATCHES_SCHEMA = f"key {KEY_TYPE}, item_id long, first_word long, similarity double"
_SCAN_BYTES = 1 << 20
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a text window to a benchmark item.

    The window's fingerprint, computed over n-grams of ``fingerprint_words`` words, must be within
    ``radius`` bits of the item's. The window must also contain at least ``min_similarity``, by
    weight, of the item's shingles of ``shingle_words`` words. Fingerprints use the shorter n-grams
    to be less sensitive to edits.
    """

    fingerprint_words: int = 2
    radius: int = 11
    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self):
        if not 1 <= self.fingerprint_words <= self.shingle_words:
            raise ValueError("fingerprint_words must lie between 1 and shingle_words")


DEFAULT_MATCH_CONFIG = MatchConfig()


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    n_words: int
    fingerprint: int
    shingles: np.ndarray
    weights: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = DEFAULT_MATCH_CONFIG,
    part_words: int = 100_000,
) -> DataFrame:
    """Return the best match's position and similarity per document ``key`` and ``item_id``.

    Words are sequences of letters and digits; case, punctuation and spacing are ignored. Shingles
    are weighted by inverse item frequency to discount benchmark templates. Items with identical
    text are deduplicated, keeping the smallest id. Null items, items shorter than one shingle, and
    null or empty documents never match. Ties go to the earliest window. ``part_words`` limits the
    number of benchmark words per broadcast and does not affect the results.
    """
    spark = docs.sparkSession
    texts = docs.select(row_key().alias("key"), valid_utf8_text().alias("text"))
    match_dfs = [spark.createDataFrame([], _MATCHES_SCHEMA).limit(0)]
    for chunk in _partition_items(
        _build_weighted_items(benchmark, matching), part_words
    ):
        items = spark.sparkContext.broadcast(chunk)
        match_dfs.append(
            stage(
                map_batches(
                    texts, _search, _MATCHES_SCHEMA, items=items, matching=matching
                )
            )
        )
        items.destroy()
    best_match = F.min(struct(-col("similarity"), "first_word", "similarity"))
    return (
        reduce(DataFrame.unionByName, match_dfs)
        .groupBy("key", "item_id")
        .agg(best_match.alias("best"))
        .select("key", "item_id", "best.first_word", "best.similarity")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched item count ``n_items`` and the best ``similarity``.

    Both metrics are 0 for clean rows. Existing columns with these names are overwritten, duplicate
    rows get the same values, and an empty benchmark flags nothing. See ``find_leaks`` for other
    edge cases.
    """
    leaks = stage(
        find_leaks(docs, benchmark, matching)
        .groupBy("key")
        .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    return unwrap_docs(
        attach(wrap_with_key(docs), leaks, ["key"], "left"),
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        similarity=coalesce("similarity", lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Drop the rows matched by ``find_leaks`` and return the rest unchanged."""
    contaminated_keys = stage(
        find_leaks(docs, benchmark, matching).select("key").distinct()
    )
    return unwrap_docs(attach(wrap_with_key(docs), contaminated_keys, ["key"], "anti"))


def _build_weighted_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return distinct items sorted by length, with shingles weighted by inverse item frequency."""
    items = benchmark.groupBy(valid_utf8_text().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    key_cols = ["digest", "item_id", "n_words", "fingerprint"]
    schema = ", ".join(f"{name} long" for name in [*key_cols, "shingle"])
    hashed_items = items.withColumn("digest", xxhash64("text"))
    shingles = stage(
        map_batches(hashed_items, _describe_items, schema, matching=matching)
    )
    weight = log1p(items.count() / count("*")).alias("weight")
    return stage(
        attach(shingles, shingles.groupBy("shingle").agg(weight), ["shingle"])
        .groupBy(key_cols)
        .agg(sort_array(collect_list(struct("shingle", "weight"))).alias("weighted"))
        .select(*key_cols[1:], "weighted.shingle", "weighted.weight")
    ).orderBy("n_words")


def _partition_items(
    items: DataFrame, part_words: int
) -> Iterator[list[_BenchmarkItem]]:
    chunk, word_count = [], 0
    for *fields, shingles, weights in items.toLocalIterator():
        chunk.append(
            _BenchmarkItem(
                *fields, np.array(shingles).view(np.uint64), np.array(weights)
            )
        )
        word_count += chunk[-1].n_words
        if word_count >= part_words:
            yield chunk
            chunk, word_count = [], 0
    if chunk:
        yield chunk


def _describe_items(batches: Batches, matching: MatchConfig) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "text", _SCAN_BYTES):
        terms = Terms(batch["text"])
        for row, words in enumerate(np.split(terms.hashes(), terms.bounds[1:-1])):
            if len(
                shingles := np.unique(shingle_hashes(words, matching.shingle_words))
            ):
                ngrams = shingle_hashes(words, matching.fingerprint_words)
                (fingerprint,) = window_fingerprints(ngrams, [len(ngrams)])
                keys = batch.select(["digest", "item_id"]).take(
                    np.full(len(shingles), row)
                )
                features = [
                    np.repeat(value, len(shingles))
                    for value in (len(words), fingerprint)
                ]
                yield *keys.columns, *(
                    column.view(np.int64) for column in (*features, shingles)
                )


def _search(
    batches: Batches, items: Broadcast, matching: MatchConfig
) -> Iterator[Columns]:
    searcher = None
    for batch in arrays.split_batches(batches, "text", _SCAN_BYTES):
        searcher = searcher or _Searcher(items.value, matching)
        if matches := searcher.best_windows(batch["text"]):
            row_indices, *match_columns = zip(*matches)
            yield batch["key"].take(row_indices), *match_columns


class _Searcher:
    """Searches texts for one chunk of benchmark items, using a Hamming index per item length."""

    def __init__(self, items: Sequence[_BenchmarkItem], matching: MatchConfig):
        self._matching = matching
        self._items = [
            list(group) for _, group in groupby(items, lambda item: item.n_words)
        ]
        self._sizes = [
            group[0].n_words - matching.fingerprint_words + 1 for group in self._items
        ]
        fingerprints = (
            np.array([item.fingerprint for item in group]) for group in self._items
        )
        self._indexes = [
            HammingIndex(fps.view(np.uint64), matching.radius) for fps in fingerprints
        ]

    def best_windows(self, texts: pa.Array) -> list[tuple[int, int | None, int, float]]:
        """Return ``(row, item_id, first_word, similarity)`` for each item's best match per text."""
        terms, best = Terms(texts), {}
        words = terms.hashes()
        for start, item in self._candidates(words):
            row = int(terms.bounds.searchsorted(start, side="right")) - 1
            if start + item.n_words <= terms.bounds[row + 1]:
                window = words[start : start + item.n_words]
                hashes = np.sort(shingle_hashes(window, self._matching.shingle_words))
                in_window = (
                    hashes.take(hashes.searchsorted(item.shingles), mode="clip")
                    == item.shingles
                )
                similarity = item.weights[in_window].sum() / item.weights.sum()
                if round(similarity, 12) >= self._matching.min_similarity:
                    match = (-similarity, start - terms.bounds[row])
                    best[row, item.item_id] = min(
                        match, best.get((row, item.item_id), match)
                    )
        return [
            (*key, offset, -neg_similarity)
            for key, (neg_similarity, offset) in best.items()
        ]

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[int, _BenchmarkItem]]:
        ngrams = shingle_hashes(words, self._matching.fingerprint_words)
        stride = max(_WINDOWS_PER_BATCH, self._sizes[-1])
        for offset in range(0, len(ngrams), stride):
            batch = ngrams[offset : offset + stride + self._sizes[-1] - 1]
            by_size = zip(
                window_fingerprints(batch, self._sizes), self._indexes, self._items
            )
            for fingerprints, index, items in by_size:
                starts, item_indices = index.search(fingerprints[:stride])
                for start, item_index in set(
                    zip(starts.tolist(), item_indices.tolist())
                ):
                    yield offset + start, items[item_index]
