"""Per-host line deduplication: drop lines that appear on a large fraction of a host's pages.

Uses only built-in functions. Lines are counted by hash with map-side aggregation, so a very large
host or very common line is reduced before the shuffle. If the boilerplate lists are small, they
are broadcast and the documents are not shuffled. Otherwise the documents are shuffled once, by
document key rather than by host. Both strategies return the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickpath.functions.values import total
from clickpath.llm.columns import (
    BLANKS,
    attach_per_row,
    indices,
    wrap_with_key,
    let,
    row_key,
    unwrap_docs,
    text_or_empty,
)
from clickpath.llm.runtime import stage
from clickpath.llm.salting import salted_join
from clickpath.operators.joins import attach

MAX_RATIO = 0.02
MIN_PAGES = 5

# Broadcast limits: total line hashes, and hashes per host (scanned linearly for every line).
MAX_SENT_LINES = 1_000_000
MAX_INLINE_LINES_PER_HOST = 1_000


def find_boilerplate_lines(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return each boilerplate ``line_hash`` per ``host``, with its ``pages`` and ``ratio``."""
    host_counts = stage(docs.groupBy(col(host).alias("host")).count())
    distinct_lines = array_distinct(array_compact(_line_hashes()))
    frequent = (
        docs.select(col(host).alias("host"), explode(distinct_lines).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return (
        salted_join(
            frequent, host_counts.withColumnRenamed("count", "host_pages"), host_counts
        )
        .withColumn("ratio", col("pages") / col("host_pages"))
        .filter(col("ratio") > max_ratio)
    )


def remove_boilerplate(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so small hosts do not lose all their
    content. Lines are split on ``\\n`` and trimmed for comparison. Each line is counted once per
    page, and blank lines are always kept. ``count_as`` names an optional output column for the
    number of lines removed.

    All rows and columns are returned, even if no lines remain. Null and empty texts count as pages
    and are unchanged. Null hosts are grouped as one host. Duplicate rows count as separate pages,
    and a line at exactly ``max_ratio`` is kept. Empty input produces an empty result.
    """
    boilerplate = stage(find_boilerplate_lines(docs, host, max_ratio, min_pages))
    n_lines, max_per_host = (
        boilerplate.groupBy("host").count().agg(total("count"), F.max("count")).first()
    )
    can_broadcast = (
        n_lines <= MAX_SENT_LINES and (max_per_host or 0) <= MAX_INLINE_LINES_PER_HOST
    )
    marked = (_mark_lines_inline if can_broadcast else _mark_lines_by_join)(
        docs, host, boilerplate
    )
    text = col("doc.text")
    dropped_indices = col("dropped")

    def drop_marked_lines(all_lines: Column) -> Column:
        kept_indices = array_except(indices(size(all_lines)), dropped_indices)
        return array_join(transform(kept_indices, lambda index: all_lines[index]), "\n")

    cleaned_text = let(split(text, "\n"), drop_marked_lines)
    results = {"text": when(size(dropped_indices) == 0, text).otherwise(cleaned_text)}
    if count_as:
        results[count_as] = size(dropped_indices).cast("long")
    return unwrap_docs(marked, **results)


def _mark_lines_inline(docs: DataFrame, host: str, boilerplate: DataFrame) -> DataFrame:
    """Return each ``doc`` with its ``dropped`` line indices, using broadcast per-host lists."""
    hashes_by_host = boilerplate.groupBy("host").agg(
        collect_list("line_hash").alias("listed")
    )
    pages = docs.select(col(host).alias("host"), struct("*").alias("doc"))
    dropped_indices = transform(
        _line_hashes("doc.text"),
        lambda line_hash, index: when(array_contains("listed", line_hash), index),
    )
    joined = attach(pages, broadcast(hashes_by_host), ["host"], "left")
    return joined.select("doc", array_compact(dropped_indices).alias("dropped"))


def _mark_lines_by_join(
    docs: DataFrame, host: str, boilerplate: DataFrame
) -> DataFrame:
    """Mark lines like ``_mark_lines_inline``, using a salted join to handle lists of any size."""
    lines = docs.select(
        row_key(host).alias("key"), col(host).alias("host"), "text"
    ).select("key", "host", posexplode(_line_hashes()).alias("number", "line_hash"))
    key_counts = boilerplate.select("host", "line_hash", col("pages").alias("count"))
    dropped_by_doc = (
        salted_join(lines.dropna(subset="line_hash"), boilerplate, key_counts, "semi")
        .groupBy("key")
        .agg(collect_set("number").alias("dropped"))
    )
    marked = attach_per_row(wrap_with_key(docs, host), dropped_by_doc, ["key"], "left")
    return marked.select("doc", coalesce("dropped", array()).alias("dropped"))


def _line_hashes(text: str = "text") -> Column:
    """Return an array with the hash of each trimmed line, or null for blank lines."""
    lines = transform(
        split(text_or_empty(text), "\n"), lambda line: btrim(line, lit(BLANKS))
    )
    return transform(lines, lambda line: when(line != "", xxhash64(line)))
