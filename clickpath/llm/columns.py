"""Column expressions for documents and their text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from clickpath.operators.joins import attach

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Whitespace characters that can occur within a line.
BLANKS = " \t\v\f\r"

KEY_TYPE = "struct<doc_id: long, digest: long>"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name).cast("string"), lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return make_valid_utf8(text_or_empty(col_name))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An alias does not guarantee this: the optimizer may inline its expression into a filter or a
    higher-order function's lambda, where it would be re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingle_at(words: Column, start: Column, size: int) -> Column:
    """Return up to ``size`` words from index ``start``, joined by spaces."""
    return concat_ws(" ", *(get(words, start + offset) for offset in range(size)))


def row_key(*extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of the text and ``extra_cols``.

    The hash distinguishes rows with null or duplicate ids. The key is independent of row order, so
    it is stable across scans and retries. Its type must match a staged key exactly, or joining to
    one would add a cast and trigger another shuffle.
    """
    return struct("doc_id", xxhash64(text_or_empty(), *extra_cols)).cast(KEY_TYPE)


def wrap_with_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add a ``key`` to each row and nest its columns in a ``doc`` struct to avoid name clashes."""
    return docs.select(row_key(*extra_cols).alias("key"), struct("*").alias("doc"))


def unwrap_docs(rows: DataFrame, **results: Column) -> DataFrame:
    """Invert ``wrap_with_key``, adding or overwriting document columns with ``results``."""
    doc = col("doc")
    for name, result in results.items():
        doc = doc.withField(name, result)
    return rows.select(doc.alias("doc")).select("doc.*")


def attach_per_row(
    rows: DataFrame, results: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Call ``attach`` with a sort-merge join hint, for results that grow with the corpus.

    These must never be broadcast. Spark would estimate their size from their files, which can be
    a tenth of the in-memory size.
    """
    return attach(rows, results.hint("merge"), keys, how)


def compute_partition_offsets(
    rows: DataFrame, partition_col: str, total: Column, output_col: str
) -> DataFrame:
    """Return one row per partition, with the aggregate ``total`` summed over preceding partitions.

    Each partition corresponds to one task, so the global window processes only one row per task.
    """
    offset = F.sum("total").over(Window.orderBy(partition_col)) - col("total")
    return (
        rows.groupBy(partition_col)
        .agg(total.alias("total"))
        .select(partition_col, offset.alias(output_col))
    )
