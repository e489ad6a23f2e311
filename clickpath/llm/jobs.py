"""Jobs that apply each corpus operator to a full input table and report the results.

Like all jobs, these take a SparkSession and the directory of the ``<table>.parquet`` inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from clickpath.llm import (
    boilerplate,
    decontamination,
    packing,
    quality,
    repeats,
    simhash,
    token_counts,
    token_store,
    toxicity,
    warc,
)
from clickpath.llm.encoding import resolve_tokenizer_path
from clickpath.llm.runtime import repartition_for_parallelism
from clickpath.sources import files
from clickpath.sources.inputs import input_path
from clickpath.sources.scratch import resolve_output_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(input_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table for map-side processing.

    A row group cannot be split across tasks, so a single file with few row groups is
    repartitioned first.
    """
    docs = read_table(spark, data_dir, "documents")
    return (
        repartition_for_parallelism(docs)
        if files.is_file(spark, input_path(data_dir, "documents"))
        else docs
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 200
) -> DataFrame:
    """Remove repeated spans; report removal counts and a SHA-256 digest of the remaining bytes."""
    deduped_df = repeats.remove_repeated_spans(
        read_documents(spark, data_dir), min_bytes
    )
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id",
        (length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item and how closely it matches."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark_df).drop("text")


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files under ``warc``, then read them back and list the captures."""
    warc_dir = f"{resolve_output_folder(spark, out_dir)}/warc"
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return warc.list_captures(warc.read_warc(spark, warc_dir))


def simhash_near_dedup(
    spark: SparkSession, data_dir: str, *, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    docs = read_documents(spark, data_dir)
    return simhash.find_near_duplicates(docs, max_distance=max_distance).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, limit: int = 1024, tokenizer_dir: str = ""
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the token limit."""
    docs = read_documents(spark, data_dir)
    counts_df = token_counts.count_tokens(
        docs, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return counts_df.drop("prefix_tokens").withColumn(
        "over_limit", col("n_tokens") > limit
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack all documents into 2,048-token sequences; return each chunk's position and checksum."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks_df = packing.chunk_documents(docs, tokenizer_path, PACKING_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def line_dedup(
    spark: SparkSession, data_dir: str, *, max_ratio: float = boilerplate.MAX_RATIO
) -> DataFrame:
    """Return all documents with per-source boilerplate lines removed."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(
        docs, "source", max_ratio, count_as="n_removed_lines"
    )


def token_id_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Write each document's token ids under ``tokens``, then read them back through the index."""
    store = token_store.write_token_store(
        read_table(spark, data_dir, "documents"),
        f"{resolve_output_folder(spark, out_dir)}/tokens",
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir),
        STORE_END_ID,
    )
    stored_df = store.fetch(store.keys(spark))
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it is kept, and which rules it fails.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    assessed_df = quality.assess_quality(read_documents(spark, data_dir))
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    measures = col("quality.measures")
    base_failed = (measures.n_words < 10) | (
        100 * measures.n_repeat_words > 20 * measures.n_words
    )
    return assessed_df.select(
        "doc_id",
        *(measures[name].alias(name) for name in count_fields),
        base_failed.alias("base_failed"),
        (~base_failed & col("quality.kept")).alias("kept"),
        array_join("quality.failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Train a toxicity classifier on the labels and score every document.

    A quarter of the ids are ``held_out``: their labels are excluded from training, so they can be
    used to evaluate the model.
    """
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= threshold).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_rules,
        line_dedup,
        simhash_near_dedup,
        suffix_array_dedup,
        benchmark_decontamination,
        toxicity_scores,
        document_token_counts,
        sequence_packing,
        token_id_store,
        warc_round_trip,
    )
}
