"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. Cheap
filters run first to reduce the input to expensive stages. Boilerplate is removed before
near-duplicate detection, where it could cause both false negatives and false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from clickpath import cli
from clickpath.llm import boilerplate, decontamination, packing, quality, simhash
from clickpath.llm.encoding import resolve_tokenizer_path
from clickpath.llm.jobs import (
    PACKING_END_ID,
    PACKING_VOCABULARY,
    read_documents,
    read_table,
)
from clickpath.sources.scratch import RollingStage, temporary_stages


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def remove_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove boilerplate lines per source, keeping all rows and updating ``n_chars`` if present."""
    cleaned = boilerplate.remove_boilerplate(docs, "source")
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest ID in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` table item. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk for ``packing.assemble_sequences``."""
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Empty input produces empty output.

    Each result is written to the shared folder and read back, which truncates its lineage and
    frees intermediate data. Extra columns of any name pass through every stage but the last.
    """
    docs = read_documents(spark, data_dir)
    materialize = RollingStage()
    for _, transform in STAGES:
        with temporary_stages():
            docs = materialize(transform(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    cli.main(jobs={"packed_pieces": run})
