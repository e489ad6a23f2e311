"""Test that salting distributes hot keys across tasks without adaptive query execution."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from clickpath.llm import boilerplate, jobs, repeats, salting
from clickpath.llm.columns import attach_per_row
from clickpath.llm.runtime import stage
from clickpath.llm.salting import salted_join
from clickpath.operators.joins import attach
from clickpath.session import settings_applied
from clickpath.sources.inputs import input_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_text,
)

NUM_ROWS = 48_000


def make_skewed_df(spark, hot_key):
    """Build a 16-partition DataFrame in which every other row has the hot key."""
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(0, NUM_ROWS, 1, 16).select(key.alias("key"))


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_split_across_partitions(spark, hot_key):
    skewed_df = make_skewed_df(spark, hot_key)
    key_counts = skewed_df.groupBy("key").count()
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed_df, key_counts, key_counts, join=attach_per_row)
        partition_counts = to_multiset(joined_df.select(spark_partition_id()))
    assert partition_counts.total() == NUM_ROWS
    assert max(partition_counts.values()) < NUM_ROWS / 2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_skewed_df(spark, None)
    lookup_df = spark.createDataFrame(
        [(None, "a"), (1, "b"), (-1, "c")], "key long, name string"
    )
    joined_df = salted_join(skewed_df, lookup_df, skewed_df.groupBy("key").count(), how)
    assert to_multiset(joined_df) == to_multiset(
        attach(skewed_df, lookup_df, ["key"], how)
    )


def test_join_with_small_key_counts_table_avoids_shuffle(spark, capsys):
    skewed_df = make_skewed_df(spark, 0)
    key_counts = stage(skewed_df.groupBy("key").count())
    salted_join(skewed_df, key_counts, key_counts, "anti").explain()
    plan = capsys.readouterr().out
    assert "_salt" in plan and "hashpartitioning" not in plan


def repeats_in_tiny_buckets(spark, data_dir):
    cleaned_df = repeats.remove_repeated_spans(
        jobs.read_documents(spark, data_dir), 20, max_bucket=5
    )
    return cleaned_df.select("doc_id", "text")


@pytest.mark.parametrize(
    "job",
    [
        jobs.line_dedup,
        jobs.simhash_near_dedup,
        jobs.warc_round_trip,
        repeats_in_tiny_buckets,
    ],
)
def test_salting_preserves_job_output(spark, tmp_path, monkeypatch, job):
    text = generate_text(1, 300)
    duplicates = [(n % 9 or None, text) for n in range(20)]
    near_duplicates = [(20 + n, f"{text}\n{generate_text(n, 3)}") for n in range(20)]
    docs = make_documents_df(
        spark, [*duplicates, *near_duplicates, *enumerate(EDGE_CASE_TEXTS, 50)]
    )
    docs = docs.select("doc_id", lit("a").alias("source"), "text").repartition(4)
    docs.write.parquet(input_path(str(tmp_path), "documents"))
    docs.toDF("page_id", "url", "html").write.parquet(
        input_path(str(tmp_path), "pages")
    )
    monkeypatch.setattr(boilerplate, "MAX_SENT_LINES", 0)
    unsalted_result = to_multiset(job(spark, str(tmp_path)))
    monkeypatch.setattr(salting, "MIN_ROWS_PER_SALT", 1)
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert to_multiset(job(spark, str(tmp_path))) == unsalted_result
