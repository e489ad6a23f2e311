"""Test that every job handles multi-megabyte texts in reasonable time, even without delimiters."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from clickpath.llm.jobs import JOBS
from tests.llm.made_up import make_documents_df, generate_text

SIZE = 2_000_000
TEXTS = [
    "a" * SIZE,
    " " * SIZE,
    "no no " * (SIZE // 6),
    "x\n" * (SIZE // 2),
    generate_text(1, SIZE // 7),
]


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_result_for_every_huge_text(spark, corpus, name):
    docs = make_documents_df(spark, enumerate(TEXTS)).withColumn("source", lit("a"))
    data_dir = corpus(
        documents=docs,
        pages=docs.select("doc_id", "source", "text").toDF("page_id", "url", "html"),
        labels=docs.select("doc_id", (col("doc_id") % 2).alias("toxic")),
        benchmark=spark.createDataFrame(
            [(1, generate_text(1, 30))], "item_id long, text string"
        ),
    )
    assert {row[0] for row in JOBS[name](spark, data_dir).collect()} == set(
        range(len(TEXTS))
    )
