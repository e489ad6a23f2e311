"""End-to-end pipeline tests on documents with injected defects."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from clickpath import cli
from clickpath.llm.encoding import ID_TYPE
from clickpath.llm.jobs import JOBS
from clickpath.sources.scratch import stage
from clickpath.sources.tables import Table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    generate_text,
)

MENU = "Home About Contact"
ITEM = generate_text(99, 25)
CLEAN_TEXTS = {n: generate_text(n, 80) for n in range(8)} | {
    8: generate_text(8, 20_000),
    None: generate_text(9, 80),
}


@pytest.fixture
def planted(spark, corpus):
    rows = [
        *((doc_id, f"{MENU}\n{text}") for doc_id, text in CLEAN_TEXTS.items()),
        (0, f"{MENU}\n{CLEAN_TEXTS[0]}"),
        (20, CLEAN_TEXTS[1]),
        (21, f"{CLEAN_TEXTS[8]} indeed"),
        (30, f"{generate_text(30, 40)} {ITEM} {generate_text(31, 40)}"),
        *enumerate(EDGE_CASE_TEXTS, 40),
    ]
    n_chars = length("text").cast("long")
    metadata_columns = {"lang": lit("en"), "source": lit("a"), "n_chars": n_chars}
    return corpus(
        documents=make_documents_df(spark, rows).withColumns(metadata_columns),
        benchmark=spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    )


def test_each_stage_processes_previous_stage_output(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    extra_ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = stage(transform(spark, docs, planted))
        assert docs.dtypes == input_df.dtypes
        assert docs.filter(col("n_chars") != length("text")).isEmpty()
        extra_ids_by_stage.append(
            to_multiset(docs.select("doc_id")) - to_multiset(zip(CLEAN_TEXTS))
        )
    assert extra_ids_by_stage == [
        to_multiset(zip(ids)) for ids in ([0, 20, 21, 30], [0, 20, 21, 30], [30], [])
    ]
    assert to_multiset(docs.select("doc_id", "text")) == to_multiset(
        CLEAN_TEXTS.items()
    )


def test_sequences_contain_exactly_the_clean_texts(
    spark, planted, library_ids, word_vocabulary
):
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, planted).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, ID_TYPE).tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*library_ids(word_vocabulary, text), 1]
        for doc_id, text in CLEAN_TEXTS.items()
    }


def test_handles_empty_input(spark, corpus):
    empty_df = make_documents_df(spark, []).withColumn("source", lit("a"))
    data_dir = corpus(
        documents=empty_df, benchmark=empty_df.withColumnRenamed("doc_id", "item_id")
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_job_runs_from_cli(spark, planted, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        ["line_dedup", "--data-dir", planted, "--out-dir", out, "--max-ratio", "0.3"],
        JOBS,
    )
    assert (
        Table(spark, f"{out}/line_dedup").read().filter("n_removed_lines = 1").count()
        == 11
    )
