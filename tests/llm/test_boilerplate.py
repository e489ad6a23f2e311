"""Tests for per-host line deduplication."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, when

from clickpath.llm import boilerplate, jobs, sql
from clickpath.llm.boilerplate import remove_boilerplate
from tests.llm.made_up import to_multiset, make_documents_df, make_edge_case_rows


@pytest.fixture(params=[0, boilerplate.MAX_SENT_LINES], ids=["joined", "sent"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(boilerplate, "MAX_SENT_LINES", request.param)


def test_removes_lines_by_per_host_document_frequency(spark, either_way):
    rows = [
        (1, "a", "menu\none\n\nhalf", "one\n\nhalf"),
        (2, "a", " menu\r\ntwo\n\nhalf\nmenu", "two\n\nhalf"),
        (3, "a", "menu\n\nthree\nthree\nthree", "\nthree\nthree\nthree"),
        (4, "a", None, None),
        (1, "b", "menu\none\n\nhalf", "menu\none\n\nhalf"),
        (None, None, "footer", ""),
        (None, None, "footer", ""),
        (None, None, "five\nfooter\n", "five\n"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, site string, text string, dropped string"
    )
    result = remove_boilerplate(docs, "site", max_ratio=0.5, min_pages=2)
    assert to_multiset(result) == to_multiset(
        (doc_id, site, expected, expected) for doc_id, site, _, expected in rows
    )


def test_edge_cases_match_reference_sql(spark, corpus, stated, either_way):
    rows = make_edge_case_rows() + [
        (doc_id, f"top\n{text}\ntop \nend{doc_id}")
        for doc_id, text in make_edge_case_rows()
    ]
    source = when(col("doc_id") % 3 > 0, "big")
    data_dir = corpus(
        documents=make_documents_df(spark, rows).withColumn("source", source)
    )
    result = jobs.line_dedup(spark, data_dir)
    assert to_multiset(result) == to_multiset(stated(sql.LINE_DEDUP, data_dir))
    assert result.where("n_removed_lines = 2").count() == len(make_edge_case_rows())


def test_handles_documents_with_many_lines(spark):
    shared_lines = "\n".join(f"line {n}" for n in range(60_000))
    docs = make_documents_df(spark, [(n, f"{shared_lines}\nown {n}") for n in range(5)])
    result = remove_boilerplate(docs, "host")
    assert to_multiset(result) == to_multiset(
        make_documents_df(spark, [(n, f"own {n}") for n in range(5)])
    )


def test_sample_matches_reference_sql_without_udfs_or_sort_merge_join(
    spark, small_data, stated, capsys
):
    result = jobs.line_dedup(spark, small_data)
    assert to_multiset(result) == to_multiset(stated(sql.LINE_DEDUP, small_data))
    result.explain()
    assert not re.search("Python|Arrow|Pandas|SortMergeJoin", capsys.readouterr().out)


def test_handles_empty_table(spark):
    assert remove_boilerplate(make_documents_df(spark, []), "host").isEmpty()
