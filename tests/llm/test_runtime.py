"""Tests for repartitioning single-file inputs and for atomic writes by tasks that may fail."""

from __future__ import annotations

import pytest

from clickpath.llm import jobs
from clickpath.llm.runtime import task_file
from tests.llm.made_up import to_multiset, make_documents_df, make_edge_case_rows


@pytest.mark.parametrize("count", [0, 10, 2_500])
def test_single_file_is_repartitioned_only_when_large_and_preserves_rows(
    spark, corpus, count
):
    rows = [*make_edge_case_rows(), *((n, "again") for n in range(count))][:count]
    docs = make_documents_df(spark, rows).withColumnRenamed("rank", "count")
    result = jobs.read_documents(spark, corpus(documents=docs))
    assert result.dtypes == docs.dtypes and to_multiset(result) == to_multiset(docs)
    should_repartition = count == 2_500 and spark.sparkContext.defaultParallelism > 1
    assert len(result.inputFiles()) == (2 if should_repartition else 1)


def test_failed_attempt_leaves_no_output_and_retries_overwrite(tmp_path):
    target = tmp_path / "part"
    with pytest.raises(ConnectionError), task_file(str(target)) as file:
        file.write(b"half")
        raise ConnectionError
    assert not target.exists()
    for content in (b"first whole attempt", b"second"):
        with task_file(str(target)) as file:
            file.write(content)
    assert target.read_bytes() == b"second"
