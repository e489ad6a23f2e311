"""Tests for the factorization machine and toxicity scoring."""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from clickpath.llm import factorization, jobs, toxicity
from clickpath.llm.toxicity import TrainingConfig
from tests.llm.made_up import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

SMALL_TRAINING_CONFIG = TrainingConfig(features=1 << 12)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def test_prediction_sums_linear_and_pairwise_terms():
    parameters = np.random.default_rng(0).normal(size=(6, 4)).astype(np.float32)
    features = np.array([0, 2, 3, 5])
    values = np.array([1, 0.5, 0.2, 0.7], np.float32)
    scaled_params = parameters[features] * values[:, None]
    logit = scaled_params[:, 0].sum() + sum(
        left[1:] @ right[1:] for left, right in combinations(scaled_params, 2)
    )
    examples = factorization.SparseExamples(features, values, np.array([0, 4]))
    assert factorization.predict(parameters, examples) == pytest.approx(
        1 / (1 + math.exp(-logit))
    )


def test_learns_pairwise_interactions_when_no_single_word_is_predictive(spark):
    # Synthetic XOR data: each word is toxic for only one fictional group, so no linear model fits.
    cases = [
        ("grok", "zibs", 1),
        ("grok", "yols", 0),
        ("snub", "zibs", 0),
        ("snub", "yols", 1),
    ]
    rows = [
        (doc_id, f"{word} {generate_text(doc_id, 2)} {group}", toxic)
        for doc_id, (word, group, toxic) in enumerate(cases * 400)
    ]
    docs = make_documents_df(spark, (row[:2] for row in rows))
    config = TrainingConfig(features=1 << 16, shard_entries=4000, mixings=3, passes=4)
    model = toxicity.fit(
        docs, make_labels_df(spark, (row[::2] for row in rows[:1200])), config
    )
    scores = dict(toxicity.score(docs, model).collect())
    assert (
        np.mean([(scores[doc_id] > 0.5) == toxic for doc_id, _, toxic in rows[1200:]])
        > 0.95
    )


def test_classifies_held_out_documents_accurately(spark, large_data):
    scores_df = jobs.toxicity_scores(spark, large_data)
    rows = scores_df.join(
        jobs.read_table(spark, large_data, "labels"), "doc_id", "left"
    ).toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.3)).all()
    )
    held_out_rows = rows[rows.held_out].dropna()
    assert held_out_rows[held_out_rows.toxic == 1].predicted.mean() > 0.9
    assert held_out_rows[held_out_rows.toxic == 0].predicted.mean() < 0.02


def test_scores_ignore_held_out_labels_and_extra_columns(spark, small_data, corpus):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    data_dir = corpus(
        documents=jobs.read_table(spark, small_data, "documents").select(
            "doc_id", "text"
        ),
        labels=jobs.read_table(spark, small_data, "labels").withColumn(
            "toxic", flipped_label
        ),
    )
    assert to_multiset(jobs.toxicity_scores(spark, data_dir)) == to_multiset(
        jobs.toxicity_scores(spark, small_data)
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    labels = [
        (0, 0),
        (1, 0),
        (14, 0),
        (14, 1),
        (15, 0),
        (13, None),
        (None, 1),
        (999, 1),
    ]
    scores = toxicity.score(
        docs, toxicity.fit(docs, make_labels_df(spark, labels), SMALL_TRAINING_CONFIG)
    ).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    scores_by_id = dict(scores)
    assert scores_by_id[0] == scores_by_id[1] and scores_by_id[14] > scores_by_id[15]


@pytest.mark.parametrize(
    "given, low, high", [([], 0.05, 0.15), ([(1, 0)], 0, 0.1), ([(1, 1)], 0.5, 1)]
)
def test_handles_missing_classes_and_empty_input(spark, given, low, high):
    docs = make_documents_df(spark, [(1, generate_text(1, 20))])
    model = toxicity.fit(docs, make_labels_df(spark, given), SMALL_TRAINING_CONFIG)
    assert low < toxicity.score(docs, model).first().score < high
    assert toxicity.score(make_documents_df(spark, []), model).isEmpty()
