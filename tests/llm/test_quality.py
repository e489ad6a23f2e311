"""Tests for document quality metrics and filtering rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from clickpath.llm import jobs, quality, sql
from clickpath.llm.quality import Rule
from tests.llm.made_up import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

# Synthetic texts that each violate exactly one rule.
LOW_QUALITY_TEXTS = {
    "n_words": generate_text(1, 9),
    "mean_word_length": " ".join(f"incomprehensibilities{i}" for i in range(20)),
    "symbol_ratio": generate_text(2, 20).replace(" ", "# "),
    "alphabetic_ratio": " ".join(f"the {i}00 {i}11" for i in range(20)),
    "stop_word_ratio": " ".join(f"item{i}" for i in range(60)),
    "dup_line_ratio": "\n".join(f"{generate_text(i, 6)}\nmenu\nhome" for i in range(6)),
    "bullet_line_ratio": "\n".join(f"- {generate_text(i, 12)}" for i in range(6)),
    "ellipsis_line_ratio": "\n".join(f"{generate_text(i, 12)}… " for i in range(6)),
    "repeat_word_ratio": f"{generate_text(3, 30)} {generate_text(3, 10)}",
    "echo_word_ratio": " ".join(
        f"{word} {word}" for word in generate_text(4, 8).split()
    ),
}


def collect_quality_results(docs, *options) -> dict:
    return {
        row.doc_id: row.quality
        for row in quality.assess_quality(docs, *options).collect()
    }


def test_counts_match_hand_computed_values(spark, corpus):
    texts = [
        "a b c d e X a b c d e f",
        "é😀 #<\n\n \né😀 #<\né😀 #<\r\n ",
        "a " * 6,
        None,
    ]
    rows = enumerate(texts, 1)
    result = jobs.quality_rules(spark, corpus(documents=make_documents_df(spark, rows)))
    assert to_multiset(result.drop("kept", "failed_rules")) == to_multiset(
        [
            (1, 12, 12, 0, 0, 10, True),
            (2, 6, 12, 6, 1, 0, True),
            (3, 6, 6, 0, 0, 6, True),
            (4, 0, 0, 0, 0, 0, True),
        ]
    )


@pytest.mark.parametrize(
    "start_bits", [31, 62], ids=["wide hashes", "colliding hashes"]
)
def test_repeated_word_count_matches_brute_force(spark, monkeypatch, start_bits):
    def count_repeated_words(words: list[str]) -> int:
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        return len({start + offset for start in starts for offset in range(5)})

    monkeypatch.setattr(quality, "_START_BITS", start_bits)
    rng = random.Random(0)
    texts = [rng.choices(["a", "a😀", "\x85"], k=size) for size in range(80)]
    texts.append([*"abcdeabcde", "x" * 1_000_000, "y"])
    results = collect_quality_results(
        make_documents_df(spark, enumerate(" \t\n".join(words) for words in texts))
    )
    counts = [results[i].measures.n_repeat_words for i in range(len(texts))]
    assert counts == [count_repeated_words(words) for words in texts]


def test_each_rule_flags_its_low_quality_text(spark):
    results = collect_quality_results(
        make_documents_df(spark, enumerate(LOW_QUALITY_TEXTS.values()))
    )
    assert [results[i].failed_rules for i in range(len(LOW_QUALITY_TEXTS))] == [
        [rule.measure] for rule in quality.RULES
    ]


def test_thresholds_are_inclusive(spark):
    docs = make_documents_df(
        spark, [(n_words, generate_text(1, n_words)) for n_words in (2, 3, 4, 5)]
    )
    results = collect_quality_results(docs, [Rule("n_words", low=3, high=4)])
    assert {n_words for n_words, result in results.items() if result.kept} == {3, 4}
    assert quality.drop_low_quality(docs, []).count() == 4


def test_stop_word_rule_skips_unsupported_languages(spark):
    docs = make_documents_df(
        spark, [(1, LOW_QUALITY_TEXTS["stop_word_ratio"])]
    ).withColumn("lang", lit("fi"))
    assert collect_quality_results(docs)[1].kept


def test_edge_case_rows_match_reference_sql(spark, corpus, stated):
    docs = make_documents_df(
        spark, make_edge_case_rows() + list(enumerate(LOW_QUALITY_TEXTS.values()))
    )
    docs = docs.withColumns({"lang": lit(None).cast("string"), "quality": lit(1)})
    data_dir = corpus(documents=docs)
    assert to_multiset(jobs.quality_rules(spark, data_dir)) == to_multiset(
        stated(sql.QUALITY_RULES, data_dir)
    )
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 6


def test_sample_documents_match_reference_sql_and_labels(
    spark, small_data, sample, stated
):
    result = jobs.quality_rules(spark, small_data)
    assert to_multiset(result) == to_multiset(stated(sql.QUALITY_RULES, small_data))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    labeled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"]) for label in sample("labels")
    ]
    assert sum(
        row.kept == bool(quality_label) for row, quality_label in labeled_rows
    ) > 0.95 * len(labeled_rows)


def test_plan_has_no_shuffle_explode_or_python_udf(spark, small_data, capsys):
    jobs.quality_rules(spark, small_data).explain()
    assert not re.search("Exchange|Generate|Python|Arrow", capsys.readouterr().out)


def test_handles_empty_input(spark):
    assert quality.assess_quality(make_documents_df(spark, [])).isEmpty()
