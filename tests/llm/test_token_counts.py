"""Test the token-counting transducer and its state maps against the tokenizers library."""

from __future__ import annotations

import operator
from functools import partial
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickpath.llm import jobs
from clickpath.llm.token_counts import StateMap, compose, count_tokens, prefix_scan
from clickpath.llm.transducer import State, Transducer
from tests.llm.made_up import (
    TRICKY_TEXTS,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def machine(byte_vocabulary):
    return Transducer(byte_vocabulary, max_transitions=2000)


@pytest.mark.parametrize("size", range(12))
def test_prefix_scan_matches_accumulate(size):
    items = list("abcdefghijkl"[:size])
    assert prefix_scan(items, operator.add) == list(accumulate(items))


@settings(deadline=None, max_examples=500)
@given(TRICKY_TEXTS, st.integers(1, 30))
def test_composed_state_maps_count_tokens_for_every_prefix(
    machine, library_ids, byte_vocabulary, text, chunk_size
):
    starts = range(0, len(text), chunk_size)
    state_maps = [
        StateMap.of(machine, text[start : start + chunk_size]) for start in starts
    ]
    for start, prefix_map in zip(
        starts, prefix_scan(state_maps, partial(compose, machine))
    ):
        state, n_tokens = prefix_map.apply(machine, State())
        expected = library_ids(byte_vocabulary, text[: start + chunk_size])
        assert n_tokens + machine.finish(state) == len(expected)


@pytest.mark.parametrize(
    "unit", ["a", "-", " ", "\n", "0", "ab", "'s", "<|", "é", "中"]
)
def test_state_size_is_bounded_on_long_repetitive_input(
    machine, library_ids, byte_vocabulary, unit
):
    state, n_tokens = machine.run(State(), unit * 20_001)
    assert sum(map(len, state)) < 300
    assert n_tokens + machine.finish(state) == len(
        library_ids(byte_vocabulary, unit * 20_001)
    )


def test_rejects_non_byte_level_tokenizer(word_vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        Transducer(word_vocabulary)


@pytest.mark.parametrize("chunk_chars", [7, 16_384])
def test_edge_case_counts_match_reference_tokenizer(
    spark, library_ids, byte_vocabulary, chunk_chars
):
    counts = count_tokens(
        make_documents_df(spark, make_edge_case_rows()), byte_vocabulary, chunk_chars
    )
    assert to_multiset(counts.drop("prefix_tokens")) == to_multiset(
        (doc_id, len((text or "").encode()), len(library_ids(byte_vocabulary, text)))
        for doc_id, text in make_edge_case_rows()
    )


def test_sample_document_counts_match_reference_tokenizer(
    spark, small_data, sample, library_ids, byte_vocabulary
):
    assert to_multiset(jobs.document_token_counts(spark, small_data)) == to_multiset(
        (doc["doc_id"], len(doc["text"].encode()), count, count > 1024)
        for doc in sample("documents")
        for count in [len(library_ids(byte_vocabulary, doc["text"]))]
    )


def test_handles_empty_input(spark, byte_vocabulary):
    assert count_tokens(make_documents_df(spark, []), byte_vocabulary).isEmpty()
