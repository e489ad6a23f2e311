"""Tests for token encoding, best-fit bin packing and sequence assembly."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from clickpath.llm import jobs, packing
from clickpath.llm.encoding import ID_TYPE, Encoder
from tests.llm.made_up import (
    TRICKY_TEXTS,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def encoders(byte_vocabulary, word_vocabulary):
    return {path: Encoder(path) for path in (byte_vocabulary, word_vocabulary)}


def validate_and_group_sequences(chunks, capacity: int) -> dict[int, list]:
    """Group chunks by sequence ID, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, end = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and end <= capacity
    return sequences


def expected_pieces(doc_id, ids: list[int], capacity: int) -> list[tuple]:
    chunks = {
        start: np.array(ids[start : start + capacity], ID_TYPE)
        for start in range(0, len(ids), capacity)
    }
    return [
        (doc_id, start, len(chunk), chunk.tobytes(), len(ids))
        for start, chunk in chunks.items()
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(encoders, library_ids, texts):
    for path, encoder in encoders.items():
        ids, bounds = encoder.encode(pa.array(texts), 9)
        actual = [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])]
        assert encoder.by_word and actual == [
            [*library_ids(path, text), 9] for text in texts
        ]


def test_prefix_space_tokenizer_encodes_whole_texts(byte_vocabulary, tmp_path):
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    path = str(tmp_path / "prefixing.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path)
    ids, _ = Encoder(path).encode(pa.array(["one.\ntwo"]), 9)
    assert ids.tolist() == [*tokenizer.encode("one.\ntwo").ids, 9]


@given(st.lists(st.integers(1, 16)), st.integers(16, 21))
def test_best_fit_assigns_each_chunk_to_tightest_bin(lengths, capacity):
    remaining = defaultdict(lambda: capacity)
    for length, (bin_id, offset) in zip(
        lengths, packing.pack_best_fit(lengths, capacity), strict=True
    ):
        best_fit = min(
            (space for space in remaining.values() if space >= length), default=capacity
        )
        assert remaining[bin_id] == best_fit == capacity - offset
        remaining[bin_id] -= length


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError):
        list(packing.pack_best_fit([length], 8))


def test_edge_case_rows_pack_losslessly_into_padded_sequences(
    spark, library_ids, word_vocabulary
):
    chunks = packing.chunk_documents(
        make_documents_df(spark, make_edge_case_rows()),
        word_vocabulary,
        1,
        capacity=100,
    )
    packed = packing.pack(
        chunks.selectExpr("*", "'x' AS piece", "'y' AS offset"), 100, 300
    )
    assert to_multiset(packed.select(chunks.columns)) == to_multiset(
        chunk
        for doc_id, text in make_edge_case_rows()
        for chunk in expected_pieces(
            doc_id, [*library_ids(word_vocabulary, text), 1], 100
        )
    )
    sequences = validate_and_group_sequences(packed.collect(), 100)
    for row in packing.assemble_sequences(packed, pad_id=7, capacity=100).collect():
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        ids = b"".join(chunk.ids for chunk in sequences.pop(row.sequence_id))
        assert row.ids == ids + b"\7\0\0\0" * padding
    assert not sequences


def test_sample_documents_pack_with_high_utilization(
    spark, small_data, sample, library_ids, word_vocabulary
):
    actual = jobs.sequence_packing(spark, small_data).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (*chunk[:3], zlib.crc32(chunk[3]), chunk[4])
        for doc in sample("documents")
        for ids in [library_ids(word_vocabulary, doc["text"])]
        for chunk in expected_pieces(doc["doc_id"], [*ids, 1], 2048)
    )
    assert sum(row.length for row in actual) > 0.99 * 2048 * len(
        validate_and_group_sequences(actual, 2048)
    )


def test_handles_empty_input(spark, word_vocabulary):
    assert packing.pack(
        packing.chunk_documents(make_documents_df(spark, []), word_vocabulary, 1)
    ).isEmpty()
