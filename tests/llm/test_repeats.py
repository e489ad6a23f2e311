"""Test suffix sorting and repeated span removal against brute-force implementations."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickpath.llm import jobs, repeats, suffix_array
from tests.llm.made_up import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def remove_repeats_brute_force(rows, min_length: int) -> list[tuple]:
    """Return the document ID, retained bytes and removed spans for each row."""
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for i in range(len(text) - min_length + 1):
            if substring_counts[text[i : i + min_length]] > 1:
                keep_mask[i : i + min_length] = bytes(min_length)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        results.append((doc_id, bytes(compress(text, keep_mask)), spans))
    return results


def collect_dedup_results(docs, *options) -> Counter:
    rows = repeats.remove_repeated_spans(docs, *options).collect()
    assert all(row.spans == row.key == row.data == "extra" for row in rows)
    return to_multiset(
        (r.doc_id, bytes(r.kept_bytes), tuple(map(tuple, r.removed_spans)))
        for r in rows
    )


def test_difference_cover_generates_every_residue():
    cover = suffix_array.COVER
    period = suffix_array.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None, max_examples=60)
@given(
    st.tuples(*[st.lists(st.sampled_from(b"\0a\xff"), max_size=120).map(bytes)] * 2),
    st.lists(st.integers(0, 1), max_size=40),
    st.integers(1, 3),
)
def test_sorted_buckets_concatenate_to_suffix_array(blocks, pattern, stride):
    text = b"".join(blocks[index] for index in pattern)
    starts = np.arange(0, len(text), stride)
    buckets = suffix_array.iter_sorted_buckets(
        np.frombuffer(text, np.uint8), starts, 16
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        starts, key=lambda start: text[start:]
    )


def test_removes_only_full_length_matches_within_document_boundaries(spark):
    passage = generate_text(10, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"A{passage[:200]}B"),
        (2, f"C{passage[:200]}D"),
        (3, f"E{passage[300:499]}F"),
        (4, f"G{passage[300:499]}H"),
        (5, passage[600:750]),
        (6, passage[750:900]),
        (7, passage[600:900]),
    ]
    expected = [(doc_id, text.encode(), ()) for doc_id, text in rows[2:]]
    expected += [(1, b"AB", ((1, 201),)), (2, b"CD", ((1, 201),))]
    assert collect_dedup_results(make_documents_df(spark, rows)) == to_multiset(
        expected
    )


def test_handles_edge_case_rows_overlaps_and_segment_boundaries(spark):
    long_text = generate_text(1, 30_000).encode()
    repeated_text = generate_text(11, 50)
    boundary_text = long_text[repeats.SEGMENT_SUFFIXES - 150 :][:400].decode(
        errors="ignore"
    )
    distant_repeats = f"{repeated_text} | {generate_text(12, 12_000)} {repeated_text}"
    texts = [
        boundary_text,
        distant_repeats,
        "q" * 200,
        "r" * 201,
        "é" + repeated_text,
        "©" + repeated_text,
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    assert collect_dedup_results(make_documents_df(spark, rows)) == to_multiset(
        remove_repeats_brute_force(rows, 200)
    )


@pytest.mark.parametrize("size", [3, 200])
def test_splitting_oversized_buckets_preserves_matches(spark, size):
    shared_text = generate_text(20, 70)
    texts = [
        f"{generate_text(n % 25, 20)} {shared_text[: 150 + 9 * n]} {generate_text(n, 30)}"
        for n in range(40)
    ]
    rows = list(
        enumerate(
            texts
            + [generate_text(21, 90)] * 30
            + [generate_text(21, 50) + " and then not"]
        )
    )
    assert collect_dedup_results(
        make_documents_df(spark, rows), size, 4
    ) == to_multiset(remove_repeats_brute_force(rows, size))


def test_handles_empty_input(spark):
    assert not collect_dedup_results(make_documents_df(spark, []))


def test_sample_documents_report_matches_brute_force(spark, sample, corpus):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample("documents")[:250]]
    expected = []
    for doc_id, kept_bytes, spans in remove_repeats_brute_force(rows, 200):
        n_removed_bytes = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed_bytes,
                n_removed_bytes,
                len(spans),
                digest,
            )
        )
    assert any(row[2] for row in expected)
    data_dir = corpus(documents=make_documents_df(spark, rows))
    assert to_multiset(jobs.suffix_array_dedup(spark, data_dir)) == to_multiset(
        expected
    )
