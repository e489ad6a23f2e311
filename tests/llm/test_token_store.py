"""Tests for the perfect hash function and token store round trips."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pytest

from clickpath.llm import jobs, perfect_hash
from clickpath.llm.encoding import ID_TYPE
from clickpath.llm.token_store import TokenStore, write_token_store
from tests.llm.made_up import to_multiset, make_documents_df, make_edge_case_rows


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 100, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    for seed in range(5):
        bucket_hashes, fingerprints = np.random.default_rng(seed).integers(
            0, 2**64, (2, size), np.uint64
        )
        pilots = perfect_hash.find_pilots(bucket_hashes, fingerprints)
        slots = perfect_hash.compute_slots(
            pilots[bucket_hashes % len(pilots)], fingerprints, size
        )
        assert sorted(slots) == list(range(size))


@pytest.mark.parametrize("end_id, stored_as", [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_are_stored_in_order_and_retrievable_by_key(
    spark, out, library_ids, byte_vocabulary, uncoalesced, end_id, stored_as
):
    write_token_store(
        make_documents_df(spark, make_edge_case_rows()),
        out,
        byte_vocabulary,
        end_id,
        index_keys=2,
    )
    store = TokenStore(out)
    rows = store.fetch(store.keys(spark)).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, ID_TYPE)) for row in rows
    ) == to_multiset(
        (doc_id, *library_ids(byte_vocabulary, text), end_id)
        for doc_id, text in make_edge_case_rows()
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]

    shards = sorted(Path(out).glob("shard-*.bin"))
    stored_ids = np.concatenate([np.fromfile(shard, stored_as) for shard in shards])
    start = 0
    for row in rows:
        ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        assert row.start == start
        assert stored_ids[start : start + row.n_tokens].tolist() == ids
        assert store.get(row.doc_id, row.copy).tolist() == ids
        start += row.n_tokens
    assert len(shards) > 1 and start == len(stored_ids)


def test_unknown_keys_are_detected_by_fingerprint(spark, out, byte_vocabulary):
    store = write_token_store(
        make_documents_df(spark, enumerate("a" * 50)), out, byte_vocabulary, 2
    )
    keys_df = spark.range(45, 2000).toDF("doc_id")
    assert to_multiset(
        store.fetch(keys_df.union(keys_df)).select("doc_id")
    ) == to_multiset(zip(range(45, 50)))
    assert store.get(3, copy=1) is store.get(None) is store.get(50) is None
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, []), out, byte_vocabulary, 2)


def test_sample_documents_match_reference_tokenizer(
    spark, small_data, sample, library_ids, byte_vocabulary
):
    expected, start = [], 0
    for doc in sorted(sample("documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*library_ids(byte_vocabulary, doc["text"]), 2], ID_TYPE)
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(jobs.token_id_store(spark, small_data)) == to_multiset(expected)


def test_handles_empty_input(spark, out, byte_vocabulary):
    store = write_token_store(make_documents_df(spark, []), out, byte_vocabulary, 2)
    assert store.fetch(store.keys(spark)).isEmpty() and store.get(1) is None
