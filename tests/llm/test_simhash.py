"""Test SimHash fingerprints, the trie join and near-duplicate clustering against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from clickpath.llm import jobs, simhash
from clickpath.llm.trie import Tries, label_components
from tests.llm.made_up import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, min(len(words), 1)))
    shingles = [b" ".join(words[start : start + 4]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels


def within_hamming_distance(fingerprints, distance: int = 4) -> np.ndarray:
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance


def make_clustered_fingerprints(seed: int, size: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.choice(np.array([0, 2**64 - 1, 0x5DEECE66D1234567], np.uint64), size)
    return np.unique(
        centres ^ np.packbits(rng.random((size, 64)) < 0.06).view(np.uint64)
    )


def expected_report(rows) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [fingerprint(text) for _, text in rows]
    labels = find_connected_components(within_hamming_distance(fingerprints))
    return [
        (row[0], f"{fp:016x}", rows[label][0])
        for row, fp, label in zip(rows, fingerprints, labels)
    ]


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_trie_join_returns_each_pair_within_distance_once(distance):
    key_groups = [
        make_clustered_fingerprints(0, 900),
        make_clustered_fingerprints(1, 1),
        make_clustered_fingerprints(2, 200),
    ]
    keys = np.concatenate(key_groups)
    group_ids = np.repeat([0, 1, 2], [len(group) for group in key_groups])
    tries = Tries(keys, np.cumsum([0, *map(len, key_groups)]))
    pair_batches = tries.close_leaves(
        tries.roots[[0, 1, 0]], tries.roots[[0, 1, 2]], distance
    )
    expected = (
        np.triu(within_hamming_distance(keys, distance), 1)
        & (group_ids[:, None] == 0)
        & (group_ids != 1)
    )
    assert to_multiset(
        sorted(pair) for batch in pair_batches for pair in zip(*batch)
    ) == to_multiset(np.argwhere(expected))


def test_long_edge_chain_forms_single_component():
    chain = np.random.default_rng(0).permutation(5000)
    assert not label_components(5000, [(chain[:-1], chain[1:])]).any()


@pytest.mark.parametrize("max_leaves", [50, 20_000])
def test_hamming_edge_components_match_brute_force(spark, max_leaves):
    keys = make_clustered_fingerprints(3, 500)
    signed_keys = keys.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(key,) for key in signed_keys], "fingerprint long"
    )
    adjacency = np.eye(len(keys), dtype=bool)
    for edge in simhash.find_hamming_edges(fingerprints_df, 4, max_leaves).collect():
        adjacency[signed_keys.index(edge.high), signed_keys.index(edge.low)] = True
    assert (
        find_connected_components(adjacency | adjacency.T).tolist()
        == find_connected_components(within_hamming_distance(keys)).tolist()
    )


def test_sample_documents_match_brute_force(spark, small_data, sample):
    expected = expected_report(
        (doc["doc_id"], doc["text"]) for doc in sample("documents")
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert to_multiset(jobs.simhash_near_dedup(spark, small_data)) == to_multiset(
        expected
    )


def test_edge_case_rows_match_brute_force(spark, corpus):
    rows = [
        *make_edge_case_rows(),
        *enumerate(["TWO\vWORDS", "àé", "ÀÉ", "a b c d e"], 50),
        (None, "one"),
    ]
    result = jobs.simhash_near_dedup(
        spark, corpus(documents=make_documents_df(spark, rows))
    )
    assert to_multiset(result) == to_multiset(expected_report(rows))


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(7, 5000)
    expected_rows = [
        (1, text),
        (1, generate_text(8, 50)),
        (5, None),
        (None, generate_text(9, 50)),
    ]
    duplicate_rows = [(1, text), (2, text), (3, f"{text} more"), (None, text), (6, "")]
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + expected_rows)
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        make_documents_df(spark, expected_rows)
    )


def test_texts_are_shuffled_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    simhash.drop_near_duplicates(make_documents_df(session, [(1, "a")])).explain()
    # One of the two exchanges shuffles the keys to retain, not the texts.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
