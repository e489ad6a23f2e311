"""Tests for window fingerprints, Hamming search and benchmark leak detection."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from clickpath.llm import decontamination, jobs
from clickpath.llm.decontamination import MatchConfig
from clickpath.llm.terms import Terms
from clickpath.llm.window_search import HammingIndex, window_fingerprints
from tests.llm.made_up import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def test_terms_ignore_case_and_punctuation():
    terms = Terms(
        pa.array(["“Éléphantesque”, B-2", "", "éléphantesque b 2!", "éléphantesques"])
    )
    first, empty, second, third = np.split(terms.hashes(), terms.bounds[1:-1])
    assert first.tolist() == second.tolist() and len(empty) == 0
    assert len({*first, *third}) == 4


def test_window_fingerprints_match_bitwise_majority():
    hashes = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    sizes = [1, 2, 3, 13, 16, 17, 64, 391]
    for size, fingerprints in zip(
        sizes, window_fingerprints(hashes, [*sizes, 401]), strict=True
    ):
        majority_bits = [
            2 * bits[i : i + size].sum(axis=0) > size for i in range(401 - size)
        ]
        assert (
            fingerprints.tolist() == np.packbits(majority_bits).view(np.uint64).tolist()
        )


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 10, 11])
@pytest.mark.parametrize("size", [30, 100])
def test_hamming_index_finds_all_matches_within_radius(radius, size):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, size, np.uint64)
    fingerprints[1] = fingerprints[0]
    flip_masks = np.packbits(rng.random((5000, 64)) < (radius + 1) / 64).view(np.uint64)
    queries = rng.choice(fingerprints, 5000) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert (
        set(zip(*HammingIndex(fingerprints, radius).search(queries)))
        == set(zip(*expected))
        != set()
    )


@pytest.mark.parametrize("part_words", [60, 100_000])
def test_finds_leaks_at_any_offset(spark, part_words):
    short_item = generate_text(50, 8)
    medium_item = generate_text(51, 60)
    long_item = generate_text(52, 400)
    words = long_item.split()
    docs = [
        (1, short_item),
        (2, f"{generate_text(60, 32_740)} {medium_item} {generate_text(61, 9)}"),
        (
            3,
            f"{generate_text(62, 5)} “{medium_item.upper().replace(' ', ',  ')}” {short_item}",
        ),
        (4, " ".join([*words[:100], "changed", *words[101:]])),
        (5, " ".join(words[:200])),
        (6, " ".join(words[200:])),
        (7, " ".join(sorted(words))),
        (8, "too short to count"),
    ]
    items = [
        (10, short_item),
        (11, medium_item),
        (12, long_item),
        (13, long_item),
        (14, None),
        (15, docs[-1][1]),
    ]
    leaks = decontamination.find_leaks(
        make_documents_df(spark, docs).coalesce(1),
        make_benchmark_df(spark, items),
        part_words=part_words,
    )
    assert {
        (r.key.doc_id, r.item_id, r.first_word): r.similarity for r in leaks.collect()
    } == {
        (1, 10, 0): 1,
        (2, 11, 32_740): 1,
        (3, 11, 5): 1,
        (3, 10, 65): 1,
        (4, 12, 0): pytest.approx(391 / 396),
    }


def test_detects_single_word_edits_with_high_recall(spark):
    items = [(n, generate_text(200 + n, 30 + n % 30)) for n in range(300)]
    docs = []
    for n, item in items:
        words = item.split()
        words[5 + n % 20] = "edited"
        docs.append(
            (
                n,
                " ".join(
                    [generate_text(600 + n, 20), *words, generate_text(900 + n, 20)]
                ),
            )
        )
    flagged = decontamination.flag_contaminated(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert flagged.filter("contaminated").count() >= 0.95 * len(docs)


def test_downweights_shared_template_shingles(spark):
    template = generate_text(70, 40)
    items = [(n, f"{template} {generate_text(100 + n, 6)}x{n}") for n in range(1, 2)]
    items += [(n, f"{template} x{n} {generate_text(100 + n, 5)}") for n in range(2, 21)]
    docs = make_documents_df(spark, [(1, f"{template} has six words of its own")])
    lenient_config = MatchConfig(radius=24, min_similarity=0.1)
    shared_weight = 36 * math.log1p(1)
    unique_weight = 6 * math.log1p(20)
    leaks = decontamination.find_leaks(
        docs, make_benchmark_df(spark, items), lenient_config
    ).collect()
    assert [row.similarity for row in leaks] == pytest.approx(
        [shared_weight / (shared_weight + unique_weight)] * 20
    )
    assert decontamination.find_leaks(docs, make_benchmark_df(spark, items)).isEmpty()


def test_flags_and_drops_per_row_with_duplicate_or_null_ids(spark):
    item = generate_text(80, 20)
    contaminated_rows = [(4, f"see {item}"), (None, item), (50, item), (50, item)]
    docs = make_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    items = make_benchmark_df(spark, [(None, item)])
    flagged = decontamination.flag_contaminated(docs, items)
    assert flagged.count() == docs.count()
    assert to_multiset(
        flagged.filter("contaminated").select("doc_id", "text")
    ) == to_multiset(contaminated_rows)
    assert to_multiset(decontamination.drop_contaminated(docs, items)) == to_multiset(
        make_documents_df(spark, make_edge_case_rows())
    )


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    clean_docs = decontamination.drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert clean_docs.count() == 1
    assert decontamination.flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()


def test_sample_leaks_match_brute_force_search(spark, small_data, sample):
    def extract_shingles(text: str) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    items = [extract_shingles(item["text"]) for item in sample("benchmark")]
    containment = {
        doc["doc_id"]: max(len(item & doc_shingles) / len(item) for item in items)
        for doc in sample("documents")
        for doc_shingles in [extract_shingles(doc["text"])]
    }
    result = jobs.benchmark_decontamination(spark, small_data).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(containment)
    assert (
        set()
        < {doc_id for doc_id, score in containment.items() if score == 1}
        <= flagged_ids
    )
    assert all(containment[doc_id] >= 0.8 for doc_id in flagged_ids)
