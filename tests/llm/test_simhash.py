"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from martkit.llm import queries
from martkit.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, tokenize_on_whitespace


def reference_simhash(text):
    words = tokenize_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "crowded"), [(0, 64), (1, 64), (2, 999), (2, 5), (3, 20)]
)
def test_finds_all_close_pairs_in_small_and_oversized_buckets(frame, distance, crowded):
    rng = random.Random(distance)
    fingerprints = set()
    for base_fingerprint in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(120):
            flipped_bits = rng.sample(
                [0, 1, 7, 30, 31, 32, 33, 40, 50, 62, 63], rng.randint(0, 4)
            )
            fingerprints.add(
                to_signed_int64(
                    base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
                )
            )
    pairs = combinations(sorted(fingerprints), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    actual_df = find_close_pairs(
        frame([(fp,) for fp in fingerprints], "fingerprint bigint"), distance, crowded
    )
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_near_duplicates_query_matches_brute_force(spark, typical):
    docs = pq.read_table(f"{typical}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (doc_id, f"{fp:016x}", min(groups[doc_id]))
        for doc_id, fp in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, typical)) == sort_rows(
        expected
    )


def test_groups_near_duplicates_transitively_and_keeps_lowest_id(docs_of):
    versions = [generate_text("base", 600)]
    for seed in range(200):
        edited = f"{versions[-1]} {generate_text(seed, 3)}"
        if (
            reference_simhash(edited) ^ reference_simhash(versions[-1])
        ).bit_count() <= 2:
            versions.append(edited)
    assert (
        reference_simhash(versions[0]) ^ reference_simhash(versions[-1])
    ).bit_count() > 4
    docs = docs_of([generate_text("other", 50), *reversed(versions)])
    assert collect_sorted_rows(drop_near_duplicates(docs).select("doc_id")) == [
        (0,),
        (1,),
    ]


def test_handles_edge_case_documents(awkward_docs):
    expected = [
        (
            i,
            to_signed_int64(reference_simhash(t)),
            i if tokenize_on_whitespace(t) else 1,
        )
        for i, t, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(near_duplicate_groups(awkward_docs)) == sort_rows(
        expected
    )
    deduplicated_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (2, 3)]
    assert collect_sorted_rows(drop_near_duplicates(awkward_docs)) == sort_rows(
        deduplicated_rows
    )


def test_component_id_ignores_null_doc_ids(docs_of):
    groups_df = near_duplicate_groups(docs_of({None: "a b", 8: "A  b", 9: "a\nb"}))
    assert {row.component_id for row in groups_df.collect()} == {8}


def test_handles_empty_input(docs_of):
    assert near_duplicate_groups(docs_of([])).isEmpty()
