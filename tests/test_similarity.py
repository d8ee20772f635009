"""Tests for near-duplicate search, validated against a brute-force pairwise comparison."""

from fractions import Fraction
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from martkit.operators import similarity as search
from martkit.operators.similarity import find_similar_items
from martkit.plans.catalog.queries import similar_tables
from martkit.scratch import get_scratch_root
from martkit.sources.tables import read_source


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right))


def assert_finds_all_similar_sets(matches_df, sets, threshold=Fraction(4, 5)):
    rows = matches_df.collect()
    for item_id, other_id, similarity in rows:
        expected_similarity = jaccard(sets[item_id], sets[other_id])
        assert item_id != other_id and expected_similarity >= threshold
        assert similarity == pytest.approx(float(expected_similarity), abs=1e-12)
    assert sorted(row[0] for row in rows) == sorted(
        item_id
        for item_id, elements in sets.items()
        if any(
            other_id != item_id and jaccard(elements, sets[other_id]) >= threshold
            for other_id in sets
        )
    )


def make_set_variants(seed):
    """Generate sets of varying sizes, with variants above and below the similarity threshold."""
    rng = Random(seed)
    sets = []
    for size in [*range(1, 26), 40, 120, 300]:
        for _ in range(3):
            base = rng.sample(range(max(3 * size, 60)), size)
            for _ in range(rng.randint(1, 3)):
                num_removed, num_added = (
                    rng.randint(0, size // 8 + 1) for _ in range(2)
                )
                extra = rng.sample(range(1_000, 1_100), num_added)
                sets.append(
                    frozenset(rng.sample(base, max(size - num_removed, 1)) + extra)
                )
    return sets


def make_overlapping_sets(shared_size, unique_size):
    """Generate many sets that share elements but are not quite similar, plus one similar pair."""
    shared = range(-shared_size, 0)
    sets = [
        frozenset([*shared, *range(i * 10, i * 10 + unique_size)])
        for i in range(200, 400)
    ]
    return [*sets, sets[77] | {-1_000}]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(7, 10)])
def test_finds_match_for_every_near_duplicate(frame, threshold):
    sets = dict(
        enumerate(
            [
                *make_set_variants(1),
                *make_overlapping_sets(6, 2),
                *make_overlapping_sets(20, 5),
            ]
        )
    )
    items_df = frame(
        [(i, list(elements)) for i, elements in sets.items()],
        "id int, elements array<int>",
    )
    assert_finds_all_similar_sets(
        find_similar_items(items_df, threshold), sets, threshold
    )


def test_splitting_skewed_buckets_preserves_matches(frame, monkeypatch):
    monkeypatch.setattr(search, "_IS_CROWDED", "seekers > 20")
    monkeypatch.setattr(search, "SLICE_MEMBERS", 50)
    rng = Random(3)
    samples = [frozenset(rng.sample(range(25), rng.randint(4, 10))) for _ in range(600)]
    sets = dict(
        enumerate(
            [*samples, *make_overlapping_sets(20, 2), *make_overlapping_sets(20, 5)]
        )
    )
    items_df = frame(
        [(i, list(elements)) for i, elements in sets.items()],
        "id int, elements array<int>",
    )
    assert_finds_all_similar_sets(find_similar_items(items_df), sets)


def test_scratch_usage_stays_bounded_with_skewed_set_sizes(spark, frame):
    rng = Random(4)
    samples = [rng.sample(range(500), size) for size in [6] * 4_000 + [200] * 12]
    samples += [samples[0][1:], samples[-1][40:]]
    items_df = frame(list(enumerate(samples)), "id int, elements array<int>")
    scratch_dir = Path(urlparse(get_scratch_root(spark)).path)
    existing_paths = set(scratch_dir.rglob("*"))
    result_df = find_similar_items(items_df)
    assert (
        0
        < sum(
            file.stat().st_size for file in set(scratch_dir.rglob("*")) - existing_paths
        )
        < 1_000_000
    )
    matches = sorted(map(tuple, result_df.collect()))
    assert matches == [
        (0, 4012, 5 / 6),
        (4011, 4013, 0.8),
        (4012, 0, 5 / 6),
        (4013, 4011, 0.8),
    ]


def test_catalog_tables_are_compared_by_lowercase_column_names(spark, folder):
    sets = {}
    for entity in (
        read_source(spark, folder, "catalog_entities").filter("NOT deleted").collect()
    ):
        column_names = [
            column.column_name for column in entity.column_list or [] if column
        ]
        lowercase_names = frozenset(
            name.lower() for name in column_names if name is not None
        )
        if len(lowercase_names) >= 3:
            sets[entity.fqn] = lowercase_names
    assert_finds_all_similar_sets(similar_tables(spark, folder), sets)
